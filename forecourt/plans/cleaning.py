"""Transform raw crawled listings into the clean table and quarantine invalid rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listing import (
    CHECKED_COLUMNS,
    derived_columns,
    english_labels,
    is_valid,
    rule_violations,
)
from forecourt.functions.parsing import safe_cast
from forecourt.operators.ordering import assign_row_id, estimate_slice_count
from forecourt.operators.rows import alias_columns, evaluate_once
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schema import (
    LISTING_COLUMNS,
    ID_SORT_KEYS,
    RAW_COLUMNS,
    RAW_FIELDS,
    SOURCE_COLUMNS,
)

# Sort on every source column so that only identical rows tie and ids do not depend on input order.
_ID_SORT_COLUMNS = (
    *ID_SORT_KEYS,
    *(c for c in SOURCE_COLUMNS if c not in ID_SORT_KEYS),
)
_CATEGORY_COLUMNS = (
    "seller",
    "offer_type",
    "abtest",
    "gearbox",
    "fuel_type",
    "damage_status",
    "vehicle_type",
    "brand",
    "model",
)


def build_staging_expressions() -> dict[str, Column]:
    """Map each staging column to the expression that parses it from the raw text."""
    return {
        field.name: safe_cast(F.col(field.source), field.data_type)
        for field in RAW_FIELDS
    }


def typed_listings(raw: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Rename and cast the raw columns; blank and unparseable values become null."""
    return raw.select(*keep, *alias_columns(build_staging_expressions()))


def get_valid_listings(
    raw: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast, validate, translate and segment raw rows to produce the clean table without ids.

    Duplicates are retained. This needs no shuffle and also supports streaming DataFrames. ``keep``
    lists extra input columns to pass through.
    """
    return _select_valid_source_columns(raw, rules, keep).withColumns(
        derived_columns(rules)
    )


def clean_listings(
    raw: DataFrame,
    rules: Rules = DEFAULT_RULES,
    columns: Sequence[str] = LISTING_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the valid listings with a deterministic, consecutive ``listing_id`` in crawl order.

    The result is checkpointed and sorted by id; select fewer ``columns`` to reduce its size.
    ``keep`` lists extra input columns to pass through, which do not affect the sort order.
    """
    derived_exprs = derived_columns(rules)
    output_columns = [
        derived_exprs[name].alias(name) if name in derived_exprs else name
        for name in columns
    ]
    valid_listings = _select_valid_source_columns(raw, rules, keep)
    return assign_row_id(
        valid_listings,
        _ID_SORT_COLUMNS,
        "listing_id",
        [*output_columns, *keep],
        estimate_slice_count(raw),
        _CATEGORY_COLUMNS,
    )


def rejected_listings(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the raw rows that fail validation, unmodified, with all their ``reject_reasons``."""
    reasons = (
        F.when(is_violated, rule)
        for rule, is_violated in rule_violations(rules).items()
    )
    return (
        _stage_for_filtering(raw, [F.struct(*RAW_COLUMNS).alias("original")])
        .filter(~is_valid(rules))
        .select("original.*", F.concat_ws(",", *reasons).alias("reject_reasons"))
    )


def _stage_for_filtering(raw: DataFrame, keep: Sequence[Column | str]) -> DataFrame:
    """Stage rows so that the validation filter parses each checked column only once."""
    staging_exprs = build_staging_expressions()
    checked_exprs = {name: staging_exprs.pop(name) for name in CHECKED_COLUMNS}
    return raw.select(
        *keep, *alias_columns(staging_exprs), evaluate_once(checked_exprs)
    )


def _select_valid_source_columns(
    raw: DataFrame, rules: Rules, keep: Sequence[str] = ()
) -> DataFrame:
    valid_listings = _stage_for_filtering(raw, keep).filter(is_valid(rules))
    return valid_listings.withColumns(english_labels(rules)).select(
        *keep, *SOURCE_COLUMNS
    )
