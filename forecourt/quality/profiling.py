"""Profile the raw table before any filtering. Duplicate rows are included."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.labels import first_match, translate_code
from forecourt.functions.listing import violation_categories, is_valid, rule_violations
from forecourt.functions.numbers import conditional_count
from forecourt.functions.parsing import parse_integer, parse_money
from forecourt.operators.aggregates import (
    global_summary,
    grouped_summary,
    share_of_total,
)
from forecourt.operators.rows import alias_columns, explode_rows
from forecourt.plans.cleaning import typed_listings
from forecourt.rules import DEFAULT_RULES, UNKNOWN, Rules
from forecourt.schema import MONEY_TOTAL_TYPE, RAW_COLUMNS
from forecourt.scratch import checkpoint
from forecourt.sources.csv_lines import (
    HEADER,
    LOADED,
    MALFORMED,
    SKIPPED,
    parse_csv_lines,
)

# Category name -> staged column name.
_CATEGORICAL_COLUMNS = {
    "brand": "brand",
    "model": "model",
    "vehicle_type": "vehicle_type",
    "gearbox": "gearbox_raw",
    "fuel_type": "fuel_type_raw",
    "damage_status": "damage_status_raw",
}
# Numeric field name -> raw column name. Profiling parses these into wider types than staging does.
_NUMERIC_COLUMNS = {"price": "price", "kilometer": "kilometer", "power_ps": "powerps"}

# Single-row report name -> the measures it includes after total_rows.
REPORT_MEASURES = {
    "raw_profile": (
        "distinct_listing_names",
        *("min_price", "max_price", "avg_price"),
        *("min_registration_year", "max_registration_year"),
        *("min_kilometer", "max_kilometer", "avg_kilometer"),
        *("min_power_ps", "max_power_ps", "avg_power_ps"),
    ),
    "invalid_price_count": ("invalid_price_count",),
    "invalid_year_count": ("invalid_registration_year_count",),
    "invalid_power_count": ("invalid_power_count",),
    "missing_categories": tuple(
        f"missing_{category}" for category in _CATEGORICAL_COLUMNS
    ),
    "date_issue_counts": (
        "invalid_date_created_count",
        "invalid_last_seen_count",
        "negative_duration_count",
        "any_date_issue_count",
    ),
}

# HyperLogLog precision: 2^14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def build_raw_report(
    raw: DataFrame, report_name: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one of the ``REPORT_MEASURES`` reports, reading only the columns it needs.

    A row can violate several rules, so the counts are not additive; see ``rejection_overlap``.
    On empty input, ``total_rows`` is 0 and the violation counts are null.
    """
    return _measure(raw, REPORT_MEASURES[report_name], rules)


def raw_quality_report(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return all measures in ``REPORT_MEASURES`` as a single row, reading each raw column once."""
    return _measure(raw, chain.from_iterable(REPORT_MEASURES.values()), rules)


def build_raw_reports(
    raw: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Build all single-row reports from one checkpointed profile to avoid recomputation."""
    profile = checkpoint(raw_quality_report(raw, rules))
    return {
        name: profile.select("total_rows", *measures)
        for name, measures in REPORT_MEASURES.items()
    }


def rejection_overlap(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count raw rows by combination of violations. The group with none is the clean table."""
    violation_flags = alias_columns(violation_categories(rules))
    counts = grouped_summary(
        typed_listings(raw), violation_flags, total_rows=F.count("*")
    )
    return share_of_total(counts, "total_rows", "row_share_percent", fixed_set=True)


def label_translations(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """List each German code in the data with its label, flagging codes with no translation."""
    attribute = F.col("attribute")
    code = F.col("raw_value")
    codes = typed_listings(raw).select(
        explode_rows(
            *(
                {"attribute": a, "raw_value": F.col(f"{a}_raw")}
                for a in rules.translations
            )
        )
    )
    translated = first_match(
        (
            (attribute == a, translate_code(code, mapping))
            for a, mapping in rules.translations.items()
        ),
        None,
    )
    return grouped_summary(codes, [attribute, code], total_rows=F.count("*")).select(
        attribute,
        code,
        F.coalesce(translated, code, F.lit(UNKNOWN)).alias("label"),
        (translated.isNull() & code.isNotNull()).alias("passed_through"),
        "total_rows",
    )


def approx_column_cardinality(df: DataFrame) -> DataFrame:
    """Return null and blank counts, max length and approximate cardinality per string column.

    Scans the input once and shuffles only a fixed-size sketch per column and task.
    """

    def profile_column(name: str) -> dict[str, object]:
        column = F.col(name)
        # Hash the values first because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), _SKETCH_PRECISION
        )
        return {
            "column_name": name,
            "null_count": F.count_if(column.isNull()),
            "blank_count": F.count_if(F.trim(column) == ""),
            "max_length": F.max(F.length(column)),
            "approx_distinct": F.hll_sketch_estimate(sketch),
        }

    return df.agg(explode_rows(*map(profile_column, df.columns)))


def csv_load_audit(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count total, skipped, malformed, loaded and clean lines, and missing columns, per file."""
    parsed = parse_csv_lines(lines, RAW_COLUMNS)
    status = F.col("line_status")
    return grouped_summary(
        typed_listings(parsed, keep=["file_id", "line_status", "missing_columns"]),
        ["file_id"],
        total_lines=F.count("*"),
        skipped_lines=F.count_if(status.isin(HEADER, SKIPPED)),
        malformed_lines=F.count_if(status == MALFORMED),
        loaded_rows=F.count_if(status == LOADED),
        clean_rows=F.count_if(is_valid(rules)),
        missing_columns=F.max("missing_columns"),
    )


def _measure(raw: DataFrame, measures: Iterable[str], rules: Rules) -> DataFrame:
    """Define all measures and select the requested ones; Spark's column pruning drops the rest."""
    widened_cols = []
    for name, source in _NUMERIC_COLUMNS.items():
        widened_cols.append(
            parse_integer(F.col(source), "bigint").alias(f"whole_{name}")
        )
        widened_cols.append(
            parse_money(F.col(source)).cast(MONEY_TOTAL_TYPE).alias(f"decimal_{name}")
        )
    summary = global_summary(
        typed_listings(raw, keep=widened_cols),
        total_rows=F.count("*"),
        **_numeric_stats(),
        **{
            name: conditional_count(cond)
            for name, cond in _quality_check_conditions(rules).items()
        },
    )
    # Compute the distinct count separately to keep the other measures out of its shuffle.
    distinct_names = raw.agg(F.count_distinct("name")).scalar()
    return summary.withColumn("distinct_listing_names", distinct_names).select(
        "total_rows", *measures
    )


def _numeric_stats() -> dict[str, Column]:
    """Build min, max and mean aggregates. Min and max use integers only; means include decimals."""
    measures = {
        "min_registration_year": F.min("registration_year"),
        "max_registration_year": F.max("registration_year"),
    }
    for name in _NUMERIC_COLUMNS:
        integer_col = f"whole_{name}"
        decimal_col = f"decimal_{name}"
        measures[f"min_{name}"] = F.min(integer_col)
        measures[f"max_{name}"] = F.max(integer_col)
        measures[f"avg_{name}"] = F.try_divide(
            F.sum(decimal_col).cast("double"), F.count(decimal_col)
        )
    return measures


def _quality_check_conditions(rules: Rules) -> dict[str, Column]:
    violations = rule_violations(rules)
    return {
        "invalid_price_count": violations["price"],
        "invalid_registration_year_count": violations["registration_year"],
        "invalid_power_count": violations["power"],
        "invalid_date_created_count": violations["date_created"],
        "invalid_last_seen_count": violations["last_seen"],
        "negative_duration_count": violations["date_order"],
        "any_date_issue_count": violation_categories(rules)["bad_dates"],
        **{
            f"missing_{category}": F.isnull(column)
            for category, column in _CATEGORICAL_COLUMNS.items()
        },
    }
