"""Map values to labels: CASE expressions, bands, code lookups and display keys."""

from collections.abc import Iterable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(cases: Iterable[tuple[Column, object]], default: object) -> Column:
    """Return the first matching case's value, or ``default``. Null conditions count as false."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def band(
    value: Column, edges: Sequence[Column | int], labels: Sequence[object]
) -> Column:
    """Bucket ``value`` using ``edges`` as exclusive upper bounds. Null gets the last label."""
    conditions = [value < edge for edge in edges]
    return first_match(zip(conditions, labels[:-1], strict=True), labels[-1])


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def translate_code(code: Column, labels: Mapping[str, str]) -> Column:
    """Look up a code in ``labels`` (lowercase keys), ignoring ASCII case; null if not found."""
    if any("," in key for key in labels):
        raise ValueError("codes cannot contain commas")
    # A map lookup generates far more code, and the JVM does not JIT-compile very long methods.
    codes = F.lit(",".join(labels))
    exact_position = F.find_in_set(code, codes)
    # Nearly all codes are already lowercase, so try an exact match first to skip case folding.
    position = F.when(exact_position > 0, exact_position).otherwise(
        F.find_in_set(ascii_lower(code), codes)
    )
    return F.get(F.lit([None, *labels.values()]), position)


def recode(code: Column, labels: Mapping[str, str], null_label: str) -> Column:
    """Map a code to its label. Unmapped codes are unchanged; null becomes ``null_label``."""
    return F.coalesce(translate_code(code, labels), code, F.lit(null_label))


def composite_key(parts: Sequence[Column | str], separator: str) -> Column:
    """Concatenate string columns. A null part is treated as empty and keeps its separator."""
    return F.concat_ws(separator, *(F.coalesce(part, F.lit("")) for part in parts))
