"""Parse crawled strings into typed values. Malformed input returns null and never fails a job.

Spark's casts are too lenient for this data: they accept ``2020`` as a timestamp and ``1d`` as a
number, and they ignore tabs. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.schema import MONEY_TYPE

# Accepted formats. Quantifiers are possessive so that matching stays linear on very long values.
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d++"
_INTEGER = r"[+-]?\d++"
# Years must be in the range 1 to 9999, including after rounding.
_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_CLOCK = r"[ T]\d\d:\d\d:\d\d"
_TIME_ROUNDING_DOWN = rf"{_DATE}(?:{_CLOCK}(?:\.[0-4]\d*+)?)?"
_TIME_ROUNDING_UP = rf"(?!9999-12-31.23:59:59){_DATE}{_CLOCK}\.[5-9]\d*+"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")


def blank_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces (U+0020 only) and convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed ASCII integer that fits in ``data_type``."""
    return F.when(_matches_pattern(text, _INTEGER), text.try_cast(data_type))


def parse_money(text: Column) -> Column:
    """Parse a decimal amount, rounding to cents with ties away from zero."""
    amount = text.try_cast(MONEY_TYPE)
    # An extreme exponent would make the decimal cast expand millions of digits.
    magnitude = F.abs(text.try_cast("double"))
    bounded = F.when(magnitude < 1e-3, F.lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e17, amount
    )
    return F.when(_matches_pattern(text, _MANTISSA), amount).when(
        _matches_pattern(text, _MANTISSA + _EXPONENT), bounded
    )


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    number = text.try_cast("double")
    is_well_formed = _matches_pattern(text, f"{_MANTISSA}(?:{_EXPONENT})?")
    return F.when(is_well_formed & (F.abs(number) < float("inf")), number)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time as ``timestamp_ntz``, rounded half up to seconds."""
    whole_seconds = F.substring_index(text, ".", 1).try_cast("timestamp_ntz")
    return F.when(_matches_pattern(text, _TIME_ROUNDING_DOWN), whole_seconds).when(
        _matches_pattern(text, _TIME_ROUNDING_UP),
        whole_seconds + F.expr("INTERVAL 1 SECOND"),
    )


_PARSERS = {
    "string": blank_to_null,
    "int": parse_integer,
    "bigint": lambda text: parse_integer(text, "bigint"),
    MONEY_TYPE: parse_money,
    "double": parse_double,
    "timestamp_ntz": parse_timestamp,
}


def safe_cast(text: Column, data_type: str) -> Column:
    """Cast ``text`` using the parser registered for ``data_type``."""
    if data_type not in _PARSERS:
        raise ValueError(f"no parser for {data_type!r}; choose from {sorted(_PARSERS)}")
    return _PARSERS[data_type](text)
