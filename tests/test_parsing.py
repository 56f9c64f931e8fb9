"""Tests for parsing raw strings. All values are synthetic, and many are deliberately malformed."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions.labels import band, composite_key, recode
from forecourt.functions.parsing import safe_cast
from forecourt.rules import TRANSLATIONS
from forecourt.schema import MONEY_TYPE
from forecourt.session import session_settings

PARSEABLE_VALUES = {
    "string": {" a b ": "a b", "\ta": "\ta", "a ": "a ", "\n": "\n"},
    "int": {" 42  ": 42, "+7": 7, "-0": 0, "01067": 1067, "-2147483648": -(2**31)},
    "bigint": {"2147483648": 2**31, "0" * 30 + "1": 1},
    MONEY_TYPE: {
        "99.995": Decimal("100.00"),
        "-0.005": Decimal("-0.01"),
        "1.500": Decimal("1.50"),
        " 1E+3 ": Decimal(1000),
        "5.": Decimal(5),
        ".5": Decimal("0.50"),
        "0e99": Decimal(0),
        "1e-999999999": Decimal(0),
        "9999999999999999.99": Decimal("9999999999999999.99"),
    },
    "double": {"51.05": 51.05, "-.25": -0.25, "1e2": 100.0},
    "timestamp_ntz": {
        "2016-02-29": datetime(2016, 2, 29),
        " 2016-03-27T02:30:00 ": datetime(2016, 3, 27, 2, 30),
        "2016-03-27 01:59:59.5": datetime(2016, 3, 27, 2),
        " 2016-03-31 23:59:59.7 ": datetime(2016, 4, 1),
        "2016-03-31 23:59:59.4999999999": datetime(2016, 3, 31, 23, 59, 59),
        "1582-10-10": datetime(1582, 10, 10),
    },
}
UNPARSEABLE_VALUES = {
    "string": [],
    "int": ["12.0", "1e3", "1_000", "2147483648", "42\t", "42\n", "٤٢", "+", "4 2"],
    "bigint": ["9" * 20],
    MONEY_TYPE: [
        "1,5",
        "10 €",
        "1e16",
        "1e999999999999",
        "9999999999999999.995",
        ".",
        "e3",
        "9" * 5000,
    ],
    "double": ["NaN", "inf", "Infinity", "1d", "0x10", "1e999", "47,5"],
    "timestamp_ntz": [
        *(
            "2016",
            "2016-3-1",
            "17.03.2016",
            "2015-02-29",
            "0000-01-01",
            "2016-03-01T",
            "now",
        ),
        *(
            "2016-03-01 10:00",
            "2016-03-01 24:00:00",
            "2016-03-01 10:00:60",
            "2016-03-01 10:00:00.",
        ),
        *("2016-03-01 10:00:00Z", "2016-03-01\t", "9999-12-31 23:59:59.5"),
    ],
}


def apply(spark, transform, values):
    df = spark.createDataFrame(pa.table({"text": pa.array(values, pa.string())}))
    return df.select(transform(F.col("text"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", PARSEABLE_VALUES)
def test_safe_cast_returns_parsed_value_or_null(spark, data_type, ansi):
    expected = PARSEABLE_VALUES[data_type] | dict.fromkeys(
        [None, "", "  ", *UNPARSEABLE_VALUES[data_type]]
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = apply(spark, lambda col: safe_cast(col, data_type), list(expected))
    assert dict(zip(expected, actual, strict=True)) == expected


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0159.e+- ", max_size=9), min_size=100, max_size=100))
def test_money_cast_matches_python_decimal(spark, texts):
    def parse_money(text):
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            amount = Decimal(text)
            if amount.copy_abs() < 10**16:
                return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        return None

    assert apply(spark, lambda col: safe_cast(col, MONEY_TYPE), texts) == list(
        map(parse_money, texts)
    )


def test_safe_cast_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="no parser"):
        safe_cast(F.col("text"), "boolean")


def test_recode_ignores_ascii_case_and_preserves_unmapped_codes(spark):
    kelvin_sign_code = "automatiK"
    codes = ["manuell", "AutoMATIK", None, "CVT", "manuell,automatik", kelvin_sign_code]
    labels = apply(
        spark, lambda code: recode(code, TRANSLATIONS["gearbox"], "Unknown"), codes
    )
    assert labels == [
        "Manual",
        "Automatic",
        "Unknown",
        "CVT",
        "manuell,automatik",
        kelvin_sign_code,
    ]


def test_band_includes_lower_bound_and_maps_null_to_last_band(spark):
    labels = apply(
        spark,
        lambda col: band(col.cast("int"), [10, 20], "abc"),
        ["9", "10", "20", None],
    )
    assert labels == ["a", "b", "c", "c"]


def test_composite_key_keeps_separator_for_null_component(spark):
    keys = apply(
        spark,
        lambda model: composite_key([F.lit("opel"), model], " | "),
        ["adam", None],
    )
    assert keys == ["opel | adam", "opel | "]
