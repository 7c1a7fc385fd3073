import datetime as dt
from decimal import Decimal

import pytest

from tests.support import at, evaluate
from weirhouse.functions.parsing import (
    parse_as,
    parse_day_first_date,
    parse_partial_date,
)

PARSE_CASES = {
    "int": {
        " 7 ": 7,
        "+7": 7,
        "-007": -7,
        "2147483648": None,
        "7.0": None,
        "1e3": None,
        "1,200": None,
        "7\n": None,
    },
    "bigint": {"900000000000000270": 900000000000000270, "9223372036854775808": None},
    "double": {
        "1.5": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "-1E-2": -0.01,
        "1e999": None,
        "NaN": None,
        "1d": None,
        ".": None,
    },
    "decimal(10,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1e2": Decimal(100),
        "1e9": None,
    },
    "boolean": {
        "TRUE": True,
        " false ": False,
        "y": None,
        "1": None,
        "truefalse": None,
    },
    "date": {
        "2024-02-29": dt.date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "2024": None,
    },
    "timestamp_ntz": {
        "2024-10-06T02:30:00.123456Z": at("2024-10-06 02:30:00.123456"),
        "2024-03-04 14:30:00.5": at("2024-03-04 14:30:00.500"),
        "2024-20-04 14:30:00": None,
        "2024-03-04 24:00:00": None,
        "2024-03-04T14:30:00+01:00": None,
        "2024-03-04": None,
    },
}


@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_parse_as_parses_valid_strings_and_returns_null_otherwise(spark, data_type):
    padded_cases = {
        f"  {text} ": value for text, value in PARSE_CASES[data_type].items()
    }
    cases = {
        **PARSE_CASES[data_type],
        **padded_cases,
        None: None,
        "": None,
        "n/a": None,
    }
    assert evaluate(spark, parse_as("x", data_type), cases) == list(cases.values())


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="Cannot parse"):
        parse_as("x", "binary")


def test_parse_partial_date_defaults_missing_month_and_day_to_one(spark):
    date_strings = ["1999", "1999-07", "1999-07-04", "1999-13", "0000", "July 1999"]
    expected = [
        dt.date(1999, 1, 1),
        dt.date(1999, 7, 1),
        dt.date(1999, 7, 4),
        None,
        None,
        None,
    ]
    assert evaluate(spark, parse_partial_date("x"), date_strings) == expected


def test_parse_day_first_date_requires_dd_mm_yyyy_prefix(spark):
    date_strings = [
        "03/10/2000, 08:00:00.000 +00:00",
        "31/02/2000",
        "3/10/2000",
        "a/11/2000",
        " 03/10/2000",
        None,
    ]
    assert (
        evaluate(spark, parse_day_first_date("x"), date_strings)
        == [dt.date(2000, 10, 3)] + [None] * 5
    )


def test_strict_mode_raises_on_invalid_date_but_allows_null(spark):
    strict_expr = parse_day_first_date("x", strict=True)
    assert evaluate(spark, strict_expr, ["01/01/2000", None]) == [
        dt.date(2000, 1, 1),
        None,
    ]
    with pytest.raises(Exception, match="Not a dd/MM/yyyy date: 31/02/2000"):
        evaluate(spark, strict_expr, ["31/02/2000"])
