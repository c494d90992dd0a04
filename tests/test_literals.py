from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.literals import (
    parse_literal,
    classify_parse_error,
    format_literal,
)
from tallyhouse.model import Kind
from tallyhouse.sources.tables import literal_table
from tests.support import session_settings

LOAD_TIME = datetime(2024, 3, 11, 2, 30)
UID = "0A1B2C3D-0000-0000-0000-00000000000F"

# Literals by kind, with their parsed value or violated rule. The malformed ones are synthetic.
VALID_LITERALS = {
    Kind.ID: {
        "0": 0,
        " -007 ": -7,
        "0" * 500 + "1": 1,
        "-9223372036854775808": -(2**63),
    },
    Kind.INT: {"2147483647": 2**31 - 1, "-2147483648": -(2**31), "-0": 0},
    Kind.TINYINT: {"0": 0, "0255": 255, "-0": 0},
    Kind.BIT: {
        "0": False,
        "-000": False,
        " 2 ": True,
        "-1": True,
        "1" + "0" * 60: True,
    },
    Kind.MONEY: {
        "69": Decimal("69.00"),
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.00" + "4" + "9" * 500: Decimal("0.00"),
        "0" * 500 + "1.5": Decimal("1.50"),
        "999999999999999999.994": Decimal("999999999999999999.99"),
    },
    Kind.DATE: {"2024-2-29": date(2024, 2, 29), " 1753-01-1 ": date(1753, 1, 1)},
    Kind.TIME: {"00:00:00": 0, " 09:30:01 ": 34201, "23:59:59": 86399},
    Kind.DATETIME: {
        "2017-6-15": datetime(2017, 6, 15),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        "now": LOAD_TIME,
        " now-0001 ": datetime(2024, 3, 10, 2, 30),
    },
    Kind.UUID: {f" {UID.lower()} ": UID},
    Kind.TEXT: {"": "", " a ": " a ", "𝒵𝒵𝒵𝒵   ": "𝒵𝒵𝒵𝒵   "},
    Kind.CHAR: {"": "    ", "24": "24  ", "2024  ": "2024"},
}
NON_NUMERIC_LITERALS = [
    "",
    " ",
    "-",
    "+1",
    "1e3",
    "1,000",
    "1 2",
    "\t1",
    "1\n",
    "٣",
    "0x1",
    "NaN",
]
INVALID_LITERALS = {
    Kind.ID: {
        "out_of_range": ["9223372036854775808"],
        "unconvertible": [*NON_NUMERIC_LITERALS, "1.0"],
    },
    Kind.INT: {
        "out_of_range": ["2147483648", "9" * 500],
        "unconvertible": NON_NUMERIC_LITERALS,
    },
    Kind.TINYINT: {
        "out_of_range": ["256", "-1", "70000"],
        "unconvertible": NON_NUMERIC_LITERALS,
    },
    Kind.BIT: {"unconvertible": [*NON_NUMERIC_LITERALS, "true", "0.5"]},
    Kind.MONEY: {
        "out_of_range": ["999999999999999999.995", "9" * 500],
        "unconvertible": [*NON_NUMERIC_LITERALS, "1.", ".5", "1.2.3"],
    },
    Kind.DATE: {
        "unconvertible": [
            "2023-02-29",
            "1752-12-31",
            "24-01-01",
            "2024-01",
            "2024-01-01 00:00:00",
        ]
    },
    Kind.TIME: {
        "unconvertible": ["24:00:00", "9:00:00", "09:60:00", "09:00", "09:00:00.5"]
    },
    Kind.DATETIME: {
        "unconvertible": [
            *(
                "2024-01-01 junk",
                "2024-01-01T00:00:00",
                "2024-01-01  00:00:00",
                "2024-13-01",
            ),
            *(
                "2024-01-01 00:00:00Z",
                "2024-00-10",
                "NOW",
                "now-",
                "now+1",
                "now-12345",
                "today",
            ),
        ]
    },
    Kind.UUID: {
        "unconvertible": ["", UID[:-1], f"{{{UID}}}", UID.replace("F", "G"), f"{UID}\n"]
    },
    Kind.TEXT: {"too_wide": ["abcde", " abcd", "abcd\t"]},
    Kind.CHAR: {"too_wide": ["20245"]},
}


def texts(spark, literals):
    """Build a DataFrame of literals, repartitioned so parsing runs in tasks, not the optimizer."""
    return literal_table(
        spark, [(text,) for text in literals], "text string"
    ).repartition(2)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", VALID_LITERALS)
def test_parses_only_supported_formats(spark, kind, ansi):
    invalid = [None, *sum(INVALID_LITERALS[kind].values(), [])]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        value = parse_literal(col("text"), kind, 4, LOAD_TIME)
        parsed = dict(
            texts(spark, [*VALID_LITERALS[kind], *invalid])
            .select("text", value)
            .collect()
        )
    assert parsed == VALID_LITERALS[kind] | dict.fromkeys(invalid)


@pytest.mark.parametrize("kind", INVALID_LITERALS)
def test_parse_errors_are_classified_by_violated_rule(spark, kind):
    rules = {
        text: rule
        for rule, literals in INVALID_LITERALS[kind].items()
        for text in literals
    }
    assert (
        dict(
            texts(spark, rules)
            .select("text", classify_parse_error(col("text"), kind))
            .collect()
        )
        == rules
    )


@pytest.mark.parametrize("kind", VALID_LITERALS)
def test_format_and_parse_round_trip(spark, kind):
    parsed = texts(spark, [None, *VALID_LITERALS[kind]]).select(
        parse_literal(col("text"), kind, 4).alias("v")
    )
    pairs = parsed.select(
        "v", parse_literal(format_literal(col("v"), kind), kind, 4)
    ).collect()
    assert all(before == after for before, after in pairs)


def test_relative_timestamp_is_null_without_load_time(spark):
    assert (
        texts(spark, ["now"])
        .select(parse_literal(col("text"), Kind.DATETIME))
        .first()[0]
        is None
    )
