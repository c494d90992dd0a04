from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.expenses.publish import export_and_scan_reports
from tallyhouse.model.expense import REPORT
from tallyhouse.sources.delimited import read_delimited, write_delimited
from tallyhouse.sources.folders import new_scratch_path
from tallyhouse.sources.tables import literal_table
from tests.support import assert_rows

# Fragments for synthetic strings, chosen because delimited formats often corrupt them.
TEXT_FRAGMENTS = [
    "",
    " ",
    ",",
    '"',
    "\\",
    "N",
    "n",
    "0",
    "\n",
    "\r",
    "\t",
    "\0",
    "#",
    "﻿",
    " ",
]


def assert_round_trip(spark, rows, schema):
    path = new_scratch_path(spark, "text")
    write_delimited(literal_table(spark, rows, schema), path)
    assert_rows(read_delimited(spark, path, schema), rows)


def test_special_character_combinations_round_trip(spark):
    texts = [
        None,
        "NULL",
        "null",
        "x" * 100_000,
        *map("".join, product(TEXT_FRAGMENTS, repeat=3)),
    ]
    assert_round_trip(
        spark, [(text, text) for text in texts], "first string, last string"
    )


@settings(max_examples=5)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(),
            st.none() | st.datetimes(datetime(1753, 1, 1)),
            st.none() | st.decimals(Decimal(1 - 10**18), Decimal(10**18 - 1), places=2),
            st.none() | st.booleans(),
        ),
        min_size=40,
    )
)
def test_random_rows_round_trip(spark, rows):
    assert_round_trip(
        spark, rows, "a string, b timestamp_ntz, c decimal(20,2), d boolean"
    )


@pytest.mark.parametrize(
    "content",
    [
        "id,amount\n1,lots\n",
        "id,amount\n1\n",
        "id,amount\n1,2.00,3\n",
        "amount,id\n1,2\n",
    ],
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, str(tmp_path), "id int, amount decimal(20,2)").collect()


def test_report_export_is_partitioned_by_month_with_header(
    spark, sample_folder, target
):
    export_and_scan_reports(spark, sample_folder, target)
    [csv_file] = Path(target).glob("month=2024-02/*.csv")
    header, *records = csv_file.read_text().split("\n")[:-1]
    assert header.split(",") == REPORT.columns
    assert records and all(",2024-02-" in record for record in records)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export_and_scan_reports(spark, sample_folder, target)
