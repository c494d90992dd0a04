"""Tests for the tables that quality and camp jobs write in addition to the rows they return."""

from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tallyhouse.camp.attendance import class_rosters
from tallyhouse.camp.timetable import schedule_notifications
from tallyhouse.operators.constraints import (
    Check,
    ForeignKey,
    ParentTable,
    Unique,
    max_width_check,
)
from tallyhouse.quality.audits import audit_new_constraints, check_date_order
from tallyhouse.quality.keys import check_foreign_keys
from tallyhouse.sources import Store, open_tables
from tallyhouse.sources.tables import literal_table
from tests.company import days_ago, report
from tests.support import assert_rows, make_tables


def test_audits_arbitrary_tables_with_declarative_constraints(spark):
    rows = [(1, "ab ", None), (2, "AB", 1), (3, None, 9), (4, None, 9), (5, "abc", 1)]
    tables = {"parts": literal_table(spark, rows, "id int, code string, whole int")}
    constraints = [
        Unique("parts", "code_unique", ("code",)),
        Unique("parts", "id_unique", ("id",)),
        ForeignKey("parts", "whole_exists", "whole", ParentTable("parts", "id")),
        max_width_check("parts", "code", 2),
        Check("parts", "can't be 1", "id = 1"),
        Unique("parts", "one's \\ own", ("id",)),
    ]
    assert_rows(
        audit_new_constraints(spark, tables, constraints).drop("table_name"),
        [
            ("code_unique", 4, False),
            ("id_unique", 0, True),
            ("whole_exists", 2, False),
            ("code_width_2", 1, False),
            ("can't be 1", 1, False),
            ("one's \\ own", 0, True),
        ],
    )


def test_invalid_rows_are_written_with_all_columns(
    spark, company, empty_folder, target
):
    reports = [
        report(1, 1, 1, 5, "1"),
        report(2, 98, 99, 5, "1", paid_date=days_ago(1)),
    ]
    source = {**open_tables(spark, empty_folder), **company}
    source |= make_tables(spark, expense_reports=reports)
    check_foreign_keys(spark, source, target)
    check_date_order(spark, source, target)
    store, [invalid_row] = Store(spark, target), source["expense_reports"].tail(1)
    assert_rows(
        store["expense_reports_orphans"],
        [(*invalid_row, ["employee_id", "expense_id"])],
    )
    assert_rows(
        store["expense_reports_out_of_order"], [(*invalid_row, "paid_before_approved")]
    )


def test_rosters_are_partitioned_by_class_date(spark, odd_folder, target):
    class_rosters(spark, odd_folder, target)
    rows = (
        Store(spark, target)["rosters"]
        .select("class_date", input_file_name())
        .collect()
    )
    assert rows and all(
        f"/class_date={class_date}/" in file for class_date, file in rows
    )


def test_notification_recipients_are_written_once(spark, odd_folder, target):
    notifications_df = schedule_notifications(spark, odd_folder, target)
    recipients_df = Store(spark, target)["notification_recipients"]
    assert (
        recipients_df.distinct().count()
        == notifications_df.agg(F.sum("recipients")).first()[0]
        > 0
    )
