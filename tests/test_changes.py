"""Tests for the output and idempotency of the change jobs."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit, nullif

from tallyhouse.changes import (
    employees,
    erasure,
    expenses,
    feed,
    history,
    housekeeping,
    payments,
    script,
    totals,
)
from tallyhouse.changes.statements import REJECTED_STATEMENTS_TABLE
from tallyhouse.errors import ChangeRefused, ConstraintViolation
from tallyhouse.model.expense import EMPLOYEE
from tallyhouse.operators.mutations import delete, update
from tallyhouse.sources import Store, open_store
from tests.company import TODAY, days_ago, change, employee, feed_record
from tests.lines import line, with_line_ids
from tests.support import assert_rows, make_tables, values


def amounts_by_expense_id(df) -> dict:
    return dict(df.select("expense_id", "expense_amount").collect())


def test_new_expenses_are_appended_once(spark, company, target):
    records = [
        feed_record(5, None, "1"),
        feed_record(6, None, "2", age=1),
        feed_record(7, None, "1e3"),
    ] * 2
    source = company | make_tables(spark, expense_feed=records)
    assert amounts_by_expense_id(
        expenses.append_new_expenses(spark, source, target)
    ) == {7: 2, 8: 1}

    source |= make_tables(
        spark, expense_feed=[*records, feed_record(4, None, "3", age=9)]
    )
    assert amounts_by_expense_id(
        expenses.append_new_expenses(spark, source, target)
    ) == {9: 3}
    store = Store(spark, target)
    assert_rows(store["expenses"].where("expense_id <= 6"), company["expenses"])
    assert store["expenses"].count() == 9
    quarantined_df = store[feed.QUARANTINE_TABLE].select(
        "feed_id", "expense_amount", "reason"
    )
    assert_rows(quarantined_df, [(7, "1e3", "expense_amount unconvertible")])


def test_late_arriving_correction_does_not_overwrite_newer_value(
    spark, company, target
):
    newer_records = [
        feed_record(2, 1, "2"),
        feed_record(3, 50, "3"),
        feed_record(4, 2, "bad"),
    ]
    for records in (newer_records, newer_records, [feed_record(9, 1, "9", age=1)]):
        source = company | make_tables(spark, expense_feed=records)
        merged_df = expenses.merge_expense_corrections(spark, source, target)
        assert amounts_by_expense_id(merged_df) == amounts_by_expense_id(
            company["expenses"]
        ) | {1: 2, 50: 3}
    assert values(Store(spark, target)[feed.QUARANTINE_TABLE], "feed_id") == [4]


@pytest.fixture
def batches(spark, company):
    return company | make_tables(
        spark,
        expense_feed=[
            feed_record(1, 1, "1", batch=1),
            feed_record(2, None, "", batch=1),
            feed_record(3, None, "3", batch=2),
            feed_record(4, 50, "4", batch=2),
            feed_record(5, 2, "5", batch=3),
            feed_record(6, None, "6", batch=3),
        ],
    )


def test_single_violation_discards_entire_batch(spark, batches, target):
    for _ in range(2):
        result_df = expenses.apply_batches_atomic(spark, batches, target)
        assert amounts_by_expense_id(result_df) == amounts_by_expense_id(
            batches["expenses"]
        ) | {2: 5, 7: 6}
    violations = [(1, 2, "expense_amount unconvertible"), (2, 4, "expense_id unknown")]
    assert_rows(Store(spark, target)["discarded_batches"], violations)


def test_validation_failure_prevents_commit(spark, batches, target):
    duplicated = {"expenses": batches["expenses"].union(batches["expenses"])}
    with pytest.raises(ConstraintViolation, match="primary_key"):
        expenses.apply_batches_atomic(spark, batches | duplicated, target)
    assert list(Store(spark, target)) == []


def test_purged_rows_are_archived_and_ids_are_not_reused(spark, company, target):
    outcomes_df = expenses.purge_deleted_expenses(spark, company, target)
    assert_rows(outcomes_df, [(5, 1, 0, "blocked"), (6, 0, 0, "purged")])
    store = Store(spark, target)
    assert_rows(store["expenses"], company["expenses"].where("expense_id != 6"))
    assert_rows(store["purged_expenses"], company["expenses"].where("expense_id = 6"))

    source = company | make_tables(spark, expense_feed=[feed_record(1, None, "1")])
    assert values(
        expenses.append_new_expenses(spark, source, target), "expense_id"
    ) == [7]


def test_incremental_totals_are_idempotent_and_match_full_rebuild(
    spark, company, target
):
    store = open_store(spark, company, target)
    totals.build_totals(store)
    corrections = make_tables(
        spark, expense_feed=[feed_record(1, 1, "2"), feed_record(2, 50, "3")]
    )
    for _ in range(2):
        totals.apply_corrections_incrementally(
            store, feed.convert_records(corrections["expense_feed"])
        )
    incremental_df = store[totals.TOTALS_TABLE]
    assert_rows(
        incremental_df.where("currency = 'usd'"),
        [("", "usd", 1, 5), ("taxi", "usd", 2, 5)],
    )
    totals.build_totals(store)
    assert_rows(incremental_df, store[totals.TOTALS_TABLE])


def test_payment_run_is_idempotent(spark, company, target):
    payouts_df = payments.reimbursement_payment_run(spark, company, target, TODAY)
    assert_rows(payouts_df, [(2, "Kim No2", 3, Decimal("351.86"), TODAY)])
    assert payments.reimbursement_payment_run(spark, company, target, TODAY).isEmpty()
    store = Store(spark, target)
    assert store["payouts"].count() == 1
    assert values(
        store["expense_reports"].where("paid_date IS NOT NULL"), "report_id"
    ) == [1, 2, 5]
    assert_rows(
        *[tables["expense_reports"].drop("paid_date") for tables in (store, company)]
    )


def test_detected_exceptions_are_recorded_once(spark, company, target):
    for _ in range(2):
        housekeeping.record_detected_exceptions(spark, company, target)
    recorded_df = Store(spark, target)["expense_exceptions"].select(
        "exception_code", "expense_id"
    )
    expected = [
        ("over_budget", 4),
        ("unsupported_currency", 4),
        ("unsupported_currency", 5),
    ]
    assert_rows(recorded_df, expected)


def test_update_statements_are_atomic(spark, company, target):
    statements = [
        change(1, 1, "update", 2, cost_center=50),
        change(2, 1, "update", 99, employee_given_budget=Decimal(100)),
        change(3, 2, "update", 2, email_address="e" * 31, last_name=None),
        change(4, 3, "update", 4, manager_id=None),
    ]
    source = company | make_tables(spark, employee_changes=statements)
    expected_df = company["employees"].withColumn(
        "manager_id", nullif("manager_id", lit(3))
    )
    for _ in range(2):
        assert_rows(
            employees.guarded_employee_update(spark, source, target), expected_df
        )
    assert_rows(
        Store(spark, target)[REJECTED_STATEMENTS_TABLE],
        [
            (1, "update", "employee_given_budget may not be changed"),
            (2, "update", "email_address is wider than 30"),
            (2, "update", "last_name is required"),
        ],
    )


def test_inserts_enforce_required_columns_and_are_idempotent(spark, company, target):
    fields = {
        name: value for name, value in employee(0).items() if name != "employee_id"
    }
    partial_insert = change(2, 2, "insert", None, **fields) | {
        "assigned_columns": list(fields)[1:]
    }
    statements = [change(1, 1, "insert", 1, **fields), partial_insert]
    source = company | make_tables(spark, employee_changes=statements)
    assert values(
        employees.append_partial_employees(spark, source, target), "employee_id"
    ) == [5]
    assert employees.append_partial_employees(spark, source, target).isEmpty()
    store = Store(spark, target)
    assert values(store["employees"], "employee_id") == [1, 2, 3, 4, 5]
    assert_rows(
        store[REJECTED_STATEMENTS_TABLE], [(2, "insert", "first_name is required")]
    )


def test_employee_deletes_are_rejected_with_reason(spark, company, target):
    statements = [change(n, n, "delete", n) for n in (1, 2, 99)]
    source = company | make_tables(spark, employee_changes=statements)
    assert_rows(
        employees.guarded_employee_delete(spark, source, target),
        [
            (1, 1, 0, "refused_guard"),
            (2, 1, 1, "refused_reference"),
            (99, 0, 0, "no_match"),
        ],
    )
    store = Store(spark, target)
    assert list(store) == [REJECTED_STATEMENTS_TABLE]
    assert_rows(
        store[REJECTED_STATEMENTS_TABLE],
        [(n, "delete", EMPLOYEE.delete_refusal) for n in (1, 2)],
    )


def test_protected_column_update_is_rejected_even_if_no_rows_match(company):
    noop_assignment = {"employee_given_budget": col("employee_given_budget")}
    with pytest.raises(ChangeRefused, match="employee_given_budget"):
        update(company["employees"], lit(False), noop_assignment, EMPLOYEE.protected)


def test_assignments_use_pre_update_values(company):
    assignments = {"first_name": col("last_name"), "last_name": col("first_name")}
    swapped_df = update(company["employees"], expr("manager_id = 3"), assignments)
    assert values(swapped_df.where("last_name = 'Kim'"), "first_name") == ["No4"]


def test_guarded_delete_succeeds_only_if_no_rows_match(company):
    employees_df = company["employees"]
    referencing_tables = {"reports": company["expense_reports"].select("employee_id")}
    guards = (referencing_tables, EMPLOYEE.delete_refusal)
    assert delete(employees_df, expr("manager_id = 99"), *guards).count() == 4
    with pytest.raises(ChangeRefused, match="reports still refers"):
        delete(employees_df, expr("employee_id = 2"), *guards)
    with pytest.raises(ChangeRefused, match="is_active_flag"):
        delete(employees_df, expr("employee_id = 1"), *guards)


def test_discarded_batch_is_not_retried_after_missing_id_is_inserted(
    spark, company, target
):
    records = [
        feed_record(1, None, "6"),
        feed_record(2, 7, "999", batch=2),
        feed_record(3, 1, "9", batch=2),
    ]
    source = company | make_tables(spark, expense_feed=records)
    for _ in range(2):
        result_df = expenses.apply_batches_atomic(spark, source, target)
        assert amounts_by_expense_id(result_df) == amounts_by_expense_id(
            company["expenses"]
        ) | {7: 6}


def test_totals_refresh_only_when_stale(spark, company, target):
    def refresh_taxi_totals(*records):
        source = company | make_tables(spark, expense_feed=list(records))
        totals_df = totals.refresh_category_totals(spark, source, target)
        return values(totals_df.where("category = 'taxi'"), "amount")

    assert refresh_taxi_totals(feed_record(1, 1, "2")) == [2]
    updated_source = company | make_tables(
        spark, expense_feed=[feed_record(2, 1, "500")]
    )
    expenses.merge_expense_corrections(spark, updated_source, target)
    assert refresh_taxi_totals(feed_record(2, 1, "500")) == [500]
    version = Store(spark, target).version
    assert refresh_taxi_totals() == [500] and Store(spark, target).version == version


def test_cost_center_history_is_preserved_after_updates_are_applied(
    spark, company, target
):
    cost_center_update = change(1, 1, "update", 2, age=2, cost_center=50)
    source = company | make_tables(spark, employee_changes=[cost_center_update])
    for _ in range(2):
        employees.guarded_employee_update(spark, source, target)
    history_df = history.cost_center_history(spark, source, target).where(
        "employee_id = 2"
    )
    assert_rows(
        history_df, [(2, 1, 10, None, days_ago(2)), (2, 2, 50, days_ago(2), None)]
    )
    spend_df = history.spend_by_cost_center_as_of(
        spark, open_store(spark, source, target)
    )
    expected = [(10, 1, 0, Decimal("40.25")), (50, 1, 1, Decimal("11.61"))]
    assert_rows(spend_df.where("cost_center IN (10, 50)"), expected)


def test_script_statements_run_sequentially_and_exactly_once(spark, target):
    lines = with_line_ids(
        line("employee", employee_id=1, is_active_flag=0),
        line("employee", employee_id=2, email_address="e" * 24),
        *[line("expense", expense_id=n, is_deleted_flag=int(n < 3)) for n in (1, 2, 3)],
        line("report", employee_id=1, expense_id=1),
        *[line("exception", expense_id=n) for n in (1, 2, 2, None)],
    )
    source = make_tables(spark, load_rows=lines)
    script.change_loaded_model(
        spark, source, target, statements=script.YEAR_END_CLEANUP[:7]
    )
    assert_rows(
        script.change_loaded_model(spark, source, target),
        [
            (1, 1, "refused_guard", 2),
            (2, 1, "refused_reference", 2),
            (3, 1, "refused_guard", 2),
            (4, 1, "applied", 2),
            (5, 2, "refused_value", 2),
            (6, 2, "refused_reference", 3),
            (7, 2, "applied", 2),
            (8, 1, "applied", 2),
        ],
    )
    store = Store(spark, target)
    assert values(store["expense"], "expense_id") == [1, 3]
    assert values(store["employee"], "email_address") == ["1", "e" * 24]
    assert (
        "email_address"
        in store[script.STATEMENT_LOG_TABLE].where("statement = 5").first().reason
    )


def test_student_erasure_cascades_to_dependent_rows_and_unreferenced_parents(
    spark, target
):
    def make_student(user_id, parent_id, active=False):
        fields = {"date_of_birth": TODAY.date(), "primary_parent_id": parent_id}
        return {"user_id": user_id, "is_active": active, **fields}

    parents = [{"user_id": n, "is_active": True} for n in (10, 11, 12)]
    students = [
        make_student(1, 10),
        make_student(2, 11),
        make_student(3, 11, True),
        make_student(4, 4),
        make_student(5, 12),
    ]
    source = make_tables(
        spark,
        camp_users=parents + students,
        camp_schedule=[{"schedule_id": 1, "staff_id": 5}],
        student_schedule=[{"student_id": n, "schedule_id": 1} for n in (1, 1, 3, 99)],
        student_payments=[{"student_id": 2}],
        student_consents=[],
    )
    expected = [
        (1, "student", 2, 0, 0),
        (2, "student", 0, 1, 0),
        (10, "parent", 0, 0, 0),
    ]
    assert_rows(erasure.erase_former_students(spark, source, target), expected)
    store = Store(spark, target)
    assert values(store["camp_users"], "user_id") == [3, 4, 5, 11, 12]
    assert values(store["student_schedule"], "student_id") == [3, 99]
    assert_rows(
        store[erasure.RETAINED_STUDENTS_TABLE],
        [(4, "named_as_parent"), (5, "named_as_staff")],
    )
