"""Tests for the expense close, the camp year close, and constraint validation on a loaded model."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.changes import (
    erasure,
    expenses,
    feed,
    housekeeping,
    payments,
    statements,
)
from tallyhouse.changes.change_log import CHANGE_LOG_TABLE, expense_change_log
from tallyhouse.changes.checked import validated_transaction
from tallyhouse.changes.edits import update_where
from tallyhouse.changes.employees import guarded_employee_update
from tallyhouse.errors import ChangeRefused, ConstraintViolation, RowsInUse
from tallyhouse.model import CAMP_MODEL
from tallyhouse.plans import camp_years, typed_load
from tallyhouse.plans.closing import QUARTER_END, close_expense_books
from tallyhouse.plans.load import load_expense_model, load_if_missing
from tallyhouse.plans.typed_load import (
    rejected_table_name,
    store_expense_tables,
    store_typed_tables,
)
from tallyhouse.sources import Draft, Store, open_store
from tallyhouse.sources.folders import materialize, publish_text
from tallyhouse.sources.layouts import Layout, Sorted
from tests.company import (
    COMPANY_TABLES,
    TODAY,
    days_ago,
    change,
    employee,
    feed_record,
    report,
)
from tests.lines import line, with_line_ids
from tests.support import (
    assert_rows,
    with_read_counter,
    physical_plan,
    make_tables,
    values,
    write_tables,
)


def fail_before_publish(marker: str):
    def failing_publish(spark, location, manifest):
        if marker in manifest:
            raise OSError("power cut")
        return publish_text(spark, location, manifest)

    return "tallyhouse.sources.store.publish_text", failing_publish


def test_typed_load_records_rejection_reasons_and_cascades_rejections(
    spark, company, target
):
    employee_rows = [*map(employee, (1, 3, 3, 4)), employee(2, email_address="e" * 31)]
    source = company | make_tables(spark, employees=employee_rows)
    assert_rows(
        store_expense_tables(spark, source, target),
        [
            ("employee", "stored", 2),
            ("employee", "email_address_width_30", 1),
            ("employee", "primary_key", 2),
            ("expense", "stored", 6),
            ("report", "stored", 2),
            ("report", "employee_id_exists", 5),
        ],
    )
    rejected_df = Store(spark, target)[rejected_table_name("report")].drop("reason")
    assert_rows(
        rejected_df, company["expense_reports"].where("report_id NOT IN (4, 6)")
    )


def test_valid_tables_without_foreign_keys_skip_materialization(
    spark, company, target, reads, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        typed_load,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    source = company | {"expenses": with_read_counter(company["expenses"], reads)}
    store = store_typed_tables(open_store(spark, source, target))
    assert_rows(store["expense"], company["expenses"])
    assert store[rejected_table_name("expense")].columns == [
        *company["expenses"].columns,
        "reason",
    ]
    assert reads.value == 2 * len(COMPANY_TABLES["expenses"])
    validated_dfs = [df for df in materialized_dfs if "reason" in df.columns]
    assert [df.columns[0] for df in validated_dfs] == ["exception_code", "report_id"]
    assert "hashpartitioning(report_id" not in physical_plan(validated_dfs[1])


@pytest.mark.parametrize("layout", [Layout(), Sorted(("employee_id",))])
@pytest.mark.parametrize(
    "ids, refused",
    [
        ([], []),
        (
            [None, 1, 1],
            [(None, "employee_id_required"), (1, "primary_key"), (1, "primary_key")],
        ),
    ],
)
def test_reload_without_valid_rows_empties_table(
    spark, company, tmp_path, target, layout, ids, refused
):
    store = open_store(
        spark, write_tables(tmp_path, employees=map(employee, ids)), target
    )
    with store.change() as draft:
        draft.replace("employee", company["employees"], layout)
    store_typed_tables(store)
    assert store["employee"].isEmpty() and store.files["employee"].layout == layout
    assert_rows(
        store[rejected_table_name("employee")].select("employee_id", "reason"), refused
    )


def test_interrupted_close_resumes_without_duplicate_payments(
    spark, company, target, monkeypatch
):
    source = company | make_tables(
        spark,
        expense_reports=[
            *COMPANY_TABLES["expense_reports"],
            report(8, 1, None, 1, "5"),
            report(9, 1, 1, 1, "70", paid_date=QUARTER_END),
            report(10, 4, 1, 1, "-1"),
        ],
        employee_changes=[
            change(1, 1, "update", 2, cost_center=50),
            change(2, 2, "update", 1, cost_center=60, employee_given_budget=Decimal(1)),
        ],
        expense_feed=[feed_record(1, 4, "250"), feed_record(2, 1, "much")],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(*fail_before_publish(payments.PAYOUTS_TABLE))
        close_expense_books(spark, source, target)
    interrupted_store = Store(spark, target)
    assert values(
        interrupted_store["report"].where("paid_date IS NOT NULL"), "report_id"
    ) == [9]

    # Employee 2 claimed 40.25 dollars, 10.01 euros and the corrected 250 dollars.
    expected = [(10, 1, 1, 5, 0), (50, 1, 3, Decimal("351.86"), Decimal("301.8616"))]
    for _ in range(2):
        assert_rows(close_expense_books(spark, source, target), expected)
    store = Store(spark, target)
    assert store.version == interrupted_store.version + 1
    assert values(store[payments.PAYOUTS_TABLE], "employee_id") == [1, 2]
    assert values(store["report"].where("paid_date IS NOT NULL"), "report_id") == [
        1,
        2,
        5,
        8,
        9,
    ]
    assert values(store[statements.REJECTED_STATEMENTS_TABLE], "statement_id") == [2]
    assert values(store[feed.QUARANTINE_TABLE], "feed_id") == [2]


def test_change_jobs_run_on_model_loaded_from_raw_lines(spark, target):
    payable_fields = {
        "employee_id": 1,
        "approve_date": "now",
        "employee_amount_reimbursement": "3",
    }
    lines = [
        line("employee"),
        line("expense"),
        line("report", expense_id=1, **payable_fields),
    ]
    source = make_tables(
        spark,
        load_rows=with_line_ids(
            *lines, line("expense", expense_id=2, is_deleted_flag=1)
        ),
        employee_changes=[change(1, 1, "update", 1, cost_center=50)],
        expense_feed=[feed_record(1, 1, "4"), feed_record(2, None, "5")],
    )
    load_expense_model(spark, source, target)
    assert_rows(close_expense_books(spark, source, target), [(50, 1, 1, 3, 4)])
    expenses.purge_deleted_expenses(spark, source, target)
    expenses.append_new_expenses(spark, source, target)
    store = Store(spark, target)
    assert_rows(
        store["expense"].select("expense_id", "expense_amount"), [(1, 4), (3, 5)]
    )
    assert "expenses" not in store.files


@pytest.fixture
def reads(spark):
    return spark.sparkContext.accumulator(0)


def test_payment_run_scans_reports_at_most_twice_and_preserves_invalid_rows(
    spark, company, target, reads
):
    duplicate_reports = [
        report(1, 1, 1, 1, "5"),
        report(1, 1, 1, 1, "5"),
        report(1, 1, 1, 1, None),
    ]
    unpayable_reports = [
        report(2, None, 1, 1, "5"),
        report(3, 99, 1, 1, "5"),
        report(4, 2, 1, 1, "-5"),
        report(5, 1, None, 1, "5", approve_date=None),
    ]
    [reports_df] = make_tables(
        spark, expense_reports=duplicate_reports + unpayable_reports
    ).values()
    source = company | {"expense_reports": with_read_counter(reports_df, reads)}
    payouts_df = payments.reimbursement_payment_run(spark, source, target, QUARTER_END)
    assert_rows(payouts_df.select("employee_id", "reports", "amount"), [(1, 2, 10)])
    stored_df = Store(spark, target)["expense_reports"]
    assert_rows(stored_df.drop("paid_date"), reports_df.drop("paid_date"))
    assert values(stored_df.where("paid_date IS NOT NULL"), "report_id") == [1, 1]
    assert reads.value <= 2 * reports_df.count()


def test_updates_are_computed_once_for_both_output_tables(spark, target, reads):
    updates = [
        change(n, n, "update", employee_id, cost_center=n)
        for n, employee_id in enumerate((1, 1, None, 99))
    ]
    employee_rows = [*map(employee, (1, 1, 2, None))]
    source = make_tables(spark, employees=employee_rows, employee_changes=updates)
    source["employee_changes"] = with_read_counter(source["employee_changes"], reads)
    updated_df = guarded_employee_update(spark, source, target)
    assert_rows(
        updated_df.select("employee_id", "cost_center"),
        [(1, 1), (1, 1), (2, 10), (None, 10)],
    )
    assert_rows(
        Store(spark, target)[statements.INITIAL_COST_CENTERS_TABLE], [(1, 10), (1, 10)]
    )
    assert reads.value <= 3 * len(updates)


@pytest.fixture
def dropped_reads(reads, monkeypatch):
    """Count the rows that validation checks read from the directories a transaction drops."""
    original_difference = Draft.difference

    def counting_difference(draft, name):
        dropped_df, added_df = original_difference(draft, name)
        return with_read_counter(dropped_df, reads), added_df

    monkeypatch.setattr(Draft, "difference", counting_difference)
    return reads


def test_validation_checks_share_one_scan_of_replaced_rows(
    spark, company, target, dropped_reads
):
    store_typed_tables(open_store(spark, company, target))
    source = make_tables(
        spark, employee_changes=[change(1, 1, "update", 2, cost_center=50)]
    )
    assert values(guarded_employee_update(spark, source, target), "cost_center") == [
        10,
        20,
        30,
        50,
    ]
    assert dropped_reads.value == len(COMPANY_TABLES["employees"])


def test_merging_corrections_skips_scan_for_deleted_keys(
    spark, company, target, dropped_reads
):
    store_typed_tables(open_store(spark, company, target))
    records = [
        feed_record(1, 1, "4"),
        feed_record(1, 1, "4"),
        feed_record(2, 50, "5"),
        feed_record(3, None, "6"),
    ]
    source = make_tables(spark, expense_feed=records)
    merged_df = expenses.merge_expense_corrections(spark, source, target)
    assert values(merged_df, "expense_id") == [
        *values(company["expenses"], "expense_id"),
        50,
    ]
    assert dropped_reads.value == 0


@pytest.fixture(scope="module")
def model(spark, company, tmp_path_factory):
    return store_typed_tables(
        open_store(spark, company, str(tmp_path_factory.mktemp("model")))
    )


@pytest.mark.parametrize(
    "name, keep, assignments, error, message",
    [
        (
            "employees",
            "true",
            {"employee_given_budget": "1"},
            ChangeRefused,
            "may not assign",
        ),
        (
            "employees",
            "true",
            {"employee_given_budget": "NULL"},
            ChangeRefused,
            "may not assign",
        ),
        ("employees", "employee_id > 1", {}, ChangeRefused, "never deleted"),
        ("employees", "true", {"employee_id": "NULL"}, RowsInUse, "report.employee_id"),
        ("expenses", "expense_id > 1", {}, RowsInUse, "report.expense_id"),
        (
            "expenses",
            "true",
            {"expense_currency": "repeat('x', 11)"},
            ConstraintViolation,
            "width",
        ),
        (
            "expense_reports",
            "true",
            {"employee_id": "99"},
            ConstraintViolation,
            "id_exists",
        ),
        (
            "expense_reports",
            "true",
            {"report_id": "1"},
            ConstraintViolation,
            "primary_key",
        ),
    ],
)
def test_transaction_violating_model_constraints_is_rejected(
    model, name, keep, assignments, error, message
):
    types = dict(model[name].dtypes)
    columns = {
        column: expr(sql).cast(types[column]) for column, sql in assignments.items()
    }
    with pytest.raises(error, match=message), validated_transaction(
        model, erasing=True
    ) as draft:
        draft.replace(name, model[name].where(keep).withColumns(columns))
    assert Store(model.spark, model.root).version == 1


def test_append_rejects_existing_primary_key(model):
    with pytest.raises(ConstraintViolation, match="primary_key"), validated_transaction(
        model
    ) as draft:
        draft.append("expenses", model["expenses"].where("expense_id = 1"))


def test_upsert_on_non_key_column_cannot_remove_referenced_key(model):
    rekeyed_df = model["expenses"].withColumn("expense_id", col("expense_id") + 50)
    with pytest.raises(RowsInUse), validated_transaction(model) as draft:
        draft.upsert("expenses", rekeyed_df, ["expense_category"])


@pytest.mark.parametrize("steps", [("upsert", "remove"), ("remove", "upsert")])
def test_upsert_does_not_mask_delete_in_same_transaction(model, steps):
    expenses_df = model["expenses"]
    args_by_step = {
        "upsert": (expenses_df.where("expense_id = 2"), ["expense_id"]),
        "remove": (expenses_df.where("expense_id = 1").select("expense_id"),),
    }
    with pytest.raises(RowsInUse), validated_transaction(model) as draft:
        for step in steps:
            getattr(draft, step)("expenses", *args_by_step[step])


def test_year_close_archives_once_and_excludes_erased_users(spark, target, monkeypatch):
    # Students 2 and 6 are inactive. Parent 1 has no other child, and student 6 is also a staff member.
    parent_by_student = {2: 1, 4: 3, 6: 3}
    lines = with_line_ids(
        *[
            line("user", user_id=n, is_active=int(n not in (2, 6)))
            for n in (1, 2, 3, 4, 6)
        ],
        *[line("parent", parent_id=n) for n in (1, 3)],
        *[
            line("student", student_id=n, primary_parent_id=parent_by_student[n])
            for n in parent_by_student
        ],
        line("staff", staff_id=6),
        *[line("map_user_role", user_id=n) for n in (1, 4, None)],
        line("schedule", schedule_id=1, class_date="2022-12-31", is_active=0),
        line("schedule", schedule_id=2, class_date="2023-1-1", staff_id=6),
        *[
            line("student_schedule", student_id=n, schedule_id=s)
            for n in (2, 4)
            for s in (1, 2)
        ],
        line("notifications", schedule_id=1),
        line("payment_status"),
        *[
            line("map_student_payment", student_id=4, camp_year=year)
            for year in ("2022", "22")
        ],
        line("release_type"),
        line("map_student_release", student_id=4, release_start_date="2022-1-1"),
        line("map_student_release", student_id=4, release_end_date="2022-8-1"),
        line("map_student_release", student_id=6, release_end_date="2023-8-1"),
    )
    source = make_tables(spark, load_rows=lines)
    initial_store = load_if_missing(open_store(spark, source, target), CAMP_MODEL)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(*fail_before_publish("closed_year"))
        camp_years.close_camp_year(spark, {}, target)
    assert Store(spark, target).files == initial_store.files

    for _ in range(2):
        assert_rows(
            camp_years.close_camp_year(spark, {}, target).where("loaded > remaining"),
            [
                ("user", 5, 2, 0, 3),
                ("parent", 2, 1, 0, 1),
                ("student", 3, 1, 0, 2),
                ("map_user_role", 3, 1, 0, 2),
                ("schedule", 2, 0, 1, 1),
                ("student_schedule", 4, 2, 1, 1),
                ("notifications", 1, 0, 1, 0),
                ("map_student_payment", 2, 0, 1, 1),
                ("map_student_release", 3, 0, 1, 2),
            ],
        )
    store = Store(spark, target)
    assert store.version == initial_store.version + 1
    assert_rows(
        store["archive_2022_schedule"],
        initial_store["schedule"].where("schedule_id = 1"),
    )
    assert_rows(store["archive_2022_student_schedule"], [(4, 1)])
    assert_rows(store[erasure.RETAINED_STUDENTS_TABLE], [(6, "named_as_staff")])

    update_where(store, "camp.user", "user_id = 4", is_active=lit(False))
    assert values(erasure.erase_former_students(spark, {}, target), "user_id") == [4]
    assert Store(spark, target)["archive_2022_student_schedule"].isEmpty()
    assert housekeeping.delete_reversed_consents(spark, {}, target).isEmpty()


def test_schedule_rollover_is_idempotent(spark, target):
    def make_session(
        schedule_id, class_date, class_id=None, staff_id=None, is_active=True
    ):
        details = {"class_id": class_id, "staff_id": staff_id, "is_active": is_active}
        return {
            "schedule_id": schedule_id,
            "class_date": class_date,
            "start_time": 0,
            **details,
        }

    july = date(2024, 7, 1)
    next_june = date(2025, 6, 30)
    staff_fields = {"is_active": True, "start_date": july}
    source = make_tables(
        spark,
        camp_schedule=[
            make_session(1, july, staff_id=1),
            make_session(2, july),
            make_session(3, july, class_id=3),
            make_session(4, next_june, class_id=3, is_active=False),
            make_session(5, july, class_id=5, staff_id=2),
            make_session(6, july, class_id=6, is_active=False),
            make_session(7, date(2024, 1, 1)),
        ],
        camp_users=[
            {"user_id": 1, **staff_fields, "end_date": next_june},
            {"user_id": 2, **staff_fields, "end_date": date(2025, 6, 29)},
        ],
        student_schedule=[{"student_id": 1, "schedule_id": 20}],
    )
    columns = ["schedule_id", "source_schedule_id", "class_date", "staff_id"]
    expected = [
        (21, 1, next_june, 1),
        (22, 5, next_june, None),
        (23, 7, date(2024, 12, 30), None),
    ]
    for _ in range(2):
        schedule_df = camp_years.open_next_camp_year(
            spark, source, target, run_time=TODAY
        )
        assert_rows(schedule_df.where("is_active").select(columns), expected)
        assert values(schedule_df.where("updated_date IS NULL"), "schedule_id") == [
            4,
            6,
        ]
    skipped_df = Store(spark, target)[camp_years.SKIPPED_SESSIONS_TABLE].select(
        "source_schedule_id", "reason"
    )
    assert_rows(skipped_df, [(2, "slot_goes_to_earlier_copy"), (3, "slot_is_held")])


def test_change_log_replays_corrections_in_sent_order(spark, company, target):
    in_euros = {"expense_currency": "eur"}
    records = [
        feed_record(1, 1, "20", age=1),
        feed_record(2, 1, "10", age=3),
        feed_record(3, 1, "10.00", age=2),
        feed_record(4, 50, "1") | in_euros,
        feed_record(5, 50, "1") | {"expense_currency": "EUR"},
        feed_record(6, 1, "bad"),
        feed_record(7, None, "7"),
    ]
    paid_reports = [report(1, 2, 1, 9, "1", paid_date=days_ago(1))]
    source = company | make_tables(
        spark, expense_feed=records * 2, expense_reports=paid_reports
    )
    eur_to_usd = Decimal("1.16")
    first_changed_columns = [
        "is_deleted_flag",
        "expense_category",
        "expense_amount",
        "transaction_date",
    ]
    assert_rows(
        expense_change_log(spark, source, target).drop("expense_id", "sent_at"),
        [
            (2, "update", first_changed_columns, 40.25, 10, False),
            (1, "update", ["expense_amount"], 10, 20, True),
            (4, "insert", feed.VALUE_COLUMNS, None, eur_to_usd, False),
            (5, "update", ["expense_currency"], eur_to_usd, eur_to_usd, False),
        ],
    )
    store = Store(spark, target)
    first_change_df = store[CHANGE_LOG_TABLE].where("feed_id = 2")
    assert_rows(
        first_change_df.select("before.*"), company["expenses"].where("expense_id = 1")
    )
    assert values(first_change_df, "after.expense_category") == ["Taxi"]
    assert values(store[feed.QUARANTINE_TABLE], "feed_id") == [6]
