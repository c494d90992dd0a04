from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.camp.attendance import class_rosters
from tallyhouse.catalog import discover_batch_jobs
from tallyhouse.changes.housekeeping import normalise_email_addresses
from tallyhouse.errors import ChangeRefused, ConstraintViolation
from tallyhouse.expenses.listings import employee_directory
from tallyhouse.functions.clock import CLOCK_ENV_VAR
from tallyhouse.model import CAMP_MODEL, EXPENSE_MODEL
from tallyhouse.operators import constraints
from tallyhouse.plans import camp_reports, consolidate, deploy, load
from tallyhouse.quality.audits import audit_declared_constraints
from tallyhouse.quality.raw_values import stamp_report_dates
from tallyhouse.sources import Store, open_store
from tests.company import COMPANY_TABLES, employee
from tests.lines import CAMP_LINES, EXPENSE_LINES, LOAD_TIME, line, with_line_ids
from tests.support import assert_rows, make_tables, values


@pytest.fixture(scope="module")
def source(spark):
    return make_tables(spark, load_rows=EXPENSE_LINES)


def test_load_writes_typed_tables_and_quarantines_invalid_rows(spark, source, target):
    load.load_expense_model(spark, source, target)
    store = Store(spark, target)
    for table in EXPENSE_MODEL.tables:
        expected_dtypes = [(field.name, field.spark_type) for field in table.fields]
        assert store[table.name].dtypes == expected_dtypes
    assert_rows(store["employee"].select("employee_id", "cost_center"), [(1, 10)])
    assert_rows(
        store["report"].select("report_id", "creation_date"),
        [(1, LOAD_TIME - timedelta(3)), (2, LOAD_TIME)],
    )
    reasons = {
        2: "orphan",
        3: "bad_literal",
        5: "duplicate_key",
        6: "missing",
        8: "unknown_table",
        9: "malformed",
    }
    quarantined = [
        (*EXPENSE_LINES[n - 1].values(), reason) for n, reason in reasons.items()
    ]
    assert_rows(store["expense_quarantine"], quarantined)

    with pytest.raises(ConstraintViolation, match="employee has 1 rows, not 0"):
        load.load_expense_model(spark, source, target)


def test_refresh_overwrites_all_existing_rows(spark, source, target):
    load.refresh_expense_model(spark, source, target)
    load.refresh_expense_model(
        spark, make_tables(spark, load_rows=with_line_ids(line("expense"))), target
    )
    store = Store(spark, target)
    assert {name: df.count() for name, df in store.items() if df.count()} == {
        "expense": 1
    }


def test_camp_model_loaded_from_edge_cases_satisfies_all_constraints(
    spark, odd_folder, target
):
    load.refresh_camp_model(spark, odd_folder, target)
    store = Store(spark, target)
    rules = []
    for table in CAMP_MODEL.tables:
        rules += constraints.declared_checks(table) + constraints.declared_keys(table)
        rules += constraints.declared_foreign_keys(CAMP_MODEL, table)
    constraints.enforce_constraints(store, rules)
    generated_ids = values(store["notifications"], "notification_id")
    assert generated_ids and generated_ids == list(range(1, len(generated_ids) + 1))


def test_constraint_audit_detects_each_injected_violation(spark, company):
    invalid_rows = [
        employee(1),
        employee(5, last_name=None),
        employee(6, email_address="e" * 31),
    ]
    tables = company | make_tables(
        spark, employees=COMPANY_TABLES["employees"] + invalid_rows
    )
    assert_rows(
        audit_declared_constraints(spark, tables).where("violations > 0"),
        [
            ("employee", "primary_key", 2),
            ("employee", "last_name_required", 1),
            ("employee", "email_address_width_30", 1),
            ("report", "employee_id_exists", 1),
        ],
    )


def test_interrupted_deployment_resumes_without_reloading_tables(
    spark, source, target, monkeypatch
):
    assert deploy.deploy_next_stage(spark, source, target, LOAD_TIME)
    parent_table_files = Store(spark, target).files

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("tallyhouse.sources.store.publish_text", raise_interrupt)
        deploy.deploy_and_report(spark, source, target)
    assert Store(spark, target).files == parent_table_files
    with pytest.raises(ValueError, match="load time"):
        deploy.deploy_and_report(spark, source, target, datetime(2030, 1, 1))

    for _ in range(2):
        report = deploy.deploy_and_report(spark, source, target, load_time=None)
        assert_rows(report, [(10, Decimal("5.02"))])
    store = Store(spark, target)
    assert store.files["employee"] == parent_table_files["employee"]
    assert store["expense_quarantine"].count() == 6
    for name in deploy.REPORTS:
        deploy.run_report(store, name).collect()


def test_load_time_defaults_to_same_current_timestamp_for_all_rows(spark, monkeypatch):
    monkeypatch.delenv(CLOCK_ENV_VAR)
    source = make_tables(spark, load_rows=with_line_ids(line("report"), line("report")))
    before = datetime.now()
    first, second = values(stamp_report_dates(spark, source), "creation_date")
    assert before <= first == second <= datetime.now()


def list_scratch_tables(spark) -> set[Path]:
    return set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("tallyhouse/scratch-*")
    )


def test_load_cleans_up_scratch_tables_and_dry_run_writes_no_field_values(
    spark, target
):
    source = make_tables(spark, load_rows=CAMP_LINES)
    before = list_scratch_tables(spark)
    load.refresh_camp_model(spark, source, target)
    assert list_scratch_tables(spark) == before

    load.load_dry_run(spark, source)
    written = [
        spark.read.parquet(str(table)).collect()
        for table in list_scratch_tables(spark) - before
    ]
    assert written and "Sam" not in str(written)


def test_rejected_edge_case_lines_are_quarantined_unmodified(spark, odd_folder, target):
    load.refresh_expense_model(spark, odd_folder, target)
    store = open_store(spark, odd_folder, target)
    quarantined = store["expense_quarantine"].drop("reason")
    assert_rows(
        quarantined, store["load_rows"].join(quarantined, "line_id", "left_semi")
    )


def test_jobs_read_loaded_model_instead_of_source(spark, source, company, target):
    load.load_expense_model(spark, source, target)
    assert employee_directory(spark, open_store(spark, company, target)).count() == 1
    assert normalise_email_addresses(spark, company, target).count() == 1
    store = Store(spark, target)
    with pytest.raises(
        ChangeRefused, match="only guarded changes"
    ), store.change() as txn:
        txn.replace("employees", company["employees"])


def test_camp_jobs_are_published_from_loaded_model(spark, target):
    with pytest.raises(ValueError, match="Load the camp model first"):
        camp_reports.publish_camp_jobs(spark, target, ["class_rosters"])
    camp_reports.deploy_camp_and_report(
        spark, make_tables(spark, load_rows=CAMP_LINES), target
    )

    camp = load.open_model(spark.newSession(), target, CAMP_MODEL)
    assert values(camp["student_timetables"], "instructor") == ["Sam 4"]
    assert values(camp["rosters"], "student_name") == ["Sam 2"]
    assert values(camp["emergency_contacts"], "first_phone") == ["5550100"] * 2
    assert values(camp["medical_release_coverage"], "status") == ["consent"]
    assert values(camp["outstanding_payments"], "parent_phone") == ["555-0100"]
    assert class_rosters(camp.spark, camp).count() == 1
    assert values(
        discover_batch_jobs()["user_access_matrix"](camp.spark, camp), "user_id"
    ) == [4]


def test_site_consolidation_is_idempotent_and_assigns_ids_above_max(
    spark, source, company, target
):
    for _ in range(2):
        assert_rows(
            consolidate.consolidate_expense_sites(spark, company | source, target),
            [
                (1, "report", 100, None, None, 8),
                (4, "employee", 100, None, None, None),
                (7, "report", 100, None, None, 9),
            ],
        )
    store = Store(spark, target)
    assert values(store["employees"], "employee_id") == [1, 2, 3, 4, 100]
    assert_rows(
        store["expense_reports"].where("report_id < 8"), company["expense_reports"]
    )
    assert values(
        store[consolidate.ID_MAP_TABLE].where("table_name = 'employee'"), "site_id"
    ) == [1]
    assert store[consolidate.QUARANTINE_TABLE].count() == 6
