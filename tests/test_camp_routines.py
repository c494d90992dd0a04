import shlex
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.changes.guarded import delete_rows, insert_rows, update_rows
from tallyhouse.cli import main
from tallyhouse.errors import ChangeRefused, ConstraintViolation
from tallyhouse.model import CAMP_MODEL
from tallyhouse.plans.camp_routines import (
    deploy_camp_routines,
    install_routines,
    query_camp,
)
from tallyhouse.sources import Store
from tallyhouse.sources.tables import literal_table
from tests.lines import CAMP_LINES
from tests.support import assert_rows, pushed_filters, make_tables, values

NOW = datetime(2025, 2, 1)


@pytest.fixture(scope="module")
def deployed(spark, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("camp") / "store")
    deploy_camp_routines(spark, make_tables(spark, load_rows=CAMP_LINES), store_dir)
    return store_dir


@pytest.fixture
def store(spark, deployed, target):
    return Store(spark, shutil.copytree(deployed, target))


@pytest.fixture
def camp(store):
    return install_routines(store)


def test_deployment_lists_installed_routines(store):
    routines_df = store["camp_routines"]
    assert set(values(routines_df, "kind")) == {
        "view",
        "function",
        "procedure",
        "guard",
    }
    assert dict(
        routines_df.where("kind = 'view'").select("routine", "row_count").collect()
    ) == {
        "camp_timetable": 2,
        "camp_students": 2,
        "camp_enrolments": 1,
        "camp_unpaid_fees": 1,
        "camp_consents": 1,
        "camp_access": 1,
    }


def test_install_routines_requires_loaded_model(spark, target):
    with pytest.raises(ValueError, match="Load the camp model first"):
        install_routines(Store(spark, target))


@pytest.mark.usefixtures("camp")
def test_table_functions_are_callable_from_sql(spark):
    expected_by_query = {
        "student_name, emergency_phone_number FROM session_roster(1)": [
            ("Sam 2", "555-0100")
        ],
        "schedule_id FROM student_timetable(2, DATE '2024-07-01', DATE '2024-07-01')": [
            (1,)
        ],
        "schedule_id FROM student_timetable(3, DATE '2024-07-01', DATE '2024-07-01')": [],
        "student_id, consent_type FROM consents_in_force(DATE '2030-01-01')": [
            (2, "Consent")
        ],
        "student_id FROM consents_in_force(DATE '2024-06-30')": [],
        "student_id, days_overdue FROM overdue_fees(DATE '2024-07-11')": [(2, 10)],
    }
    for query, expected in expected_by_query.items():
        assert_rows(spark.sql(f"SELECT {query}"), expected)


def test_enrolment_skips_duplicates_and_rejects_invalid_requests(spark, camp):
    def enrol(*pairs):
        return camp.enrol_students(
            literal_table(spark, pairs, "student_id int, schedule_id int")
        )

    with pytest.raises(ConstraintViolation, match="student_id_exists"):
        enrol((3, 1), (4, 1))
    with pytest.raises(ChangeRefused, match="not active"):
        enrol((3, 1), (3, 2))
    assert_rows(enrol((2, 1), (3, 1), (3, 1)), [(3, 1)])
    assert values(spark.sql("SELECT * FROM session_roster(1)"), "student_id") == [2, 3]


def test_record_payments_rejects_duplicate_and_unbilled_payments(spark, camp):
    def record_payment(student_id):
        schema = "student_id bigint, camp_year string, payment_date date"
        payment_df = literal_table(
            spark, [(student_id, "2024", date(2024, 7, 5))], schema
        )
        camp.record_payments(payment_df, NOW)

    record_payment(2)
    assert spark.table("camp_unpaid_fees").isEmpty()
    with pytest.raises(ConstraintViolation, match="primary_key"):
        record_payment(2)
    with pytest.raises(ConstraintViolation, match="payment_due_date_required"):
        record_payment(3)


def test_session_update_sets_timestamp_and_creates_notification(store, camp):
    predicate = expr("schedule_id = 1")
    with pytest.raises(ConstraintViolation, match="unique_key"):
        camp.change_sessions(predicate, NOW, class_date=lit(date(2024, 7, 2)))
    with pytest.raises(ConstraintViolation, match="staff_id_exists"):
        camp.change_sessions(predicate, NOW, staff_id=lit(1))
    camp.change_sessions(predicate, NOW, is_active=lit(False))
    assert_rows(
        store["schedule"].where(predicate).select("is_active", "updated_date"),
        [(False, NOW)],
    )
    assert_rows(store["notifications"], [(1, 1, False, NOW)])

    with store.change() as txn:
        delete_rows(txn, CAMP_MODEL, "notifications", lit(True))
    assert values(
        camp.change_sessions(predicate, NOW, is_active=lit(True)), "notification_id"
    ) == [2]


def test_users_can_only_be_soft_deleted(store, camp):
    with pytest.raises(ChangeRefused), store.change() as txn:
        delete_rows(txn, CAMP_MODEL, "user", expr("user_id = 4"))
    camp.deactivate_users(expr("user_id = 4"), NOW)
    assert store.spark.table("camp_access").isEmpty()


def test_rejected_statement_rolls_back_transaction(store):
    with pytest.raises(ChangeRefused, match="schedule.class_id"), store.change() as txn:
        deleted_df = delete_rows(txn, CAMP_MODEL, "class", expr("class_id = 2"))
        assert values(deleted_df, "class_id") == [2]
        delete_rows(txn, CAMP_MODEL, "class", expr("class_id = 1"))
    assert values(Store(store.spark, store.root)["class"], "class_id") == [1, 2]


def test_rejects_oversized_values_and_key_updates(store):
    oversized_df = store["class"].withColumn("class_name", lit("x" * 41))
    with pytest.raises(
        ConstraintViolation, match="does not fit"
    ), store.change() as txn:
        insert_rows(txn, CAMP_MODEL, "class", oversized_df)
    with pytest.raises(ChangeRefused, match="class_id"), store.change() as txn:
        update_rows(txn, CAMP_MODEL, "class", lit(True), {"class_id": lit(9)})


@pytest.mark.parametrize(
    "table, column, text",
    [("staff", "end_date", "2020-01-05 junk"), ("class", "is_active", "yes")],
)
def test_inserts_and_updates_reject_strings_that_fail_load_validation(
    store, table, column, text
):
    with pytest.raises(ConstraintViolation, match=column), store.change() as txn:
        insert_rows(txn, CAMP_MODEL, table, store[table].withColumn(column, lit(text)))
    with pytest.raises(ConstraintViolation, match=column), store.change() as txn:
        update_rows(txn, CAMP_MODEL, table, "true", {column: lit(text)})


def test_routines_are_available_in_new_spark_session(spark, deployed):
    reopened_store = Store(spark.newSession(), deployed)
    assert_rows(
        query_camp(reopened_store, "SELECT student_name FROM session_roster(1)"),
        [("Sam 2",)],
    )


def test_views_and_functions_compare_text_ignoring_case_and_trailing_spaces(store):
    sql = """SELECT student_name, consent_type FROM session_roster(1) JOIN camp_consents
             USING (student_id) WHERE consent_type = 'CONSENT ' AND student_name LIKE 'sam%'"""
    result_df = query_camp(store, sql)
    assert result_df.dtypes == [("student_name", "string"), ("consent_type", "string")]
    assert_rows(result_df, [("Sam 2", "Consent")])


def test_session_roster_pushes_down_schedule_id_filter(store):
    filters = pushed_filters(query_camp(store, "SELECT * FROM session_roster(1)"))
    assert sum("EqualTo(schedule_id,1)" in scan for scan in filters) == 2


def test_listed_commands_run_via_cli(spark, store, tmp_path, capsys):
    commands = dict(store["camp_routines"].select("routine", "command").collect())

    def run_routine(routine, options=""):
        main(shlex.split(f"{commands[routine]} --store {store.root} {options}")[1:])

    requests_df = literal_table(spark, [(3, 1)], "student_id int, schedule_id int")
    requests_df.write.parquet(str(tmp_path / "requests"))
    run_routine("enrol_students", f"--requests {tmp_path}/requests")
    run_routine(
        "change_sessions", "--where schedule_id=1 --assign 'end_time=start_time + 60'"
    )
    run_routine(
        "update_where",
        """--table user --where user_id=3 --assign "first_name='Lee'" """,
    )
    with pytest.raises(SystemExit):
        run_routine("delete_where", "--table class --where true")
    run_routine("camp_students")
    assert "Lee 3" in capsys.readouterr().out
    updated_df = query_camp(
        Store(spark, store.root), "SELECT end_time FROM camp_enrolments"
    )
    assert values(updated_df, "end_time") == [9 * 3600 + 60] * 2
