"""Routine write operations on a loaded camp model. Each is validated and committed atomically.

Rows are timestamped with ``at``, which defaults to the current time.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.changes.guarded import insert_rows, get_matching_rows, update_rows
from tallyhouse.changes.ledger import filter_new_rows
from tallyhouse.errors import ChangeRefused
from tallyhouse.functions.clock import timestamp_literal, resolve_run_time
from tallyhouse.model import CAMP_MODEL
from tallyhouse.model.camp import PAID
from tallyhouse.operators.joins import lookup
from tallyhouse.sources import Store


def enrol_students(store: Store, requests: DataFrame) -> DataFrame:
    """Enrol students in active sessions, skipping existing enrolments.

    ``requests`` must have ``student_id`` and ``schedule_id`` columns. Returns the new enrolments.
    """
    key_columns = CAMP_MODEL["student_schedule"].key
    new_enrolments = filter_new_rows(
        requests.select(*key_columns).distinct(), store, "student_schedule", key_columns
    )
    with store.change() as transaction:
        enrolled = insert_rows(
            transaction, CAMP_MODEL, "student_schedule", new_enrolments
        )
        inactive_sessions = store["schedule"].where("NOT is_active")
        if row := lookup(
            enrolled, inactive_sessions, "schedule_id", "left_semi"
        ).first():
            raise ChangeRefused(f"Session {row.schedule_id} is not active")
    return enrolled


def record_payments(
    store: Store, payments: DataFrame, at: datetime | None = None
) -> DataFrame:
    """Record payments for billed fees by inserting paid rows and keeping the unpaid rows.

    ``payments`` must have ``student_id``, ``camp_year`` and ``payment_date`` columns. The whole
    batch is rejected if any fee was never billed or is already paid.
    """
    fee_key = ["student_id", "camp_year"]
    at = resolve_run_time(at)
    due_date = F.min("payment_due_date").alias("payment_due_date")
    bills = store["map_student_payment"].groupBy(fee_key).agg(due_date)
    paid_rows = lookup(payments, bills, fee_key, "left").withColumns(
        {
            "payment_status_id": lit(PAID),
            "created_date": timestamp_literal(at),
            "updated_date": timestamp_literal(at),
        }
    )
    with store.change() as transaction:
        return insert_rows(transaction, CAMP_MODEL, "map_student_payment", paid_rows)


def change_sessions(
    store: Store, where: Column, at: datetime | None = None, **assignments: Column
) -> DataFrame:
    """Move, reassign or cancel the matching sessions, and queue a notification for each.

    Returns the new notifications.
    """
    at = resolve_run_time(at)
    notifications = get_matching_rows(store, CAMP_MODEL, "schedule", where).select(
        "schedule_id",
        lit(False).alias("notify_status"),
        timestamp_literal(at).alias("created_date"),
    )
    with store.change() as transaction:
        timestamped_assignments = {**assignments, "updated_date": timestamp_literal(at)}
        update_rows(transaction, CAMP_MODEL, "schedule", where, timestamped_assignments)
        return insert_rows(
            transaction,
            CAMP_MODEL,
            "notifications",
            notifications,
            number_by=["schedule_id"],
        )


def deactivate_users(
    store: Store, where: Column, at: datetime | None = None
) -> DataFrame:
    """Soft-delete the matching users by setting ``is_active`` to false.

    Returns the ids of the matching users that were previously active.
    """
    should_deactivate = where & col("is_active")
    matching_users = get_matching_rows(store, CAMP_MODEL, "user", should_deactivate)
    assignments = {
        "is_active": lit(False),
        "updated_date": timestamp_literal(resolve_run_time(at)),
    }
    with store.change() as transaction:
        update_rows(transaction, CAMP_MODEL, "user", should_deactivate, assignments)
    return matching_users.select("user_id")
