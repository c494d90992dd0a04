"""Camp year rollover: close the previous year and schedule the next."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lit, when

from tallyhouse.changes.archive import get_archive_name, archive_year
from tallyhouse.changes.checked import validated_transaction
from tallyhouse.changes.erasure import stage_erasure
from tallyhouse.changes.ledger import get_next_available_id
from tallyhouse.errors import ConstraintViolation
from tallyhouse.functions.clock import timestamp_literal, resolve_run_time
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.model import CAMP_MODEL
from tallyhouse.operators.constraints import row_counts
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.mutations import update
from tallyhouse.operators.ordering import number_rows
from tallyhouse.plans.load import load_if_missing
from tallyhouse.sources import Draft, Source, Tables, open_store
from tallyhouse.sources.folders import materialize, scratch_scope
from tallyhouse.sources.tables import literal_table

# Row count reconciliation per table and closed year.
CLOSINGS_TABLE = "camp_closings"
# The source session of each copy, and the skipped copies with their reasons.
SESSION_ORIGINS_TABLE = "session_origins"
SKIPPED_SESSIONS_TABLE = "skipped_sessions"

# Exactly 52 weeks, so that a copied session falls on the same weekday.
DAYS_TO_NEXT_YEAR = 364

_CLOSING_SCHEMA = "year int, table_name string, loaded bigint, erased bigint, archived bigint, remaining bigint"
_SESSIONS = CAMP_MODEL["schedule"]
_SKIP_REASONS = {
    "slot_is_held": "stored_holder IS NOT NULL",
    "slot_goes_to_earlier_copy": "source_schedule_id > first_source",
}


@scratch_scope()
def close_camp_year(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_time: datetime | None = None,
    year: int = 2022,
) -> DataFrame:
    """Erase former students, archive a year, and return reconciled row counts per camp table.

    The camp model is loaded if missing. The model, the ``archive_<year>_<table>`` tables and
    ``retained_students`` are committed atomically once all constraints pass and the row counts
    reconcile. Idempotent per year: a rerun returns the same counts.
    """
    store = load_if_missing(open_store(spark, source, target), CAMP_MODEL, load_time)
    if (mark := f"closed_year.{year}") not in store.marks:
        with validated_transaction(store, erasing=True) as draft:
            loaded_counts = _count_table_rows(draft, CAMP_MODEL.names)
            stage_erasure(draft)
            retained_counts = _count_table_rows(draft, CAMP_MODEL.names)
            archive_year(draft, year)
            summary = _reconcile_row_counts(draft, year, loaded_counts, retained_counts)
            draft.append(CLOSINGS_TABLE, literal_table(spark, summary, _CLOSING_SCHEMA))
            draft.marks[mark] = True
    return store[CLOSINGS_TABLE].where(col("year") == year).drop("year")


def _count_table_rows(tables: Tables, names: list[str]) -> dict[str, int]:
    return dict(
        row_counts(tables, [name for name in names if name in tables]).collect()
    )


def _reconcile_row_counts(
    draft: Draft,
    year: int,
    loaded_counts: dict[str, int],
    retained_counts: dict[str, int],
) -> list[tuple]:
    """Return per-table counts. Raises unless archived + remaining equals the post-erasure count."""
    archives = {name: get_archive_name(year, name) for name in CAMP_MODEL.names}
    written_counts = _count_table_rows(draft, [*archives, *archives.values()])
    summary = []
    for name, archive in archives.items():
        erased = loaded_counts[name] - retained_counts[name]
        archived = written_counts.get(archive, 0)
        if archived + written_counts[name] != retained_counts[name]:
            raise ConstraintViolation(
                f"The archived and remaining rows of {name} do not add up"
            )
        summary.append(
            (year, name, loaded_counts[name], erased, archived, written_counts[name])
        )
    return summary


@scratch_scope()
def open_next_camp_year(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    year: int = 2024,
    run_time: datetime | None = None,
) -> DataFrame:
    """Copy a year's active sessions forward 52 weeks and return the updated schedule.

    The originals are deactivated. A copy is skipped and recorded in ``skipped_sessions`` if its
    class, date and start time conflict with an existing session or a copy with a lower source ID.
    Other copies record their ``source_schedule_id`` and get IDs above any used by a session or an
    enrolment, so orphaned enrolments cannot match them. Staff stay assigned only if active and
    employed on the new date. Idempotent per year.
    """
    store = open_store(spark, source, target)
    now = timestamp_literal(resolve_run_time(run_time))
    if (mark := f"copied_year.{year}") not in store.marks:
        existing_df = store["camp_schedule"]
        in_year = col("class_date").between(date(year, 1, 1), date(year, 12, 31))
        should_copy = col("is_active") & in_year
        planned_df = materialize(
            _plan_session_copies(existing_df.where(should_copy), existing_df)
        )
        used_ids_df = existing_df.select("schedule_id").union(
            store["student_schedule"].select("schedule_id")
        )
        copies_df = number_rows(
            _clear_unavailable_staff(
                planned_df.where("reason IS NULL"), store["camp_users"]
            ),
            "schedule_id",
            ["source_schedule_id"],
            start=get_next_available_id(store, "camp_schedule", used_ids_df),
        ).withColumns({"created_date": now, "updated_date": now})
        updated_df = update(
            existing_df, should_copy, {"is_active": lit(False), "updated_date": now}
        )
        skipped_df = planned_df.where("reason IS NOT NULL")
        with validated_transaction(store) as draft:
            draft.replace(
                "camp_schedule",
                updated_df.unionByName(copies_df.select(_SESSIONS.columns)),
            )
            draft.append(
                SESSION_ORIGINS_TABLE,
                copies_df.select("schedule_id", "source_schedule_id"),
            )
            draft.append(
                SKIPPED_SESSIONS_TABLE,
                skipped_df.select("source_schedule_id", *_SESSIONS.unique, "reason"),
            )
            draft.marks[mark] = True
    return store["camp_schedule"].join(
        store[SESSION_ORIGINS_TABLE], "schedule_id", "left"
    )


def _plan_session_copies(source_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Shift sessions to their new dates and set a skip ``reason`` on those with a slot conflict."""
    copies_df = source_df.withColumnRenamed(
        "schedule_id", "source_schedule_id"
    ).withColumn("class_date", date_add("class_date", DAYS_TO_NEXT_YEAR))
    slots_df = (
        union_all([copies_df, existing_df])
        .groupBy(*_SESSIONS.unique)
        .agg(
            F.min("schedule_id").alias("stored_holder"),
            F.min("source_schedule_id").alias("first_source"),
        )
    )
    target_slots_df = slots_df.where("first_source IS NOT NULL")
    planned_df = lookup(copies_df, target_slots_df, _SESSIONS.unique, nulls_match=True)
    return planned_df.select(
        *copies_df.columns, first_matching_label(_SKIP_REASONS).alias("reason")
    )


def _clear_unavailable_staff(sessions_df: DataFrame, users_df: DataFrame) -> DataFrame:
    staff_df = users_df.where("is_active").selectExpr(
        "user_id AS staff_id", "start_date", "end_date"
    )
    is_employed = expr(
        "class_date BETWEEN start_date AND coalesce(end_date, class_date)"
    )
    joined_df = lookup(
        sessions_df, staff_df.where("start_date IS NOT NULL"), "staff_id", "left"
    )
    return joined_df.withColumn("staff_id", when(is_employed, col("staff_id")))
