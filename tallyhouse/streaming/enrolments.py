"""Validate and count a stream of camp session enrolments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.camp.people import IS_STUDENT
from tallyhouse.changes.ledger import prune_to_range, filter_new_rows
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.operators.constraints import flag_orphans
from tallyhouse.sources import Draft, Store, Tables
from tallyhouse.sources.folders import materialize
from tallyhouse.streaming.increments import follow
from tallyhouse.streaming.state import StatePartitioner

HEADCOUNTS_TABLE = "session_headcounts"
ACCEPTED_TABLE = "accepted_enrolments"
QUARANTINE = "enrolment_quarantine"

SESSIONS_PER_SLICE = 1 << 18

_KEY = ["student_id", "schedule_id"]
_REJECTION_REASONS = {"unknown_student": "no_student", "unknown_session": "no_session"}


def count_session_heads(
    streams: Tables, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``session_headcounts``: the number of distinct students enrolled per session.

    Enrolments with an unknown student or session are quarantined with a rejection reason. All three
    tables are partitioned by session id range; a micro-batch reads only affected partitions.
    """
    state = StatePartitioner(store, "schedule_id", SESSIONS_PER_SLICE)

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        partitions = state.touched_by(batch)
        state_tables = state.read(
            partitions, ACCEPTED_TABLE, QUARANTINE, HEADCOUNTS_TABLE
        )
        lookup_tables = {
            **prune_to_range(
                store,
                "camp_users",
                batch.selectExpr("student_id AS user_id"),
                "user_id",
            ),
            **prune_to_range(store, "camp_schedule", batch, "schedule_id"),
        }
        validated = materialize(
            _judge(
                filter_new_rows(batch.distinct(), state_tables, ACCEPTED_TABLE, _KEY),
                lookup_tables,
            )
        )
        accepted = validated.where("reason IS NULL").drop("reason")
        rejected = filter_new_rows(
            validated.where("reason IS NOT NULL"), state_tables, QUARANTINE, _KEY
        )
        state.write(draft, ACCEPTED_TABLE, accepted)
        state.write(draft, QUARANTINE, rejected)

        headcounts = accepted.selectExpr("schedule_id", "1L AS students")
        if HEADCOUNTS_TABLE in state_tables:
            headcounts = headcounts.union(state_tables[HEADCOUNTS_TABLE])
        headcounts = headcounts.groupBy("schedule_id").agg(
            F.sum("students").alias("students")
        )
        state.write(draft, HEADCOUNTS_TABLE, headcounts, replacing=partitions)

    return follow(
        streams["student_schedule"],
        store,
        "count_session_heads",
        process_batch,
        interval,
    )


def _judge(enrolments: DataFrame, tables: Tables) -> DataFrame:
    students = tables["camp_users"].where(IS_STUDENT).select("user_id")
    sessions = tables["camp_schedule"].select("schedule_id")
    flagged = flag_orphans(enrolments, "student_id", students, "no_student")
    flagged = flag_orphans(flagged, "schedule_id", sessions, "no_session")
    return flagged.select(
        *_KEY, first_matching_label(_REJECTION_REASONS).alias("reason")
    )
