"""Process enrolment requests against a loaded camp model in first-come, first-served order."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tallyhouse.changes.ledger import get_existing_rows, filter_new_rows
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.functions.literals import parse_literal
from tallyhouse.model import CAMP_MODEL, Kind
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.plans.load import load_if_missing, require_model
from tallyhouse.plans.raw_lines import flag_well_formed, filter_model_lines, get_literal
from tallyhouse.sources import Source, Store, open_store, open_tables
from tallyhouse.sources.folders import materialize, scratch_scope

# Stores every processed request and its outcome.
DECISIONS_TABLE = "enrolment_decisions"

# Maximum number of requests per student and day that a task collects in one pass.
REQUESTS_PER_PASS = 500

REJECTION_RULES = {
    "bad_value": "student_id IS NULL OR schedule_id IS NULL",
    "unknown": "student_is_active IS NULL OR is_active IS NULL",
    "inactive": "NOT (student_is_active AND is_active)",
}

_ENROLMENT_KEY = ["student_id", "schedule_id"]
_STUDENT_DAY_KEY = ["student_id", "class_date"]
_DECISION_COLUMNS = ["line_id", *_ENROLMENT_KEY, "outcome", "blocking_line_id"]


@scratch_scope()
def decide_enrolments(store: Store, requests: DataFrame) -> DataFrame:
    """Process ``requests`` (line_id, student_id, schedule_id) in order and store accepted ones.

    A request is rejected if it is missing an id, references an unknown or inactive student or
    session, duplicates an enrolment or overlaps one. Duplicates and overlaps report a
    ``blocking_line_id``, which is null if the blocking enrolment was not created by a request.
    Previously processed lines keep their outcome. All decisions are stored in
    ``enrolment_decisions``.
    """
    require_model(store, CAMP_MODEL)
    users = store["user"].selectExpr(
        "user_id AS student_id", "is_active AS student_is_active"
    )
    students = users.join(store["student"], "student_id", "left_semi")
    sessions = store["schedule"].select(
        "schedule_id", "class_date", "start_time", "end_time", "is_active"
    )
    new_requests = filter_new_rows(
        requests.select("line_id", *_ENROLMENT_KEY), store, DECISIONS_TABLE, ["line_id"]
    )
    new_requests = lookup(
        lookup(new_requests, students, "student_id", "left"),
        sessions,
        "schedule_id",
        "left",
    )
    new_requests = materialize(
        new_requests.withColumn("outcome", first_matching_label(REJECTION_RULES))
    )
    valid_requests = new_requests.where("outcome IS NULL")

    existing = materialize(
        lookup(_get_existing_enrolments(store, valid_requests), sessions, "schedule_id")
    )
    duplicate_outcomes = existing.selectExpr(
        *_ENROLMENT_KEY, "'duplicate' AS outcome", "line_id AS blocking_line_id"
    )
    valid_requests = lookup(
        valid_requests.drop("outcome"), duplicate_outcomes, _ENROLMENT_KEY, "left"
    )
    queue = [existing.withColumn("is_new", lit(False))]
    queue.append(
        valid_requests.where("outcome IS NULL").withColumn("is_new", lit(True))
    )
    rejected = union_all([new_requests, valid_requests]).where("outcome IS NOT NULL")
    decisions = union_all(
        [rejected, *_resolve_requests_in_order(union_all(queue))]
    ).select(_DECISION_COLUMNS)

    with store.change() as transaction:
        transaction.append(
            "student_schedule",
            decisions.where("outcome = 'enrolled'").select(_ENROLMENT_KEY),
        )
        transaction.append(DECISIONS_TABLE, decisions)
    return get_existing_rows(store, DECISIONS_TABLE, requests, ["line_id"]).drop(
        *_ENROLMENT_KEY
    )


def process_enrolment_requests(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Process the raw enrolment lines as requests and return the outcome of each.

    If the target has no camp model, it is first loaded from the non-enrolment lines.
    """
    lines = filter_model_lines(open_tables(spark, source)["load_rows"], CAMP_MODEL)
    is_request = col("table_name") == "student_schedule"
    store = open_store(spark, {"load_rows": lines.where(~is_request)}, target)
    parsed_ids = {
        key: when(col("is_well_formed"), parse_literal(get_literal(key), Kind.ID))
        for key in _ENROLMENT_KEY
    }
    requests = flag_well_formed(lines.where(is_request)).withColumns(parsed_ids)
    return decide_enrolments(load_if_missing(store, CAMP_MODEL, load_time), requests)


def _get_existing_enrolments(store: Store, requests: DataFrame) -> DataFrame:
    """Return the requesting students' stored enrolments, each with its originating ``line_id``."""
    students = requests.select("student_id").distinct()
    existing = get_existing_rows(store, "student_schedule", students, ["student_id"])
    if DECISIONS_TABLE not in store:
        return existing.withColumn("line_id", lit(None).cast("bigint"))
    accepted = store[DECISIONS_TABLE].where("outcome = 'enrolled'")
    return existing.join(
        accepted.groupBy(_ENROLMENT_KEY).agg(F.max("line_id").alias("line_id")),
        _ENROLMENT_KEY,
        "left",
    )


def _build_overlap_condition(left: str, right: str) -> str:
    latest_start = f"greatest({left}.start_time, {right}.start_time)"
    return f"{latest_start} < least({left}.end_time, {right}.end_time)"


def _resolve_requests_in_order(queue: DataFrame) -> list[DataFrame]:
    """Return the outcomes of new requests. Existing enrolments take priority and are always kept.

    Each pass greedily accepts requests from the first ``REQUESTS_PER_PASS`` entries per student
    and day, then rejects conflicting requests anywhere in the queue. Only unresolved entries
    carry over to the next pass.
    """
    entry = struct("is_new", "line_id", "schedule_id", "start_time", "end_time").alias(
        "entry"
    )
    queue_position = row_number().over(
        Window.partitionBy(_STUDENT_DAY_KEY).orderBy("entry")
    )
    conflict_condition = f"seat.schedule_id = next.schedule_id OR {_build_overlap_condition('seat', 'next')}"
    has_conflict = f"exists(seats, seat -> {conflict_condition})"
    accepted_expr = f"""aggregate(front, slice(front, 1, 0), (seats, next) ->
        IF(next.is_new AND {has_conflict}, seats, array_append(seats, next))) AS seats"""
    outcome_rules = {
        "enrolled": "same = entry",
        "duplicate": "same IS NOT NULL",
        "clash": "true",
    }
    is_resolved = expr("same IS NOT NULL OR (entry.is_new AND overlapping IS NOT NULL)")

    queue = materialize(queue.select(*_STUDENT_DAY_KEY, entry))
    decisions = []
    while not queue.isEmpty():
        accepted = (
            queue.withColumn("place", queue_position)
            .where(col("place") <= REQUESTS_PER_PASS)
            .groupBy(_STUDENT_DAY_KEY)
            .agg(sort_array(collect_list("entry")).alias("front"))
            .selectExpr(*_STUDENT_DAY_KEY, accepted_expr)
        )
        evaluated = materialize(
            lookup(queue, accepted, _STUDENT_DAY_KEY).selectExpr(
                *queue.columns,
                "get(filter(seats, seat -> seat.schedule_id = entry.schedule_id), 0) AS same",
                f"get(filter(seats, seat -> {_build_overlap_condition('seat', 'entry')}), 0) AS overlapping",
            )
        )
        decisions.append(
            evaluated.where(is_resolved & col("entry.is_new"))
            .withColumn("outcome", first_matching_label(outcome_rules))
            .selectExpr(
                "student_id",
                "entry.*",
                "outcome",
                "nullif(coalesce(same, overlapping).line_id, entry.line_id) AS blocking_line_id",
            )
        )
        queue = evaluated.where(~is_resolved).select(queue.columns)
    return decisions
