"""Assign substitutes to staffing gaps, which are sessions with no eligible instructor.

Matching is iterative and avoids a cross join between gaps and instructors. In each pass, every
free interval becomes a candidate for a set of non-overlapping unfilled time slots that it
contains. Within a slot, the n-th candidate is assigned to the n-th gap. Passes repeat until no
candidates remain.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, expr, lit, pmod, xxhash64

from tallyhouse.camp.enrolments import get_positive_duration_sessions
from tallyhouse.camp.people import IS_STAFF, build_role_condition
from tallyhouse.model.camp import INSTRUCTOR
from tallyhouse.operators.intervals import max_preceding_end
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordering import position, scan_groups
from tallyhouse.sources import Source, open_tables
from tallyhouse.sources.folders import materialize

# The first pass samples about this many instructors per gap on the day with the most gaps. Each
# later pass grows the sample by this factor until it includes everyone. This avoids exploding
# most instructors into one row per day.
CANDIDATES_PER_GAP = 8

_IS_EMPLOYED = "class_date BETWEEN start_date AND coalesce(end_date, class_date)"
_TIME_SLOT_KEY = ["class_date", "start_time", "end_time"]
_STAFF_DAY_KEY = ["staff_id", "class_date"]
_MAX_TIME_SENTINEL = 2**31


def assign_substitute_staff(spark: SparkSession, source: Source) -> DataFrame:
    """Assign an available substitute to each session without an active, employed instructor.

    An assignment never overlaps the substitute's own sessions or other assignments.
    ``substitute_id`` is null only if no instructor is available for the session in the final
    plan. The result is deterministic regardless of row order or partitioning.
    """
    tables = open_tables(spark, source)
    sessions = get_positive_duration_sessions(tables).select(
        "schedule_id", "staff_id", *_TIME_SLOT_KEY
    )
    instructors = materialize(
        tables["camp_users"]
        .where(f"is_active AND {IS_STAFF} AND {build_role_condition(INSTRUCTOR)}")
        .selectExpr("user_id AS staff_id", "start_date", "end_date")
    )
    gaps = lookup(sessions, instructors, "staff_id", "left").where(
        f"({_IS_EMPLOYED}) IS NOT TRUE"
    )
    gaps = materialize(gaps.select(sessions.columns))

    max_daily_gaps = (
        gaps.groupBy("class_date")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
    sample_fraction = max_daily_gaps / max(instructors.count(), 1)
    assignments = gaps.limit(0)
    unfilled_gaps = gaps
    bookings = sessions
    for iteration in count():
        if unfilled_gaps.isEmpty():
            break
        sample_fraction = min(sample_fraction * CANDIDATES_PER_GAP, 1.0)
        sampled_instructors = instructors.where(
            pmod(xxhash64("staff_id"), 2**40) < sample_fraction * 2**40
        )
        gap_dates = unfilled_gaps.select("class_date").distinct()
        bookings = materialize(lookup(bookings, gap_dates, "class_date", "left_semi"))
        matched = materialize(
            _match(
                _get_free_intervals(sampled_instructors, bookings, gap_dates),
                unfilled_gaps,
                iteration,
            )
        )
        if sample_fraction == 1 and matched.isEmpty():
            break
        assignments = assignments.unionByName(matched)
        bookings = bookings.unionByName(matched)
        unfilled_gaps = materialize(
            unfilled_gaps.join(matched, "schedule_id", "left_anti")
        )

    substitutes = assignments.selectExpr("schedule_id", "staff_id AS substitute_id")
    plan = gaps.join(substitutes, "schedule_id", "left")
    return plan.select("schedule_id", "class_date", "staff_id", "substitute_id")


def _get_free_intervals(
    instructors: DataFrame, bookings: DataFrame, gap_dates: DataFrame
) -> DataFrame:
    """Return each instructor's free intervals on the dates that have staffing gaps.

    ``free_from`` is null for the first interval of each day.
    """
    dates = gap_dates.select(collect_list("class_date")).scalar()
    employed_days = instructors.withColumn("days", dates).selectExpr(
        "staff_id", f"explode(filter(days, class_date -> {_IS_EMPLOYED})) AS class_date"
    )
    busy_intervals = bookings.groupBy(*_STAFF_DAY_KEY, "start_time").agg(
        F.max("end_time").alias("end_time")
    )
    end_of_day_sentinels = employed_days.withColumn(
        "start_time", lit(_MAX_TIME_SENTINEL)
    )
    return (
        union_all(
            [
                busy_intervals.join(employed_days, _STAFF_DAY_KEY, "left_semi"),
                end_of_day_sentinels,
            ]
        )
        .withColumn(
            "free_from", max_preceding_end(_STAFF_DAY_KEY, "start_time", "end_time")
        )
        .selectExpr(*_STAFF_DAY_KEY, "free_from", "start_time AS free_until")
    )


def _match(free: DataFrame, gaps: DataFrame, turn: int) -> DataFrame:
    """Run one matching pass and return the filled gaps, with the substitute as ``staff_id``.

    At least one gap is filled if any match is possible.
    """
    slots = gaps.groupBy("class_date").agg(
        expr("sort_array(collect_set(struct(start_time, end_time))) AS slots")
    )
    eligible_slots_expr = """filter(slots, slot ->
        (slot.start_time < free_from) IS NOT TRUE AND slot.end_time <= free_until)"""
    # Choose the initial slot by hash to spread candidates across all slots.
    disjoint_slots_expr = """aggregate(slots, array(slots[pmod(lot, size(slots))]), (taken, slot) -> IF(
        exists(taken, own -> own.start_time < slot.end_time AND slot.start_time < own.end_time),
        taken, array_append(taken, slot)))"""
    candidates = (
        lookup(free, slots, "class_date")
        .withColumn("slots", expr(eligible_slots_expr))
        .where("size(slots) > 0")
        .withColumn("lot", xxhash64(*_STAFF_DAY_KEY, "free_until", lit(turn)))
        .withColumn("slot", explode(expr(disjoint_slots_expr)))
        .selectExpr("class_date", "slot.*", "false AS is_gap", "lot", "staff_id")
    )
    unfilled_gaps = gaps.selectExpr(*_TIME_SLOT_KEY, "true AS is_gap", "schedule_id")
    sort_columns = ["schedule_id", "lot", "staff_id"]
    return (
        scan_groups(
            union_all([candidates, unfilled_gaps]),
            [*_TIME_SLOT_KEY, "is_gap"],
            sort_columns,
            place=position(),
        )
        .groupBy(*_TIME_SLOT_KEY, "place")
        .agg(
            F.max("schedule_id").alias("schedule_id"),
            F.max("staff_id").alias("staff_id"),
        )
        .dropna()
        .drop("place")
    )
