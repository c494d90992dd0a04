"""Session and enrolment views shared by several jobs."""

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import lookup
from tallyhouse.sources import Tables


def get_active_sessions(tables: Tables) -> DataFrame:
    return tables["camp_schedule"].where("is_active").drop("is_active")


def get_positive_duration_sessions(tables: Tables) -> DataFrame:
    """Return the active sessions that end after they start."""
    return get_active_sessions(tables).where("end_time > start_time")


def get_distinct_enrolments(tables: Tables, sessions: DataFrame) -> DataFrame:
    """Deduplicate enrolments and join them to ``sessions``."""
    return lookup(tables["student_schedule"].distinct(), sessions, "schedule_id")
