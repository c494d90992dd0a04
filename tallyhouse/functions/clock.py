"""Timezone-naive date and time helpers. Results do not depend on the session time zone."""

import os
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, make_dt_interval, trunc

CLOCK_ENV_VAR = "TALLYHOUSE_NOW"


def resolve_run_time(run_time: datetime | None = None) -> datetime:
    """Return ``run_time``, defaulting to the current local time. Call once per run.

    To replay a past run of several jobs, set ``TALLYHOUSE_NOW`` to its timestamp in ISO format.
    """
    env_override = os.environ.get(CLOCK_ENV_VAR)
    return run_time or (
        datetime.fromisoformat(env_override) if env_override else datetime.now()
    )


def timestamp_literal(value: datetime | date | str | None) -> Column:
    """Build a ``timestamp_ntz`` literal. A date without a time is interpreted as midnight."""
    return lit(None if value is None else str(value)).cast("timestamp_ntz")


def subtract_days(timestamp: Column, days: Column) -> Column:
    """Subtract whole days from a timestamp, preserving the time of day."""
    return timestamp - make_dt_interval(days)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds elapsed between two timestamp columns."""
    return (col(end_col) - col(start_col)).cast("bigint")


def truncate_to_day(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(truncate_to_day(timestamp_col), "month")


def age_in_years(birth_date: str, as_of: str) -> Column:
    """Return the age on ``as_of``. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = f"month({as_of}) * 32 + day({as_of}) < month({birth_date}) * 32 + day({birth_date})"
    return expr(f"year({as_of}) - year({birth_date}) - int({before_birthday})")
