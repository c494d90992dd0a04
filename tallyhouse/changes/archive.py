"""Move one year of data from the loaded camp model to archive tables in the same store."""

import re
from datetime import date

from pyspark.sql.functions import col, rtrim

from tallyhouse.changes.ledger import retire_ids
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.mutations import delete
from tallyhouse.sources import Draft, Tables

# Date column that determines a row's archive year. Rows with a null date are never archived.
ARCHIVE_DATE_COLUMNS = {
    "schedule": "class_date",
    "map_student_permission": "permission_end_date",
    "map_student_release": "release_end_date",
}
# Child tables whose rows are archived with their parent session.
SESSION_CHILD_TABLES = ("student_schedule", "notifications")


def get_archive_name(year: int, table_name: str) -> str:
    return f"archive_{year:d}_{table_name}"


def list_archive_tables(tables: Tables, table_name: str) -> list[str]:
    """Return the names of a table's archive tables across all years."""
    return [name for name in tables if re.fullmatch(rf"archive_\d+_{table_name}", name)]


def archive_year(draft: Draft, year: int) -> None:
    """Archive a year's sessions, enrolments, notifications, fees and consents ending that year.

    Rows are appended to the archive tables unchanged, in the same transaction that deletes them.
    """
    date_range = date(year, 1, 1), date(year, 12, 31)
    predicates = {
        name: col(date_column).between(*date_range)
        for name, date_column in ARCHIVE_DATE_COLUMNS.items()
    }
    predicates["map_student_payment"] = rtrim("camp_year") == str(year)
    splits = {}
    for name, predicate in predicates.items():
        splits[name] = draft[name].where(predicate), delete(draft[name], predicate)

    session_ids = splits["schedule"][0].select("schedule_id")
    for name in SESSION_CHILD_TABLES:
        join_types = ("left_semi", "left_anti")
        splits[name] = [
            lookup(draft[name], session_ids, "schedule_id", how) for how in join_types
        ]
    retire_ids(draft, "schedule", session_ids)
    retire_ids(
        draft, "notifications", splits["notifications"][0].select("notification_id")
    )
    for name, (archived, remaining) in splits.items():
        draft.append(get_archive_name(year, name), archived)
        draft.replace(name, remaining)
