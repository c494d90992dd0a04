"""Reference implementations of jobs in plain SQL, not tuned for scale.

The queries are stored next to their jobs as ``sql/<job>.sql``, in DuckDB's dialect, and the tests
compare each job's output with its query's. Files whose names start with an underscore are shared
fragments, included with a ``-- include: <package>/<name>`` line.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"-- include: (\w+)/(\w+)")


def plain_sql(job: Callable) -> str:
    """Return the SQL query that produces the same rows as ``job`` with its default parameters.

    For jobs that use the current time, the query assumes it is 2025-01-06 09:00.
    """
    return _expand_includes(_sql_path(job))


def has_plain_sql(job: Callable) -> bool:
    """Return whether ``job`` has a reference SQL query.

    Estimates, fitted models and other results that SQL cannot reproduce exactly have none.
    """
    return _sql_path(job).exists()


def _sql_path(job: Callable) -> Path:
    return (
        Path(inspect.getfile(inspect.unwrap(job))).parent
        / "sql"
        / f"{job.__name__}.sql"
    )


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        return _expand_includes(
            Path(__file__).parent / match[1] / "sql" / f"_{match[2]}.sql"
        )

    return _INCLUDE_PATTERN.sub(resolve_include, path.read_text())
