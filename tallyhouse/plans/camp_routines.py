"""The second step of deploying the camp: install its routines once the tables are loaded."""

import shlex
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.camp import procedures
from tallyhouse.camp.requests import decide_enrolments
from tallyhouse.camp.views import VIEWS
from tallyhouse.changes import edits
from tallyhouse.functions.text import strip_collation, apply_collation, query_collated
from tallyhouse.model import CAMP_MODEL
from tallyhouse.operators.constraints import row_counts
from tallyhouse.plans.load import load_if_missing, require_model
from tallyhouse.sources import Source, Store, open_store
from tallyhouse.sources.databases import CATALOG_LOCK
from tallyhouse.sources.tables import literal_table


@dataclass(frozen=True)
class TableFunction:
    """A SQL table function. Parameters start with ``p_`` so that no column shadows them."""

    name: str
    parameters: str
    purpose: str
    query: str

    @property
    def signature(self) -> str:
        return f"{self.name}({self.parameters})"


FUNCTIONS = (
    TableFunction(
        "session_roster",
        "p_schedule_id BIGINT",
        "The students of one session, with whom to call.",
        """SELECT camp_students.* FROM camp_students JOIN camp_enrolments USING (student_id)
           WHERE schedule_id = p_schedule_id""",
    ),
    TableFunction(
        "student_timetable",
        "p_student_id BIGINT, p_first_day DATE, p_last_day DATE",
        "One student's sessions over a range of days.",
        """SELECT * FROM camp_enrolments
           WHERE student_id = p_student_id AND class_date BETWEEN p_first_day AND p_last_day""",
    ),
    TableFunction(
        "consents_in_force",
        "p_day DATE",
        "The permissions and releases that cover a day.",
        "SELECT * FROM camp_consents WHERE p_day BETWEEN start_date AND nvl(end_date, p_day)",
    ),
    TableFunction(
        "overdue_fees",
        "p_day DATE",
        "The unpaid fees that were due before a day.",
        """SELECT *, datediff(p_day, due_date) AS days_overdue
           FROM camp_unpaid_fees WHERE due_date < p_day""",
    ),
)

PROCEDURES = (
    procedures.enrol_students,
    decide_enrolments,
    procedures.record_payments,
    procedures.change_sessions,
    procedures.deactivate_users,
)

GUARDED_EDITS = (edits.insert_into, edits.update_where, edits.delete_where)


def install_routines(store: Store) -> SimpleNamespace:
    """Register the tables, views and functions in the session, and return this store's procedures.

    The views show the store's current version, and follow the changes that the procedures make.
    Their text compares ignoring case and trailing spaces.
    """
    require_model(store, CAMP_MODEL).attach()
    _register_views(store)
    for function in FUNCTIONS:
        store.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {function.signature} "
            f"RETURNS TABLE RETURN {function.query}"
        )

    def call(procedure, *args, **kwargs):
        result = procedure(store, *args, **kwargs)
        _register_views(store)
        return result

    return SimpleNamespace(
        **{each.__name__: partial(call, each) for each in PROCEDURES}
    )


def _register_views(store: Store) -> None:
    camp = {name: store[name] for name in CAMP_MODEL.names}
    for view in VIEWS:
        apply_collation(view(camp)).createOrReplaceTempView(view.__name__)


def query_camp(store: Store, sql: str) -> DataFrame:
    """Answer a SQL query over a loaded camp's tables, views and table functions, in any session."""
    with CATALOG_LOCK:
        install_routines(store)
        return strip_collation(query_collated(store.spark, sql))


def deploy_camp_routines(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the camp if needed, try its views, and list its routines with the command for each.

    Routines are code and take the store as an argument, so once it is loaded every later session
    can call them, and they always see its newest version. The list is published as
    ``camp_routines``, with each view's ``row_count``.
    """
    store = load_if_missing(open_store(spark, source, target), CAMP_MODEL, load_time)
    install_routines(store)

    def command(routine: Callable, sql: str | None = None) -> str:
        words = ["tallyhouse", routine.__name__, "--store", store.root]
        return shlex.join([*words, "--sql", f"SELECT * FROM {sql}"] if sql else words)

    routines = [
        *[
            (v.__name__, "view", _docstring_summary(v), command(query_camp, v.__name__))
            for v in VIEWS
        ],
        *[
            (f.name, "function", f.purpose, command(query_camp, f.signature))
            for f in FUNCTIONS
        ],
        *[
            (each.__name__, "procedure", _docstring_summary(each), command(each))
            for each in PROCEDURES
        ],
        *[
            (each.__name__, "guard", _docstring_summary(each), command(each))
            for each in GUARDED_EDITS
        ],
    ]
    views = {view.__name__: spark.table(view.__name__) for view in VIEWS}
    sizes = row_counts(views, views).withColumnRenamed("table_name", "routine")
    schema = "routine string, kind string, purpose string, command string"
    listed = literal_table(spark, routines, schema)
    with store.change() as draft:
        draft.replace("camp_routines", listed.join(sizes, "routine", "left"))
    return store["camp_routines"]


def _docstring_summary(routine: Callable) -> str:
    return routine.__doc__.splitlines()[0]
