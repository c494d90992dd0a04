"""Change and query loaded models in SQL, under qualified names such as ``expense.report``.

Comparisons, joins and groups on text ignore case and trailing spaces without being asked to.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.changes.script import Statement
from tallyhouse.expenses.table_functions import register_table_functions
from tallyhouse.functions.text import strip_collation, query_collated
from tallyhouse.model import CAMP_MODEL, EXPENSE_MODEL, MODELS, model_named
from tallyhouse.operators.constraints import row_counts
from tallyhouse.plans.camp_routines import install_routines
from tallyhouse.plans.load import load_if_missing
from tallyhouse.sources import Source, Store, open_store
from tallyhouse.sources.databases import CATALOG_LOCK, drop_store_views
from tallyhouse.sources.folders import scratch_scope

TRAVEL_CLEANUP = (
    Statement(
        1,
        "expense.expense",
        "expense_category IN ('TAXI', 'rail', 'Airfare')",
        {"expense_category": "'Travel'"},
    ),
    Statement(2, "expense.exception", "severity_level = 'HIGH'"),
)

FOREIGN_CLAIMS = """
WITH problems AS (
    SELECT expense_id, count(*) AS exceptions FROM expense.exception GROUP BY expense_id
), purchases AS (
    SELECT * FROM expense.expense LEFT JOIN problems USING (expense_id)
    WHERE expense_currency <> 'usd'
)
SELECT report_id, expense_category, expense_currency, coalesce(exceptions, 0) AS exceptions,
       (approve_by = manager.first_name || ' ' || manager.last_name) IS TRUE AS by_manager
FROM expense.report
JOIN purchases USING (expense_id)
LEFT JOIN expense.employee AS claimant USING (employee_id)
LEFT JOIN expense.employee AS manager ON manager.employee_id = claimant.manager_id
"""


def query_model(store: Store, sql: str) -> DataFrame:
    """Run a SQL query against the store's loaded models by qualified name, in any session.

    The query may also use the models' table functions and the camp views. Views of models missing
    from this store are dropped, so their names cannot resolve to another store's data.
    """
    with CATALOG_LOCK:
        for missing_model in (model for model in MODELS if model not in store.models):
            drop_store_views(store.spark, missing_model.name, missing_model.names)
        if CAMP_MODEL in store.models:
            install_routines(store)
        else:
            store.attach()
        if EXPENSE_MODEL in store.models:
            register_table_functions(store.spark, store)
        try:
            # Parentheses force the SQL to parse as a query, so DML cannot bypass model constraints.
            return strip_collation(
                query_collated(store.spark, f"(\n{sql.strip().rstrip(';')}\n)")
            )
        except AnalysisException as error:
            raise ValueError(error.getMessage()) from error


@scratch_scope()
def query_model_by_name(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_time: datetime | None = None,
    model: str = "expense",
    changes: Sequence[Statement] = TRAVEL_CLEANUP,
    sql: str = FOREIGN_CLAIMS,
) -> DataFrame:
    """Load a model if it is missing from the target, apply ``changes`` and run a query.

    The changes are committed atomically: none is applied if any violates a constraint or guard.
    """
    store = load_if_missing(
        open_store(spark, source, target), model_named(model), load_time
    )
    with store.change() as draft:
        for change in changes:
            change.apply(draft)
    return query_model(store, sql)


def attach_models(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Register both models in the session catalog and return each registered table's row count.

    Models missing from the target are loaded first.
    """
    store = open_store(spark, source, target)
    for model in MODELS:
        load_if_missing(store, model, load_time)
    with CATALOG_LOCK:
        store.attach()
        model_views = (
            spark.sql(f"SHOW VIEWS IN {model.name}").collect() for model in MODELS
        )
        names = [
            f"{row[0]}.{row[1]}"
            for rows in model_views
            for row in rows
            if not row.isTemporary
        ]
        return row_counts({name: spark.table(name) for name in names}, names)
