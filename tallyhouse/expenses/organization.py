"""Management hierarchy jobs. ``manager_id`` is unconstrained, so orphans and cycles can occur."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.expenses.claims import get_approved_claims, get_budgets
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators.hierarchy import FARTHEST, NEAREST, Hierarchy
from tallyhouse.operators.joins import HotKeys
from tallyhouse.sources import Source, open_tables
from tallyhouse.sources.folders import materialize

CHAIN_STATUSES = {
    "loop": "is_on_loop",
    "below_loop": "loop IS NOT NULL",
    "broken": "names_a_manager",
    "top": "NOT names_a_manager",
}


def management_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Find each employee's root and nearest active manager, flagging broken chains and cycles."""
    employees = open_tables(spark, source)["employees"]
    edges = employees.selectExpr(
        "employee_id AS node",
        "manager_id AS parent",
        "manager_id IS NOT NULL AS names_a_manager",
    )
    active_managers = employees.where("is_active_flag").selectExpr(
        "employee_id AS parent", "employee_id AS active_manager"
    )
    enriched_edges = materialize(
        HotKeys(edges, "parent", "node").lookup(active_managers, "left")
    )
    hierarchy = Hierarchy(
        enriched_edges, names_a_manager=FARTHEST, active_manager=NEAREST
    )
    cycle_nodes = hierarchy.loop_members().selectExpr("node", "true AS is_on_loop")
    return (
        hierarchy.chains()
        .join(cycle_nodes, "node", "left")
        .withColumn("status", first_matching_label(CHAIN_STATUSES))
        .selectExpr(
            "node AS employee_id",
            "status",
            "root AS root_id",
            "int(depth) AS depth",
            "nullif(active_manager, node) AS active_manager_id",
        )
    )


def org_spend_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up headcount, budget and approved spend over each employee and all subordinates."""
    tables = open_tables(spark, source)
    spend_by_employee = (
        get_approved_claims(tables["expense_reports"])
        .groupBy("employee_id")
        .agg(total("reimbursement").alias("spent"))
    )
    employee_metrics = (
        get_budgets(tables)
        .join(spend_by_employee, "employee_id", "left")
        .selectExpr(
            "employee_id AS node",
            "1L AS team_size",
            f"CAST(budget AS {TOTAL_TYPE}) AS team_budget",
            "zeroifnull(spent) AS team_spent",
        )
    )
    edges = tables["employees"].selectExpr(
        "employee_id AS node", "manager_id AS parent"
    )
    return (
        Hierarchy(edges)
        .subtree_sums(employee_metrics)
        .withColumnRenamed("node", "employee_id")
    )
