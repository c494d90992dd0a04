"""Link the free-text approver names on reports to employees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from tallyhouse.expenses.claims import get_approved_claims
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.functions.text import normalise_text, full_name
from tallyhouse.operators.ancestors import nearest_labelled_ancestor
from tallyhouse.operators.joins import HotKeys, lookup
from tallyhouse.operators.similarity import one_edit_apart
from tallyhouse.sources import Source, Tables, open_tables
from tallyhouse.sources.folders import materialize


def _get_approvals(tables: Tables) -> DataFrame:
    return get_approved_claims(tables["expense_reports"]).withColumn(
        "approver", normalise_text("approve_by")
    )


def _group_employees_by_name(tables: Tables) -> DataFrame:
    return (
        tables["employees"]
        .groupBy(normalise_text(full_name()).alias("full_name"))
        .agg(
            count("*").alias("employees"),
            F.min("employee_id").alias("first_employee_id"),
        )
    )


def resolve_approvers(spark: SparkSession, source: Source) -> DataFrame:
    """Match approvers to employees by name, keeping ambiguous and unmatched names in the output."""
    tables = open_tables(spark, source)
    return (
        _get_approvals(tables)
        .groupBy("approver")
        .agg(
            count("*").alias("reports"), total("reimbursement").alias("approved_amount")
        )
        .join(_group_employees_by_name(tables), expr("approver = full_name"), "left")
        .selectExpr(
            "approver",
            "reports",
            "approved_amount",
            "zeroifnull(employees) AS candidates",
            "IF(employees = 1, first_employee_id, NULL) AS employee_id",
        )
    )


def match_misspelt_approvers(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match unresolved approver names to employee names at an edit distance of one."""
    tables = open_tables(spark, source)
    employees_by_name = materialize(_group_employees_by_name(tables))
    approvers = _get_approvals(tables).select("approver").distinct()
    unmatched = materialize(
        approvers.join(employees_by_name, expr("approver = full_name"), "left_anti")
    )
    fuzzy_matches = one_edit_apart(unmatched, employees_by_name.select("full_name"))
    return lookup(fuzzy_matches, employees_by_name, "full_name")


def reciprocal_approvals(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of employees who approve each other's claims, with counts and totals for each.

    An approver is resolved only if the name matches exactly one employee.
    """
    tables = open_tables(spark, source)
    approvers = (
        _group_employees_by_name(tables)
        .where("employees = 1")
        .toDF("approver", "_", "approver_id")
    )
    approval_totals = (
        _get_approvals(tables)
        .groupBy("employee_id", "approver")
        .agg(count("*").alias("reports"), F.sum("reimbursement").alias("amount"))
    )
    side_filters = {
        "first": "employee_id < approver_id",
        "second": "employee_id > approver_id",
    }
    agg_exprs = [
        expr(
            f"CAST(sum({column}) FILTER (WHERE {is_claimant}) AS {data_type}) AS {side}_{column}"
        )
        for side, is_claimant in side_filters.items()
        for column, data_type in {"reports": "bigint", "amount": TOTAL_TYPE}.items()
    ]
    return (
        lookup(approval_totals, approvers, "approver")
        .groupBy(
            least("employee_id", "approver_id").alias("first_employee_id"),
            greatest("employee_id", "approver_id").alias("second_employee_id"),
        )
        .agg(*agg_exprs)
        .where("first_reports > 0 AND second_reports > 0")
    )


def approver_in_chain(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each claim's approver is in the claimant's management chain, at any level.

    The ancestor lookup runs once per distinct (claimant, approver name) pair.
    """
    tables = open_tables(spark, source)
    edges = (
        tables["employees"]
        .select("employee_id", "manager_id", normalise_text(full_name()))
        .toDF("node", "parent", "label")
    )
    approvals = _get_approvals(tables).withColumnsRenamed(
        {"employee_id": "node", "approver": "label"}
    )
    claimant_names = edges.selectExpr("node", "label AS own_name")
    pairs = materialize(approvals.select("node", "label").distinct())
    claimants = HotKeys(pairs, "node", "label")

    managers = nearest_labelled_ancestor(edges, pairs)
    verdict_rules = {"in_chain": "ancestor IS NOT NULL", "self": "label = own_name"}
    resolved_pairs = claimants.lookup(claimant_names).join(
        managers, ["node", "label"], "left"
    )
    return (
        HotKeys(approvals, ["node", "label"], "report_id")
        .lookup(resolved_pairs)
        .select(
            "report_id",
            first_matching_label(verdict_rules, otherwise="outside").alias("verdict"),
            col("ancestor").alias("approver_id"),
            col("distance").cast("int").alias("levels_up"),
        )
    )
