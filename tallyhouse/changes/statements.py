"""Validate and apply employee change statements.

A statement consists of all ``employee_changes`` rows with the same ``statement_id``. Statements
are atomic: one invalid row rejects the whole statement, even if that row matches no employee.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tallyhouse.changes.ledger import append_new_rows
from tallyhouse.functions.labels import first_matching_label, explode_labels
from tallyhouse.model.expense import EMPLOYEE
from tallyhouse.operators.joins import lookup
from tallyhouse.sources import Draft, Tables

VALUE_COLUMNS = [field.name for field in EMPLOYEE.value_fields]
UPDATABLE_COLUMNS = [name for name in VALUE_COLUMNS if name not in EMPLOYEE.protected]

# One row per rejected statement and reason.
REJECTED_STATEMENTS_TABLE = "refused_statements"

# The original cost center of each employee whose cost center has been updated.
INITIAL_COST_CENTERS_TABLE = "first_cost_centers"

DELETE_OUTCOMES = {
    "refused_reference": "referenced > 0",
    "refused_guard": "matched > 0",
}


def build_assignment_condition(column: str) -> str:
    """Build a SQL predicate that tests whether a change assigns the column. It is never null."""
    return f"(array_contains(assigned_columns, '{column}') IS TRUE)"


def filter_changes_by_kind(changes: DataFrame, change_kind: str) -> DataFrame:
    """Return the changes of the given kind, with unassigned columns set to null."""
    assigned_values = {
        name: expr(f"IF({build_assignment_condition(name)}, {name}, NULL)")
        for name in VALUE_COLUMNS
    }
    return changes.where(col("change_kind") == change_kind).withColumns(assigned_values)


def _build_rejection_rules(change_kind: str) -> dict[str, str]:
    """Map each reason for rejecting an insert or update to the SQL predicate that detects it."""
    rules = {}
    for field in EMPLOYEE.value_fields:
        name = field.name
        is_written = (
            build_assignment_condition(name) if change_kind == "update" else "true"
        )
        if change_kind == "update" and name in EMPLOYEE.protected:
            rules[f"{name} may not be changed"] = is_written
        elif field.required:
            rules[f"{name} is required"] = f"{is_written} AND {name} IS NULL"
        if field.is_text:
            rules[f"{name} is wider than {field.width}"] = (
                f"length(rtrim({name})) > {field.width}"
            )
    return rules


def refusals(changes: DataFrame, change_kind: str) -> DataFrame:
    """Return ``statement_id``, ``change_kind`` and ``reason`` for rejected inserts or updates."""
    violations = explode_labels(
        filter_changes_by_kind(changes, change_kind),
        "reason",
        _build_rejection_rules(change_kind),
    )
    return violations.select("statement_id", "change_kind", "reason").distinct()


def filter_accepted_changes(changes: DataFrame, change_kind: str) -> DataFrame:
    """Return the inserts or updates from statements that pass validation."""
    df = filter_changes_by_kind(changes, change_kind)
    invalid_rows = df.where(
        " OR ".join(
            f"({condition})"
            for condition in _build_rejection_rules(change_kind).values()
        )
    )
    return lookup(
        df, invalid_rows.select("statement_id").distinct(), "statement_id", "left_anti"
    )


def record_rejections(draft: Draft, rejections: DataFrame) -> None:
    append_new_rows(
        draft,
        REJECTED_STATEMENTS_TABLE,
        rejections,
        ["statement_id", "change_kind", "reason"],
    )


def assignments(updates: DataFrame) -> DataFrame:
    """Wrap each assigned value in a timestamped struct, and set the ``updates`` count to 1."""
    assignment_exprs = [
        f"IF({build_assignment_condition(name)}, struct(issued_at, change_id, {name} AS value), NULL) AS set_{name}"
        for name in UPDATABLE_COLUMNS
    ]
    return updates.selectExpr("employee_id", *assignment_exprs, "1L AS updates")


def get_latest_assignments(timestamped_assignments: DataFrame) -> DataFrame:
    """Return one row per employee with the latest assignment to each column.

    The aggregation is associative and commutative, so partial results can be merged in any order.
    """
    agg_exprs = [
        F.max(f"set_{name}").alias(f"set_{name}") for name in UPDATABLE_COLUMNS
    ]
    return timestamped_assignments.groupBy("employee_id").agg(
        *agg_exprs, F.sum("updates").alias("updates")
    )


def apply_assignments(employees: DataFrame, latest_assignments: DataFrame) -> DataFrame:
    select_exprs = [
        (
            f"IF(set_{name} IS NULL, {name}, set_{name}.value) AS {name}"
            if name in UPDATABLE_COLUMNS
            else name
        )
        for name in employees.columns
    ]
    return employees.join(latest_assignments, "employee_id", "left").selectExpr(
        *select_exprs
    )


def record_initial_cost_centers(
    draft: Draft, employees: DataFrame, latest_assignments: DataFrame
) -> None:
    """Save original cost centers before they are overwritten, as the baseline for the history."""
    reassigned_employees = employees.join(
        latest_assignments.where("set_cost_center IS NOT NULL"),
        "employee_id",
        "left_semi",
    )
    initial_cost_centers = reassigned_employees.select("employee_id", "cost_center")
    append_new_rows(
        draft, INITIAL_COST_CENTERS_TABLE, initial_cost_centers, ["employee_id"]
    )


def get_delete_targets(changes: DataFrame) -> DataFrame:
    """Return the distinct ``(statement_id, employee_id)`` pairs from delete statements."""
    return (
        changes.where("change_kind = 'delete'")
        .select("statement_id", "employee_id")
        .distinct()
    )


def evaluate_deletes(changes: DataFrame, tables: Tables) -> DataFrame:
    """Return each delete statement's outcome, matched employee count and how many have reports."""
    claimants = tables["expense_reports"].selectExpr(
        "employee_id", "true AS has_reports"
    )
    employees = (
        tables["employees"]
        .selectExpr("employee_id", "true AS is_known")
        .join(claimants.distinct(), "employee_id", "left")
    )
    return (
        lookup(get_delete_targets(changes), employees, "employee_id", "left")
        .groupBy("statement_id")
        .agg(
            count("is_known").alias("matched"), count("has_reports").alias("referenced")
        )
        .withColumn(
            "outcome", first_matching_label(DELETE_OUTCOMES, otherwise="no_match")
        )
    )


def build_delete_rejections(statements: DataFrame) -> DataFrame:
    """Build a rejection row for each statement, with the delete guard's message as the reason."""
    return statements.select(
        "statement_id",
        lit("delete").alias("change_kind"),
        lit(EMPLOYEE.delete_refusal).alias("reason"),
    )
