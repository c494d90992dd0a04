"""Base views of the expense tables, shared by several jobs."""

from pyspark.sql import DataFrame

from tallyhouse.functions.money import convert_to_usd
from tallyhouse.functions.text import normalise_text
from tallyhouse.sources import Tables


def to_claims(reports: DataFrame) -> DataFrame:
    """Rename ``employee_amount_reimbursement`` to ``reimbursement``."""
    return reports.withColumnRenamed("employee_amount_reimbursement", "reimbursement")


def get_approved_claims(reports: DataFrame) -> DataFrame:
    """Return claims with a non-null approver, which count as spend regardless of approval date."""
    return to_claims(reports).where("approve_by IS NOT NULL")


def with_amount_usd(expenses: DataFrame) -> DataFrame:
    """Add an ``amount_usd`` column with the expense amount converted to USD."""
    return expenses.withColumn("amount_usd", convert_to_usd())


def with_normalised_category_and_currency(expenses: DataFrame) -> DataFrame:
    """Add normalised ``category`` and ``currency`` columns for comparison and grouping."""
    return expenses.withColumns(
        {
            "category": normalise_text("expense_category"),
            "currency": normalise_text("expense_currency"),
        }
    )


def get_cost_centers(tables: Tables) -> DataFrame:
    return tables["employees"].select("employee_id", "cost_center")


def get_budgets(tables: Tables) -> DataFrame:
    return tables["employees"].selectExpr(
        "employee_id", "employee_given_budget AS budget"
    )
