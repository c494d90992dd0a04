"""SQL table functions and fixed-width exports for the category and reimbursement reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.expenses.claims import to_claims
from tallyhouse.expenses.reports import (
    PERIOD_END,
    PERIOD_START,
    frequent_expense_types,
    get_reports_created_between,
)
from tallyhouse.functions.text import COLLATION, strip_collation
from tallyhouse.model import Field, Kind
from tallyhouse.operators.conform import conform_by_position
from tallyhouse.operators.joins import lookup
from tallyhouse.sources import Source, open_tables
from tallyhouse.sources.databases import CATALOG_LOCK

# Fixed-width layouts for exporting the two reports to downstream systems.
EXPENSE_TYPES_LAYOUT = (
    Field("expense_type", Kind.CHAR, 20),
    Field("total", Kind.SMALLINT),
)
REIMBURSEMENTS_LAYOUT = (
    Field("employee_code", Kind.CHAR, 5),
    Field("report_purpose", Kind.TEXT, 25),
    Field("reimbursement", Kind.MONEY, required=False),
)

_COLLATED_STRING_TYPE = f"STRING COLLATE {COLLATION}"

# Parameters use a p_ prefix so that columns with the same name do not shadow them.
_FUNCTION_DDL = (
    f"""
    CREATE OR REPLACE TEMPORARY FUNCTION frequent_expense_types(p_min_count BIGINT DEFAULT 2)
    RETURNS TABLE (expense_type {_COLLATED_STRING_TYPE}, total BIGINT)
    RETURN SELECT expense_type, total FROM expense_type_counts WHERE total >= p_min_count
    """,
    f"""
    CREATE OR REPLACE TEMPORARY FUNCTION employee_reimbursements(
        p_start TIMESTAMP_NTZ, p_end TIMESTAMP_NTZ, p_employee_id BIGINT
    )
    RETURNS TABLE (employee_id BIGINT, report_purpose {_COLLATED_STRING_TYPE}, reimbursement DECIMAL(20, 2))
    RETURN SELECT employee_id, report_purpose, reimbursement
           FROM expense_claims
           WHERE employee_id = p_employee_id AND creation_date BETWEEN p_start AND p_end
    """,
)

# An outer join could not split a skewed employee's reports, so union in a zero row per employee.
_ALL_REIMBURSEMENTS_SQL = """
    WITH entries (employee_id, reports, reimbursement) AS (
        SELECT e.employee_id, 1, reimbursement
        FROM expense_employees AS e
        JOIN LATERAL employee_reimbursements(
            CAST(:start AS TIMESTAMP_NTZ), CAST(:end AS TIMESTAMP_NTZ), e.employee_id
        )
        UNION ALL
        SELECT employee_id, 0, NULL FROM expense_employees
    )
    SELECT employee_id,
           sum(reports) AS reports,
           CAST(sum(reimbursement) AS DECIMAL(38, 2)) AS reimbursed
    FROM entries
    GROUP BY employee_id
"""


def register_table_functions(spark: SparkSession, source: Source) -> None:
    """Register two reports as temporary SQL table functions.

    The functions are ``frequent_expense_types([min_count])`` and
    ``employee_reimbursements(start, end, employee_id)``. Comparisons on their string columns
    ignore case and trailing spaces.
    """
    tables = open_tables(spark, source)
    employees = tables["employees"]
    reports = to_claims(tables["expense_reports"])
    views = {
        "expense_employees": employees,
        "expense_claims": reports.join(employees, "employee_id", "left_semi"),
        "expense_type_counts": frequent_expense_types(spark, tables, min_count=1),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    for ddl in _FUNCTION_DDL:
        spark.sql(ddl)


def sql_table_functions(
    spark: SparkSession,
    source: Source,
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2024, 6, 30),
) -> DataFrame:
    """Register the table functions and aggregate ``employee_reimbursements`` for every employee.

    Spark decorrelates the lateral calls into a single join, so the reports are scanned once.
    """
    with CATALOG_LOCK:
        register_table_functions(spark, source)
        return spark.sql(
            _ALL_REIMBURSEMENTS_SQL, args={"start": str(start), "end": str(end)}
        )


def frequent_expense_types_from_sql(spark: SparkSession, source: Source) -> DataFrame:
    """Register the table functions and query ``frequent_expense_types()``."""
    with CATALOG_LOCK:
        register_table_functions(spark, source)
        return strip_collation(spark.sql("SELECT * FROM frequent_expense_types()"))


def expense_types_declared_shape(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Conform the frequent categories to their fixed-width layout, flagging schema violations.

    With ``strict``, a violation fails the job instead.
    """
    categories = frequent_expense_types(spark, source).selectExpr(
        "expense_type AS category", "*"
    )
    return conform_by_position(
        categories, EXPENSE_TYPES_LAYOUT, keep=["category"], strict=strict
    )


def reimbursements_declared_shape(
    spark: SparkSession,
    source: Source,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
    strict: bool = False,
) -> DataFrame:
    """Conform employee reimbursements to their fixed-width layout, flagging schema violations.

    With ``strict``, a violation fails the job instead.
    """
    tables = open_tables(spark, source)
    period_claims = to_claims(get_reports_created_between(tables, start, end))
    df = lookup(period_claims, tables["employees"], "employee_id", "left_semi").select(
        "report_id", "employee_id", "report_purpose", "reimbursement"
    )
    return conform_by_position(
        df, REIMBURSEMENTS_LAYOUT, keep=["report_id"], strict=strict
    )
