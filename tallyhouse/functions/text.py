"""String comparison helpers. Both data models ignore case and trailing spaces.

Built-in jobs compare normalised strings, which Spark hashes and sorts fastest. User-supplied
conditions and queries run on collated columns instead, so the same rules apply automatically.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collate, concat, expr, length, lit, lower, rtrim

from tallyhouse.functions.patterns import COLLATION, rewrite_sql_for_collation

_INLINING_CONFIG_KEY = "spark.sql.alwaysInlineCommonExpr"
_INLINING_LOCK = RLock()


def normalise_text(text: Column | str) -> Column:
    """Lowercase text and trim trailing spaces. Leading spaces, tabs and accents are preserved."""
    return lower(rtrim(text))


def normalise_for_comparison(rows: DataFrame, col_name: str) -> Column:
    """Normalise a string column for comparison, leaving other types unchanged."""
    return (
        normalise_text(col_name)
        if dict(rows.dtypes)[col_name] == "string"
        else col(col_name)
    )


def apply_collation(rows: DataFrame) -> DataFrame:
    """Collate string columns so comparisons, joins and grouping ignore case and trailing spaces."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    return rows.withColumns(
        {name: collate(f"`{name}`", COLLATION) for name in string_cols}
    )


def strip_collation(rows: DataFrame) -> DataFrame:
    """Undo ``apply_collation``, including in arrays and structs, before writing or returning rows."""
    suffix = f" collate {COLLATION}"
    dtype_by_alias = {
        f"c{index}": dtype for index, (_, dtype) in enumerate(rows.dtypes)
    }
    select_exprs = [
        f"CAST({alias} AS {dtype.replace(suffix, '')})" if suffix in dtype else alias
        for alias, dtype in dtype_by_alias.items()
    ]
    return rows.toDF(*dtype_by_alias).selectExpr(*select_exprs).toDF(*rows.columns)


@contextmanager
def resolving_collated(spark: SparkSession) -> Iterator[None]:
    """Inline BETWEEN and NULLIF as plain comparisons while user-supplied SQL is resolved.

    Without inlining, Spark loses the operand's collation and rejects the query.
    """
    with _INLINING_LOCK:
        previous_value = spark.conf.get(_INLINING_CONFIG_KEY)
        spark.conf.set(_INLINING_CONFIG_KEY, "true")
        try:
            yield
        finally:
            spark.conf.set(_INLINING_CONFIG_KEY, previous_value)


def query_collated(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run a user-supplied query over collated tables with ``spark.sql``."""
    with resolving_collated(spark):
        return spark.sql(rewrite_sql_for_collation(sql), **tables)


def with_conditions(rows: DataFrame, **conditions: str) -> DataFrame:
    """Add a column per SQL condition, evaluated under the collation. Strings are unchanged."""
    result_cols = {
        name: expr(rewrite_sql_for_collation(sql)) for name, sql in conditions.items()
    }
    with resolving_collated(rows.sparkSession):
        return strip_collation(apply_collation(rows).withColumns(result_cols))


def adapt_expression_for_collation(rows: DataFrame, expression: Column) -> Column:
    """Adapt a user-supplied expression to run on the collated ``rows``.

    An expression that fails analysis, such as ``like`` or ``regexp_replace``, is resolved against
    the uncollated rows instead, converted to SQL and passed to ``rewrite_sql_for_collation``.
    """
    with resolving_collated(rows.sparkSession):
        try:
            rows.select(expression)
            return expression
        except AnalysisException:
            plan = (
                strip_collation(rows)
                .select(expression.alias("value"))
                ._jdf.queryExecution()
            )
            return expr(
                rewrite_sql_for_collation(
                    plan.analyzed().expressions().head().child().sql()
                )
            )


def width(text: Column | str) -> Column:
    """Return the length in code points, excluding trailing spaces, for column width checks."""
    return length(rtrim(text))


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return concat(first, lit(" "), last)
