"""Data profiling jobs for assessing which constraints the tables could satisfy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rtrim

from tallyhouse.functions.sketches import DISTINCT_SKETCH_BITS
from tallyhouse.functions.text import normalise_text
from tallyhouse.model import Field, Kind
from tallyhouse.operators.conform import conform_by_position
from tallyhouse.operators.constraints import row_counts
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.similarity import one_edit_apart
from tallyhouse.sources import Source, open_tables
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.tables import EXPENSE_TABLES, SCHEMAS


def table_sizes(
    spark: SparkSession, source: Source, names: Sequence[str] = tuple(SCHEMAS)
) -> DataFrame:
    """Count the rows of each table."""
    return row_counts(open_tables(spark, source), names)


def category_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """List each category spelling with its expense count and the label used in reports."""
    spellings = (
        open_tables(spark, source)["expenses"]
        .groupBy(col("expense_category").alias("spelling"))
        .agg(count("*").alias("expenses"))
        .withColumn("folded", normalise_text("spelling"))
    )
    labels = spellings.groupBy("folded").agg(F.min(rtrim("spelling")).alias("label"))
    return lookup(spellings, labels, "folded").drop("folded")


def match_misspelt_categories(
    spark: SparkSession, source: Source, ratio: int = 10
) -> DataFrame:
    """Match each category to those at edit distance 1 and at least ``ratio`` times as frequent."""
    category_counts = materialize(
        open_tables(spark, source)["expenses"]
        .groupBy(normalise_text("expense_category").alias("category"))
        .agg(count("*").alias("expenses"))
    )
    frequent_categories = category_counts.where(col("expenses") >= ratio).toDF(
        "likely_category", "likely_expenses"
    )
    similar_pairs = one_edit_apart(
        category_counts.select("category"),
        frequent_categories.select("likely_category"),
    )
    return lookup(
        lookup(similar_pairs, category_counts, "category"),
        frequent_categories,
        "likely_category",
    ).where(col("likely_expenses") >= col("expenses") * ratio)


def attendee_count_types(spark: SparkSession, source: Source) -> DataFrame:
    """Show the result of converting each attendee count to other numeric types."""
    kinds = (Kind.BIT, Kind.TINYINT, Kind.SMALLINT, Kind.MONEY)
    fields = [Field(f"as_{kind}", kind) for kind in kinds]
    attendee_counts = open_tables(spark, source)["expenses"].selectExpr(
        "expense_id", *[f"attendees_count AS {field.name}" for field in fields]
    )
    return conform_by_position(attendee_counts, fields, keep=["expense_id"])


def approx_column_profile(
    spark: SparkSession, source: Source, names: Sequence[str] = EXPENSE_TABLES
) -> DataFrame:
    """Profile every column: exact null count and maximum length, and approximate distinct count.

    Each table is read once, and only one sketch per column and task is shuffled.
    """
    tables = open_tables(spark, source)

    def profile_table(name: str) -> DataFrame:
        columns = ", ".join(
            _column_profile_sql(*column) for column in tables[name].dtypes
        )
        summary = tables[name].selectExpr(f"array({columns}) AS columns")
        return summary.selectExpr(f"'{name}' AS table_name", "inline(columns)")

    return union_all(map(profile_table, names))


def _column_profile_sql(name: str, dtype: str) -> str:
    is_text = dtype == "string"
    value = f"lower(rtrim({name}))" if is_text else name
    max_length = f"max(length(rtrim({name})))" if is_text else "int(NULL)"
    # Hashing lets the sketch accept any data type and stops it from skipping empty strings.
    hashed = f"IF({name} IS NULL, NULL, xxhash64({value}))"
    return f"""struct(
        '{name}' AS column_name,
        count(*) AS row_count,
        count(*) - count({name}) AS null_count,
        {max_length} AS max_length,
        hll_sketch_estimate(hll_sketch_agg({hashed}, {DISTINCT_SKETCH_BITS})) AS distinct_values
    )"""
