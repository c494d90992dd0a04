"""Label rows using a mapping of labels to SQL conditions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)


def _build_label_columns(conditions: Mapping[str, str]) -> list[Column]:
    return [when(expr(condition), label) for label, condition in conditions.items()]


def all_matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return an array of the labels whose condition is true. Null is treated as false."""
    return array_compact(array(*_build_label_columns(conditions)))


def explode_labels(
    df: DataFrame, label_col: str, conditions: Mapping[str, str]
) -> DataFrame:
    """Explode each row into one row per matching label, with the label in ``label_col``."""
    labelled = df.withColumn(
        label_col, explode(array(*_build_label_columns(conditions)))
    )
    return labelled.where(isnotnull(label_col))


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none matches."""
    return coalesce(*_build_label_columns(conditions), lit(otherwise))
