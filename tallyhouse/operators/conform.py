"""Conform rows to a declared schema, reporting invalid values instead of truncating them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.errors import ConstraintViolation
from tallyhouse.functions.literals import parse_literal, classify_parse_error
from tallyhouse.model import Field, Kind


def convert_literals(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse the string columns named by ``fields`` into their declared types.

    Malformed or oversized literals become null. The added ``faults`` column lists these failures
    and any nulls in required columns, each as a ``column_name`` and the ``rule`` it violated.
    """
    parsed = {
        f"_typed_{field.name}": parse_literal(col(field.name), field.kind, field.width)
        for field in fields
    }
    errors = F.filter(
        array(*map(_conversion_error, fields)), lambda error: error["rule"].isNotNull()
    )
    typed_columns = {field.name: col(f"_typed_{field.name}") for field in fields}
    return (
        df.withColumns(parsed)
        .withColumns({**typed_columns, "faults": errors})
        .drop(*parsed)
    )


def _conversion_error(field: Field) -> Column:
    rule = when(isnull(field.name), "missing" if field.required else None).when(
        isnull(f"_typed_{field.name}"),
        classify_parse_error(col(field.name), field.kind),
    )
    return struct(lit(field.name).alias("column_name"), rule.alias("rule"))


def conform_by_position(
    df: DataFrame,
    fields: Sequence[Field],
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Rename and cast the columns not in ``keep`` to match ``fields`` by position.

    A value that fails conversion becomes null and sets the row's ``fits`` to false. With
    ``strict``, such a row raises ``ConstraintViolation`` eagerly, before anything can be written.
    """
    targets = dict(
        zip([name for name in df.columns if name not in keep], fields, strict=True)
    )
    dtypes = dict(df.dtypes)
    converted = {
        name: fit(col(name), dtypes[name], field) for name, field in targets.items()
    }
    failures = [
        when(isnotnull(name) & converted[name].isNull(), targets[name].name)
        for name in targets
    ]
    first_failure = coalesce(*failures)
    invalid_rows = df.select(*keep, first_failure.alias("column")).where(
        "column IS NOT NULL"
    )
    if strict and (row := invalid_rows.first()):
        raise ConstraintViolation(f"A value does not fit its declared column: {row}")
    return df.select(
        *keep,
        *[value.alias(targets[name].name) for name, value in converted.items()],
        first_failure.isNull().alias("fits"),
    )


def fit(value: Column, source_type: str, field: Field) -> Column:
    """Cast a value to the field's type, or null on failure. Strings use strict literal parsing."""
    if source_type == "string" or field.is_text or field.kind is Kind.TINYINT:
        return parse_literal(value.cast("string"), field.kind, field.width)
    return value.try_cast(field.spark_type)
