"""Parse and validate raw insert lines against their table declarations.

Each line names its model and table and pairs ``column_names`` with ``literals``. The declarations
are embedded in the plan as one literal, so a single scan validates all tables without a join.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    inline,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions.clock import resolve_run_time
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.functions.literals import parse_literal, classify_parse_error
from tallyhouse.model import MODELS, Kind, Model, Table
from tallyhouse.session import repartition_if_needed

_DECLARATIONS_SCHEMA = """map<string, map<string, struct<
    columns: array<string>,
    fields: array<struct<name: string, kind: string, width: int, required: boolean>>,
    key: array<int>,
    slot: array<int>,
    references: array<struct<parent: string, place: int>>
>>>"""

# The intersection drops names that are null, duplicated or not declared.
_WELL_FORMED = """size(literals) = size(column_names)
    AND size(array_intersect(column_names, declared.columns)) = size(column_names)"""

# The canonical text of the column ``name`` in a converted line.
_VALUE_BY_NAME_SQL = "get(values, int(array_position(declared.fields.name, name)) - 1)"

# Only cells that convert to null can be invalid, and most lines have none.
LINE_ERROR_CONDITIONS = {
    "unknown_table": "declared IS NULL",
    "malformed": f"NOT ({_WELL_FORMED})",
    "missing": "exists(valueless, cell -> cell.field.required AND cell.text IS NULL)",
    "bad_literal": "exists(valueless, cell -> cell.text IS NOT NULL)",
}


def get_literal(name: Column | str) -> Column:
    """Return a line's literal for the given column, or null if the column is omitted."""
    return get("literals", array_position("column_names", name).cast("int") - 1)


def _serialize_declaration(table: Table) -> dict:
    """Serialize a table declaration, with key columns as indexes into its supplied fields."""
    field_index = [field.name for field in table.supplied_fields].index
    return {
        "columns": table.columns,
        "fields": [*map(asdict, table.supplied_fields)],
        "key": [*map(field_index, table.supplied_key)] or None,
        "slot": [*map(field_index, table.unique)] or None,
        "references": [
            {"parent": field.parent, "place": field_index(field.name)}
            for field in table.foreign_keys
        ],
    }


def _with_declarations(lines: DataFrame, models: Sequence[Model]) -> DataFrame:
    declarations = {
        model.name: {
            table.name: _serialize_declaration(table) for table in model.tables
        }
        for model in models
    }
    catalog = from_json(lit(json.dumps(declarations)), _DECLARATIONS_SCHEMA)
    model_tables = try_element_at(catalog, col("model_name"))
    return lines.withColumn("declared", try_element_at(model_tables, col("table_name")))


def _dispatch_on_kind(field: Column, build_expr: Callable[[Kind], Column]) -> Column:
    field_kind = field["kind"]
    return coalesce(
        *[when(field_kind == kind.value, build_expr(kind)) for kind in Kind]
    )


def _to_canonical_text(text: Column, field: Column, load_time: datetime) -> Column:
    """Return the parsed value as a string that casts back to its type, or null if there is none."""
    max_width = field["width"]
    return _dispatch_on_kind(
        field,
        lambda kind: parse_literal(text, kind, max_width, load_time).cast("string"),
    )


def filter_model_lines(lines: DataFrame, model: Model, *tables: str) -> DataFrame:
    """Filter lines to one model and, optionally, to the named tables."""
    model_lines = lines.where(col("model_name") == model.name)
    return model_lines.where(col("table_name").isin(*tables)) if tables else model_lines


def filter_well_formed(lines: DataFrame, models: Sequence[Model] = MODELS) -> DataFrame:
    """Keep lines of declared tables that list distinct, declared columns with one literal each."""
    return _with_declarations(lines, models).where(_WELL_FORMED)


def flag_well_formed(lines: DataFrame, models: Sequence[Model] = MODELS) -> DataFrame:
    return _with_declarations(lines, models).withColumn(
        "is_well_formed", expr(_WELL_FORMED)
    )


def _field_literals() -> Column:
    """Pair each declared ``field`` of a line with the ``text`` of its literal."""
    return transform(
        "declared.fields",
        lambda field: struct(
            field.alias("field"), get_literal(field["name"]).alias("text")
        ),
    )


def find_missing_values(
    lines: DataFrame, models: Sequence[Model] = MODELS
) -> DataFrame:
    """Return one row per required ``field`` that is omitted or null in a well-formed line."""
    missing_fields = F.filter(
        "declared.fields",
        lambda field: field["required"] & get_literal(field["name"]).isNull(),
    )
    return filter_well_formed(lines, models).withColumn(
        "field", explode(missing_fields)
    )


def find_invalid_literals(
    lines: DataFrame, models: Sequence[Model] = MODELS
) -> DataFrame:
    """Return one row per literal that fails to parse or fit, with its ``field`` and ``rule``."""
    text, field = col("text"), col("field")
    return (
        filter_well_formed(repartition_if_needed(lines), models)
        .select("line_id", "table_name", inline(_field_literals()))
        .where(
            text.isNotNull()
            & _to_canonical_text(text, field, resolve_run_time()).isNull()
        )
        .withColumn(
            "rule",
            _dispatch_on_kind(field, lambda kind: classify_parse_error(text, kind)),
        )
    )


def convert_lines(
    lines: DataFrame, models: Sequence[Model], load_time: datetime
) -> DataFrame:
    """Convert lines to canonical ``values`` in declared order, with the first error as ``reason``.

    The primary key (``key``), unique key (``slot``) and each foreign key (in ``needs``) are arrays
    of a table name and normalised values, so one join can cover any number of tables.
    ``spelt`` keeps the literals that differ from their canonical value, for ``restore_raw_lines``.
    """

    def convert_cell(cell: Column) -> Column:
        return _to_canonical_text(cell["text"], cell["field"], load_time)

    def build_key_sql(key: str) -> str:
        parts = f"transform(declared.{key}, place -> lower(rtrim(values[place])))"
        return f"array_prepend({parts}, table_name) AS {key}"

    foreign_keys_sql = "transform(declared.references, r -> array(r.parent, lower(rtrim(values[r.place]))))"
    noncanonical_sql = f"zip_with(column_names, literals, (name, text) -> nullif(text, {_VALUE_BY_NAME_SQL}))"
    # Limiting each task to a few tables keeps the number of output files low.
    return (
        _with_declarations(
            repartition_if_needed(lines, "table_name", "line_id"), models
        )
        .withColumn("cells", _field_literals())
        .withColumn("values", transform("cells", convert_cell))
        .withColumn("valueless", expr("filter(cells, (cell, n) -> values[n] IS NULL)"))
        .withColumn("reason", first_matching_label(LINE_ERROR_CONDITIONS))
        .selectExpr(
            "line_id",
            "model_name",
            "table_name",
            "reason",
            build_key_sql("key"),
            build_key_sql("slot"),
            f"{foreign_keys_sql} AS needs",
            "values",
            "column_names",
            f"IF(reason IS NULL, {noncanonical_sql}, literals) AS spelt",
        )
    )


def restore_raw_lines(converted: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Restore converted lines to their exact raw form, keeping their ``reason``."""
    restored_sql = f"zip_with(column_names, spelt, (name, text) -> coalesce(text, {_VALUE_BY_NAME_SQL}))"
    has_line_error = f"reason IN {tuple(LINE_ERROR_CONDITIONS)}"
    return _with_declarations(converted, models).selectExpr(
        "line_id",
        "model_name",
        "table_name",
        "column_names",
        f"IF({has_line_error}, spelt, {restored_sql}) AS literals",
        "reason",
    )
