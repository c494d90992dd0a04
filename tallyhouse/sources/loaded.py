"""Views that expose a loaded model with the input table names and schemas for any job to read."""

from collections.abc import Container

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array
from pyspark.sql.types import StructType

from tallyhouse.model import CAMP_MODEL, EXPENSE_MODEL, Model
from tallyhouse.sources.tables import INPUT_NAMES, SCHEMAS, Tables

TABLE_ALIASES = {
    **{input_name: table for table, input_name in INPUT_NAMES.items()},
    "camp_schedule": "schedule",
    "student_payments": "map_student_payment",
}


def is_model_view(name: str, stored_tables: Container[str]) -> bool:
    """Return whether an input table name resolves to a view over a model in ``stored_tables``."""
    model = EXPENSE_MODEL if name in INPUT_NAMES.values() else CAMP_MODEL
    has_view = name in TABLE_ALIASES or name in _VIEW_BUILDERS
    return has_view and all(table in stored_tables for table in model.names)


def view(name: str, tables: Tables) -> DataFrame:
    return (
        tables[TABLE_ALIASES[name]]
        if name in TABLE_ALIASES
        else _VIEW_BUILDERS[name](tables)
    )


def with_model_names(tables: Tables, model: Model) -> Tables:
    """Return ``tables`` if the model is loaded, else the typed expense inputs under model names."""
    if all(name in tables for name in model.names):
        return tables
    if model is not EXPENSE_MODEL:
        raise ValueError(f"Load the {model.name} model first")
    return {table: tables[input_name] for table, input_name in INPUT_NAMES.items()}


def _camp_users(camp: Tables) -> DataFrame:
    users = camp["user"]
    for subtype in ("student", "parent", "staff"):
        details = camp[subtype].drop("created_date", "updated_date")
        users = users.join(
            details.withColumnRenamed(f"{subtype}_id", "user_id"), "user_id", "left"
        )
    role_ids = sort_array(collect_set("role_id")).alias("role_ids")
    users = users.join(
        camp["map_user_role"].groupBy("user_id").agg(role_ids), "user_id", "left"
    )
    return users.select(StructType.fromDDL(SCHEMAS["camp_users"]).names)


def _student_consents(camp: Tables) -> DataFrame:
    permissions, releases = (
        camp[f"map_student_{consent_kind}"].selectExpr(
            "student_id",
            f"'{consent_kind}' AS consent_kind",
            f"{consent_kind}_type_id AS type_id",
            f"{consent_kind}_start_date AS start_date",
            f"{consent_kind}_end_date AS end_date",
            "created_date",
            "updated_date",
        )
        for consent_kind in ("permission", "release")
    )
    return permissions.union(releases)


_VIEW_BUILDERS = {"camp_users": _camp_users, "student_consents": _student_consents}
