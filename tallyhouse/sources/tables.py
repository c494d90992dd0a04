"""Read the input tables with explicit schemas, without schema inference."""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.model import CAMP_MODEL, EXPENSE_MODEL
from tallyhouse.model.expense import EMPLOYEE, EXPENSE

Tables = Mapping[str, DataFrame]
Source = str | Tables

# Maps each expense model table to the input table name used by the jobs.
INPUT_NAMES = {
    "employee": "employees",
    "expense": "expenses",
    "exception": "expense_exceptions",
    "report": "expense_reports",
}
EXPENSE_TABLES = tuple(INPUT_NAMES.values())

SCHEMAS = {
    **{name: EXPENSE_MODEL[table].schema for table, name in INPUT_NAMES.items()},
    "employee_changes": (
        "change_id bigint, statement_id bigint, issued_at timestamp_ntz, change_kind string, "
        "employee_id bigint, assigned_columns array<string>, "
        + ", ".join(
            f"{field.name} {field.spark_type}" for field in EMPLOYEE.value_fields
        )
    ),
    "expense_feed": (
        "feed_id bigint, batch_id bigint, batch_rows int, sent_at timestamp_ntz, "
        "expense_id bigint, "
        + ", ".join(f"{field.name} string" for field in EXPENSE.value_fields)
    ),
    "camp_users": (
        "user_id bigint, uid string, first_name string, last_name string, is_active boolean, "
        "role_ids array<int>, date_of_birth date, primary_parent_id bigint, "
        "secondary_parent_id bigint, emergency_phone_number string, phone string, "
        "start_date date, end_date date, created_date timestamp_ntz, updated_date timestamp_ntz"
    ),
    "camp_schedule": CAMP_MODEL["schedule"].schema,
    "student_schedule": CAMP_MODEL["student_schedule"].schema,
    "student_payments": CAMP_MODEL["map_student_payment"].schema,
    "student_consents": (
        "student_id bigint, consent_kind string, type_id int, start_date date, end_date date, "
        "created_date timestamp_ntz, updated_date timestamp_ntz"
    ),
    "load_rows": (
        "line_id bigint, model_name string, table_name string, "
        "column_names array<string>, literals array<string>"
    ),
}


class ParquetFolder(Mapping[str, DataFrame]):
    """A directory that stores each input table as a ``<name>.parquet`` file or subdirectory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the tables in a directory. A DataFrame mapping, such as a store, is returned as is."""
    return source if isinstance(source, Mapping) else ParquetFolder(spark, str(source))


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame as a local relation, so the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pyarrow.table(columns), struct)
