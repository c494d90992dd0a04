"""Prepare batches of join keys so that Spark can filter a large table before any shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.sources.folders import materialize


def materialise_key_batch(keys_df: DataFrame) -> DataFrame:
    """Materialise the keys so their size is known, and add a min/max filter on the first column.

    The filter is pushed down to any table joined to the keys, skipping row groups outside the
    range. Small batches are broadcast to the table's scan. For larger ones, up to the limit in
    ``session.SETTINGS``, Spark builds a runtime Bloom filter, which it does only for a filtered
    join side. Either way, rows with other keys are dropped at scan time.
    """
    materialised_df = materialize(keys_df)
    leading_column = keys_df.columns[0]
    min_key, max_key = materialised_df.agg(
        F.min(leading_column), F.max(leading_column)
    ).first()
    return materialised_df.where(
        col(leading_column).between(lit(min_key), lit(max_key))
    )
