"""Role-based access reporting for camp users."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.camp.views import camp_access
from tallyhouse.model import CAMP_MODEL
from tallyhouse.plans.verdicts import get_model_tables
from tallyhouse.sources import Source, open_tables

ACCESS_TABLES = ("user", "roles", "map_user_role", "role_authorization")


def user_access_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the objects each active user can access and the roles that grant access.

    Reads the loaded camp model, falling back to the raw lines that pass load validation. The user,
    role and authorization must all be active.
    """
    return camp_access(
        get_model_tables(open_tables(spark, source), CAMP_MODEL, ACCESS_TABLES)
    )
