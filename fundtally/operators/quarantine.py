"""Split validated rows by ``status``, which is either ``ok`` or a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

STATUS_OK = "ok"


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(col("status") == STATUS_OK)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation and should be quarantined."""
    return validated.filter(col("status") != STATUS_OK)
