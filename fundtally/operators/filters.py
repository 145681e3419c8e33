"""Row filters for nulls, months and watchlists."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull
from pyspark.sql.types import StringType

from fundtally.functions import dates
from fundtally.operators.joins import lookup


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(reduce(operator.and_, map(isnotnull, columns)))


def filter_snapshot(df: DataFrame, label: str) -> DataFrame:
    """Keep rows from one plan snapshot, matching its label case-insensitively."""
    return df.filter(dates.label_equals("snapshot_label", label))


def filter_snapshot_month(
    df: DataFrame, month: int, column: str = "snapshot_label"
) -> DataFrame:
    """Keep rows whose snapshot label matches the month. A month outside 1 to 12 matches no rows."""
    return df.filter(dates.label_matches_month(column, month))


def explode_snapshot_months(
    df: DataFrame, months: Iterable[int] = dates.MONTHS
) -> DataFrame:
    """Apply ``filter_snapshot_month`` logic to several months in one pass, adding each match as ``month_no``."""
    exploded_df = df.withColumn(
        "month_no", explode(dates.extract_label_months("snapshot_label"))
    )
    return exploded_df.withColumn(
        "month_no", dates.month_number(col("month_no"))
    ).filter(col("month_no").isin(*months))


def filter_date_month(
    df: DataFrame, month: int, column: str = "posted_at"
) -> DataFrame:
    """The rows dated in one month of any year. A text column is parsed, and unreadable dates drop out."""
    if isinstance(df.schema[column].dataType, StringType):
        df = df.withColumn(column, dates.parse_timestamp(column))
    return df.filter(F.month(column) == month)


def filter_year_to_date(
    df: DataFrame, month: int, column: str = "posted_at"
) -> DataFrame:
    """Keep rows dated from January through the given month, in any year."""
    return df.filter(F.month(column) <= month)


def filter_watchlist(df: DataFrame, watchlist: DataFrame | Iterable[str]) -> DataFrame:
    """Keep rows whose project is in the watchlist. Duplicate watchlist entries do not duplicate rows."""
    if isinstance(watchlist, DataFrame):
        return lookup(df, watchlist.select("project").distinct(), ["project"], "semi")
    return df.filter(col("project").isin(list(watchlist)))
