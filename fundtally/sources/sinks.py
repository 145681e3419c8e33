"""Write results to Parquet, CSV and catalog tables."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundtally.scratch import materialize, scratch_scope
from fundtally.storage import HadoopPath

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_if_not_empty(df: DataFrame, write_fn: Callable[[DataFrame], object]) -> bool:
    """Call ``write_fn`` only if ``df`` is non-empty, and return whether it was called.

    The DataFrame is materialized first, so a failure while computing it also leaves the target unchanged.
    """
    with scratch_scope():
        materialized_df = materialize(df)
        if materialized_df.isEmpty():
            log.warning("The result has no rows; nothing is written")
            return False
        write_fn(materialized_df)
        return True


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset, restoring partition columns to their positions in ``schema``."""
    return spark.read.schema(schema).parquet(path).to(schema.toNullable())


def write_dataset(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Overwrite an entire Parquet dataset and read it back. ``options`` are passed to the ``DataFrameWriter``."""
    # Rebalance so that small partitions get one file each, while large ones are still written by many tasks.
    rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
    options |= {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    rebalanced_df.write.mode("overwrite").options(**options).partitionBy(
        *partition_by
    ).parquet(path)
    return read_dataset(df.sparkSession, path, df.schema)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return HadoopPath(spark, f"{path}/_SUCCESS").exists()


def write_if_absent(df: DataFrame, path: str, **options: object) -> DataFrame:
    """Write a dataset unless a previous write completed, and return the stored data."""
    if is_write_complete(df.sparkSession, path):
        return read_dataset(df.sparkSession, path, df.schema)
    return write_dataset(df, path, **options)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 CSV files with a header and read them back. The write is skipped if ``df`` is empty.

    Preserves quotes, commas, line breaks, surrounding whitespace and the distinction between null and empty strings.
    """
    if not write_if_not_empty(
        df,
        lambda out_df: out_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path),
    ):
        return df.limit(0)
    return read_csv_export(df.sparkSession, path, df.schema)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    # An unquoted empty field is null regardless of nullValue; overriding nullValue keeps "" as an empty string.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, nullValue="\0")
        .csv(path)
    )


def replace_table(df: DataFrame, table: str, path: str | None = None) -> bool:
    """Create or replace a catalog table unless ``df`` is empty, and return whether it was written.

    Set ``path`` to create an external table outside the warehouse directory.
    """
    location = {"path": path} if path else {}
    return write_if_not_empty(
        df, lambda out_df: out_df.write.saveAsTable(table, mode="overwrite", **location)
    )
