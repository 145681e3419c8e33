"""File tracking for incremental ingestion, so that jobs read only a source table's new files."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundtally.operators.sets import create_empty_df
from fundtally.sources.sinks import is_write_complete, read_dataset
from fundtally.sources.tables import SCHEMAS, restore_declared_columns
from fundtally.storage import HadoopPath

_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class TableFiles:
    """File-level access to a source table. Listings hold path, size and mtime, so a rewritten file counts as new."""

    spark: SparkSession
    data_dir: str
    name: str

    @property
    def _path(self) -> str:
        return f"{self.data_dir}/{self.name}.parquet"

    def listing(self) -> DataFrame:
        """List the table's current files. Only file metadata is read, so a few tasks are enough."""
        files_df = (
            self.spark.read.format("binaryFile")
            .load(self._path)
            .select("path", "length", "modificationTime")
        )
        return files_df.coalesce(self.spark.sparkContext.defaultParallelism)

    def saved_listing(self, path: str) -> DataFrame:
        """Read the listing saved at ``path``, or return an empty DataFrame if no complete listing exists."""
        empty_df = create_empty_df(
            self.spark, "path string, length bigint, modificationTime timestamp"
        )
        return (
            read_dataset(self.spark, path, empty_df.schema)
            if is_write_complete(self.spark, path)
            else empty_df
        )

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Read the listed files with the table's declared schema."""
        paths = [
            _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", row.path)
            for row in listing_df.select("path").collect()
        ]
        if not paths:
            return create_empty_df(self.spark, SCHEMAS[self.name])
        read_options = (
            {}
            if HadoopPath(self.spark, self._path).is_file()
            else {"basePath": self._path}
        )
        df = (
            self.spark.read.schema(SCHEMAS[self.name])
            .options(**read_options)
            .parquet(*paths)
        )
        return restore_declared_columns(df, self.name)
