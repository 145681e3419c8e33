"""Incrementally updated Parquet tables that apply each step exactly once."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from fundtally.operators.sets import create_empty_df
from fundtally.scratch import materialize, scratch_scope
from fundtally.storage import HadoopPath, OwnFolder, find_first_missing_index

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_PARTITION_COLUMN = "part"


class MergeTable:
    """A copy-on-write Parquet table with atomic merges.

    Parquet cannot be updated in place. A merge therefore writes the affected partitions to a new directory,
    then adds a small commit file that records the location of every partition and the latest ``step``. Readers
    see the previous version until that file exists, so an interrupted merge has no visible effect and can be
    retried. Only one writer per table is supported at a time.

    ``part`` is an integer partition expression with bounded cardinality, such as a month number. It must have the
    same value for a stored row and for every change to that row. If omitted, the table has a single partition.
    """

    def __init__(self, spark: SparkSession, path: str, part: Column | None = None):
        self._spark, self._path = spark, path
        self._part = None if part is None else coalesce(part, lit(0))
        self._versions = 0
        self._made: list[OwnFolder] = []

    @property
    def step(self) -> int | str | None:
        """The last committed step, or ``None`` before the first commit."""
        commit = self._last_commit()
        return commit and commit["step"]

    def has_reached(self, step: int | str) -> bool:
        last_step = self.step
        return last_step is not None and last_step >= step

    def read(self, schema_if_absent: StructType | str | None = None) -> DataFrame:
        """Read the latest commit. If there is none, return an empty DataFrame when given a schema, else raise."""
        if commit := self._last_commit():
            return self._read_parts(
                commit["parts"], StructType.fromJson(commit["schema"])
            )
        if schema_if_absent is None:
            raise FileNotFoundError(f"Nothing has been stored in {self._path}")
        return create_empty_df(self._spark, schema_if_absent)

    def replace(self, df: DataFrame, step: int | str) -> None:
        """Overwrite the entire table with ``df``."""
        commit = self._last_commit() or {"version": -1, "parts": {}}
        self._remove_own_folders(keep=set(commit["parts"].values()))
        self._commit(df, step, commit["version"] + 1, untouched={})

    def create(self, df: DataFrame, step: int | str) -> None:
        """Create the table from ``df`` if it does not exist."""
        if self._last_commit() is None:
            self.replace(df, step)

    def merge(
        self, changes: DataFrame, merge_fn: MergeFunction, step: int | str
    ) -> None:
        """Apply ``changes`` with ``update`` and record ``step``, unless that step has already been reached.

        If the table does not exist, it is created from ``changes``.
        """
        if self._last_commit() is None:
            self.replace(changes, step)
        elif not self.has_reached(step):
            self.update(changes, merge_fn, step)

    def update(
        self, changes: DataFrame, merge_fn: MergeFunction, step: int | str | None = None
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes)``.

        If ``step`` is omitted, the recorded step is unchanged, which is suitable for idempotent changes.
        """
        commit = self._last_commit()
        parts = commit["parts"]
        self._remove_own_folders(keep=set(parts.values()))
        with scratch_scope():
            affected = set(parts)
            if self._part is not None:
                changes = materialize(changes)
                affected &= {
                    str(part)
                    for (part,) in changes.select(self._part).distinct().collect()
                }
            existing_df = self._read_parts(
                {part: parts[part] for part in affected},
                StructType.fromJson(commit["schema"]),
            )
            untouched = {part: parts[part] for part in parts.keys() - affected}
            commit_step = commit["step"] if step is None else step
            self._commit(
                merge_fn(existing_df, changes),
                commit_step,
                commit["version"] + 1,
                untouched,
            )

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._path}/_commits/{version}.json")

    def _last_commit(self) -> dict | None:
        self._versions = find_first_missing_index(
            lambda version: self._commit_file(version).exists(), self._versions
        )
        return (
            json.loads(self._commit_file(self._versions - 1).read_text())
            if self._versions
            else None
        )

    def _read_parts(self, parts: Mapping[str, str], schema: StructType) -> DataFrame:
        paths = [
            f"{self._path}/{folder}/{_PARTITION_COLUMN}={part}"
            for part, folder in parts.items()
        ]
        return self._spark.read.schema(schema).parquet(*paths)

    def _commit(
        self, df: DataFrame, step: int | str, version: int, untouched: dict[str, str]
    ) -> None:
        folder = OwnFolder.unique(self._spark, self._path, f"v{version}")
        self._made.append(folder)
        if self._part is None:
            df.write.parquet(f"{folder.path}/{_PARTITION_COLUMN}=0")
        else:
            writer = (
                df.withColumn(_PARTITION_COLUMN, self._part)
                .hint("rebalance", _PARTITION_COLUMN)
                .write
            )
            writer.partitionBy(_PARTITION_COLUMN).parquet(folder.path, mode="append")
        written = {
            name.partition("=")[2]: folder.name
            for name in folder.names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }
        commit = {
            "version": version,
            "step": step,
            "schema": df.schema.jsonValue(),
            "parts": untouched | written,
        }
        self._commit_file(version).create_text(json.dumps(commit))

    def _remove_own_folders(self, keep: set[str]) -> None:
        """Delete the version directories written by this instance that have been fully superseded."""
        for folder in [folder for folder in self._made if folder.name not in keep]:
            folder.remove()
            self._made.remove(folder)
