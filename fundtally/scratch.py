"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Every executor can reach that folder, so what is written there outlives the loss of any of them. Only a local session
may leave it unset, and then uses a temporary folder that goes when Python ends.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from fundtally.storage import OwnFolder

_scoped_dirs: ContextVar[list[OwnFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


@cache
def _get_local_root() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="fundtally-", ignore_cleanup_errors=True)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_get_local_root().name}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Return a new shared directory, deleted when the enclosing ``scratch_scope`` (or else the application) exits."""
    scratch_dir = OwnFolder.unique(spark, _get_shared_root(spark), "fundtally")
    scratch_dir.remove_on_exit()
    if (created_dirs := _scoped_dirs.get()) is not None:
        created_dirs.append(scratch_dir)
    return scratch_dir.path


def resolve_output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``out_dir``, falling back to a scratch directory for trial runs."""
    return f"{out_dir or create_scratch_dir(spark)}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit, so they do not accumulate in long-running jobs."""
    created_dirs: list[OwnFolder] = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in created_dirs:
            scratch_dir.remove()


def _write_and_read_back(df: DataFrame, scratch_dir: str) -> DataFrame:
    df.write.parquet(f"{scratch_dir}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{scratch_dir}/rows")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, computing it once and truncating its lineage.

    Unlike a checkpoint, a table lets downstream plans prune columns and choose join strategies from its actual size.
    """
    return _write_and_read_back(df, create_scratch_dir(df.sparkSession))


def materialized(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        input_df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        scratch_dir = create_scratch_dir(input_df.sparkSession)
        with scratch_scope():
            return _write_and_read_back(operator(*args, **kwargs), scratch_dir)

    return wrapper
