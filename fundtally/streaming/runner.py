"""Run streaming queries in micro-batches with ``foreachBatch``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundtally.scratch import scratch_scope


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size limit and trigger interval for a streaming query.

    Without an ``interval``, such as ``"5 minutes"``, the query processes the available files and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, number)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    job_dir: str,
    pace: TriggerConfig,
    mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch, checkpointing under ``job_dir``.

    Spark keeps one state store per shuffle partition. Set ``state_partitions`` to use fewer when the state is small.
    """

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch_in_scope)
        .outputMode(mode)
        .trigger(**trigger)
    )
    # A query copies the session config when it starts, so the original value can be restored immediately.
    with (
        _override_shuffle_partitions(stream.sparkSession, state_partitions)
        if state_partitions
        else nullcontext()
    ):
        query = writer.option("checkpointLocation", f"{job_dir}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
