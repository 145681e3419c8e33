"""Count the rows Spark reads, shuffles and writes using a temporary event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import mkdtemp

from pyspark.sql import SparkSession


@contextmanager
def metered(spark: SparkSession, parent: Path) -> Iterator[Counter]:
    """Yield a counter of rows ``read``, ``shuffled`` and ``written`` in the block, populated after the block exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(mkdtemp(dir=parent))
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "metered",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    row_counts = Counter()
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield row_counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "metered").read_text(encoding="utf-8").split("\n"):
        if line.startswith('{"Event":"SparkListenerTaskEnd"') and (
            metrics := json.loads(line).get("Task Metrics")
        ):
            row_counts.update(read=metrics["Input Metrics"]["Records Read"])
            row_counts.update(
                shuffled=metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            )
            row_counts.update(written=metrics["Output Metrics"]["Records Written"])
