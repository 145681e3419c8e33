"""Corpus table schemas and helpers for joining per-document decisions back to the source rows.

Operators read only ``doc_id`` and ``text`` and work on their own narrow tables. They identify rows by
``ROW_KEY``, a composite of the id and a hash of the text, so decisions join to the right rows even when ids are null or
duplicated. The caller's other columns pass through unchanged, regardless of their names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from fundtally.operators.joins import broadcast_if_small, lookup

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
ROW_KEY = ["doc_id", "text_key"]

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory. It has the columns listed in ``SCHEMAS`` and may have more."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_key"),
    ]


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default suits narrow rows. With document text, every task would hold several copies of 64 MB off-heap.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and ``text`` as bytes, ready to send to Python workers."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(*row_key_columns(), to_utf8_bytes("text").alias("text"))


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack each document into the struct ``row`` and join it to the materialized ``decisions`` on ``ROW_KEY``.

    The texts are shuffled only if the decisions are too large to broadcast.
    """
    packed = docs.select(struct("*").alias("row"), *row_key_columns())
    return lookup(packed, broadcast_if_small(decisions), ROW_KEY, how, match_nulls=True)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the materialized ``rejected`` rows on ``ROW_KEY``."""
    return join_decisions(docs, rejected.select(*ROW_KEY), "anti").select("row.*")
