"""Benchmark decontamination: use a positional index to find training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    transform,
    zeroifnull,
)

from fundtally.llm.documents import ROW_KEY, without
from fundtally.llm.positional_index import PositionalIndex
from fundtally.llm.texts import NOT_ALPHANUMERIC, extract_words
from fundtally.operators.joins import lookup
from fundtally.scratch import materialize, materialized, create_scratch_dir

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
_DOC_SLOT_KEY = ["shard", "slot"]


def build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``item_id`` and ``words`` for each n-gram of size ``window``. Shorter non-empty items yield one row."""
    words = col("words")
    items = benchmark.select(
        "item_id", extract_words("text", NOT_ALPHANUMERIC).alias("words")
    ).filter(size(words) > 0)
    starts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
    return items.select(
        "item_id",
        explode(transform(starts, lambda i: F.slice(words, i, window))).alias("words"),
    )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the matched words in each document, counting overlaps only once."""
    preceding = (
        Window.partitionBy(*_DOC_SLOT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = col("end") - greatest("start", F.max("end").over(preceding))
    increments = matches.select(
        *_DOC_SLOT_KEY, greatest(n_new_words, lit(0)).alias("fresh")
    )
    return increments.groupBy(*_DOC_SLOT_KEY).agg(F.sum("fresh").alias("n_hit"))


def find_contamination_in_index(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Like ``find_contamination``, but reuse an existing corpus index to check another benchmark."""
    ngrams = build_benchmark_ngrams(benchmark, window)
    phrases = materialize(
        ngrams.select("words")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    phrase_items = (
        lookup(ngrams, phrases, ["words"], "inner")
        .select("phrase_id", "item_id")
        .distinct()
    )
    matches = materialize(index.find(phrases, slop))

    item_matches = lookup(
        matches.select(*_DOC_SLOT_KEY, "phrase_id").distinct(),
        phrase_items,
        ["phrase_id"],
        "inner",
    )
    items = item_matches.groupBy(*_DOC_SLOT_KEY).agg(
        array_sort(collect_set("item_id")).alias("item_ids")
    )
    n_hit = zeroifnull("n_hit")
    return (
        index.documents().join(
            _count_matched_words(matches).join(items, _DOC_SLOT_KEY),
            _DOC_SLOT_KEY,
            "left",
        )
    ).select(
        *ROW_KEY,
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


@materialized
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Measure the overlap between each row of ``docs`` and ``benchmark``, a table of ``item_id`` and ``text``.

    A word is a hit if it falls within a match of ``window`` consecutive words from an item, allowing up to ``slop``
    intervening words. The result has the row key, ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and
    ``contaminated``, which is true if there are hits and they cover at least ``min_percent`` of the document's words.

    Null and empty texts in either table have no words. Duplicate documents and those with a null id each get their own
    row. Duplicate items count once; an item with a null id produces hits but is omitted from ``item_ids``. An empty
    ``docs`` produces no rows, and an empty ``benchmark`` produces no hits. Other columns are ignored.
    """
    index = PositionalIndex.build(
        docs, f"{create_scratch_dir(docs.sparkSession)}/index"
    )
    return find_contamination_in_index(index, benchmark, window, min_percent, slop)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    return without(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )
