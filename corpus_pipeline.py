"""Training corpus pipeline: toxicity filtering, line and near-duplicate removal, decontamination and source mixing.

Each stage takes a session, the previous stage's documents and the data directory, and returns documents with the same
columns. Null and empty texts pass the four filters and have zero weight in the mix. Null ids and sources are treated
as regular values. Duplicate rows are reduced to one by the third stage. Empty input produces empty output, and extra
columns pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fundtally.llm.decontamination import drop_contaminated
from fundtally.llm.documents import read_corpus_table
from fundtally.llm.line_dedup import drop_repeated_lines
from fundtally.llm.mixing import apply_mix
from fundtally.llm.near_duplicates import drop_near_duplicates
from fundtally.llm.queries import (
    BOILERPLATE_MIN_DOCUMENTS,
    plan_standard_mix,
    toxicity_model,
)
from fundtally.llm.toxicity import drop_toxic
from fundtally.scratch import materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines that appear in ten or more documents and recompute ``n_chars``. No documents are dropped."""
    cleaned_docs = drop_repeated_lines(
        docs, BOILERPLATE_MIN_DOCUMENTS, keep_first=False
    )
    return cleaned_docs.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match passages from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, in which each document appears zero to three times."""
    return apply_mix(docs, plan_standard_mix(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


@materialized
def _run_stages(docs: DataFrame, n_stages: int, sf_dir: str) -> DataFrame:
    """Run the first ``n_stages`` stages and materialize the result as Parquet, then delete the intermediate output."""
    _, last_stage = STAGES[n_stages - 1]
    return last_stage(
        docs.sparkSession,
        _run_stages(docs, n_stages - 1, sf_dir) if n_stages > 1 else docs,
        sf_dir,
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage reads the previous stage's materialized output."""
    return _run_stages(
        read_corpus_table(spark, sf_dir, "documents"), len(STAGES), sf_dir
    )
