"""Queries that run each corpus operator with production settings on the full tables in a data directory.

The results are audit tables: one row per document, with counts, flags and hashes for comparing runs.
Queries that can be expressed in SQL have an equivalent ``.sql`` file of the same name.
"""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    equal_null,
    get,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    split,
    transform,
)

from fundtally.functions.columns import evaluate_once
from fundtally.llm.decontamination import find_contamination
from fundtally.llm.documents import read_corpus_table
from fundtally.llm.licence_scans import find_licences
from fundtally.llm.licence_texts import BASE_PHRASES
from fundtally.llm.line_dedup import apply_bitmaps, keep_bitmaps
from fundtally.llm.main_text import extract_main_text, train_content_model
from fundtally.llm.mixing import MixPlan, plan_mix
from fundtally.llm.near_duplicates import find_near_duplicates
from fundtally.llm.secret_scans import BASE_KINDS, find_secrets
from fundtally.llm.texts import WHITE_SPACE, word_pattern
from fundtally.llm.token_counts import UnigramTokenizer, count_tokens
from fundtally.llm.top_k import quantize, top_inner_products
from fundtally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from fundtally.operators.joins import lookup

VOCABULARY_FILE = "piece_bpe_32k.model"
BOILERPLATE_MIN_DOCUMENTS = 10
SOURCE_WEIGHTS = (5, 2, 1)


def _join_distinct_sorted(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values)), ",")


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count tokens per document with a unigram tokenizer built from a SentencePiece model's pieces and scores.

    The model defaults to ``VOCABULARY_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        UnigramTokenizer.from_sentencepiece(path),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% overlap."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_join_distinct_sorted(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in ``data_dir``, holding out 20% of the ids for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a hash of those in ``BASE_KINDS``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match positions for the four base licences, all labels, and max coverage as ``score``."""
    base_matches = F.filter(
        "licences", lambda licence: licence["template"].isin(*BASE_PHRASES)
    )
    return find_licences(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        _join_distinct_sorted(base_matches["label"]).alias("base_labels"),
        _join_distinct_sorted(col("licences.label")).alias("labels"),
        coalesce(array_max("licences.coverage"), lit(0.0)).alias("score"),
    )


def document_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (5-word shingles, Jaccard >= 0.75) and flag each cluster's smallest id as ``kept``."""
    clusters = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select(
        "doc_id",
        "n_shingles",
        "component_id",
        equal_null("doc_id", "component_id").alias("kept"),
    )


def document_line_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's boilerplate lines (those in at least ten documents) and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = apply_bitmaps(
        docs, keep_bitmaps(docs, BOILERPLATE_MIN_DOCUMENTS, keep_first=False)
    )
    return deduplicated.select(
        "row.doc_id",
        size(split(coalesce("row.text", lit("")), "\n"))
        .cast("bigint")
        .alias("n_lines"),
        "n_dropped",
        sha2(coalesce("kept_text", lit("")), 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each vector whose id is a multiple of 100.

    Embeddings are quantized in steps of 1/1024, and self-matches are excluded.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = vectors.select(
        "vec_id", evaluate_once(vector=quantize("embedding", 1024))
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10, exclude_self=True
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with the same word count as the corpus, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    n_words = regexp_count("text", word_pattern(WHITE_SPACE))
    return plan_mix(
        docs,
        array("source"),
        n_words,
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the standard mix, with its source's size and target."""
    mix = plan_standard_mix(read_corpus_table(spark, data_dir, "documents"))
    joined = lookup(
        mix.documents.withColumn("source", get("sources", 0)),
        mix.sources,
        ["source"],
        match_nulls=True,
    )
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("uses")).alias("taken"),
    )


def page_main_texts(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Return each page's main text and its length, extracted with a model trained on ``labelled_pages``."""
    texts = extract_main_text(pages, train_content_model(labelled_pages))
    return texts.withColumn("n_chars", length("text").cast("bigint"))
