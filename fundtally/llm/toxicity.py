"""Scoring texts for toxicity with a linear classifier on character n-grams.

A feature says whether a hashed n-gram occurs anywhere in a text. It is scaled by its naive Bayes log-count ratio,
and a logistic regression weighs the scaled features (Wang and Manning, "Baselines and Bigrams", 2012). A ratio that
is small, or that chance could explain, is set to 0. So the thousands of neutral n-grams of a long text cannot add up to
a verdict, and the training vectors stay sparse.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fundtally.functions.columns import evaluate_once
from fundtally.llm.arrays import (
    decode_varints,
    distinct,
    encode_varints,
    lengths_to_segment_ids,
    run_start_mask,
)
from fundtally.llm.documents import select_keyed_texts
from fundtally.llm.texts import NOT_ALPHANUMERIC, map_texts, split_text_batches
from fundtally.operators.joins import broadcast_if_small, lookup
from fundtally.scratch import materialize, scratch_scope

# The G statistic that two equal rates exceed once in a thousand times.
_CHI_SQUARE_THRESHOLD = 10.83
# With many examples even the slight leaning of a common n-gram is significant, so rates must also differ threefold.
_MIN_LOG_RATIO = math.log(3)
_CHARACTERS_AT_ONCE = 1 << 17
_FEATURES_PER_SLICE = 1 << 14
_VECTORS_PER_TASK = 25_000
_PUNCTUATION_TO_SPACE = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashed n-grams of a text in lower case, where each run of ASCII punctuation and blanks is one space."""

    shortest: int = 4
    longest: int = 7
    bits: int = 22

    def present(
        self, texts: list[bytes], among: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The sorted, distinct pairs of text and feature; only of the features that ``among`` marks, if given.

        Texts are hashed in overlapping stretches, so that the n-grams of a long one are never all held at once.
        """
        joined = b"".join(
            b" " + text.translate(_PUNCTUATION_TO_SPACE) + b" \0" for text in texts
        )
        characters = np.frombuffer(
            joined.decode(errors="replace").lower().encode("utf-32-le"), np.uint32
        )
        characters = characters[(characters != ord(" ")) | run_start_mask(characters)]
        text_ends = np.flatnonzero(characters == 0)
        found = np.empty(0, np.int64)
        for start in range(0, len(characters), _CHARACTERS_AT_ONCE):
            pairs = self._pairs(
                characters[start : start + _CHARACTERS_AT_ONCE + self.longest - 1],
                among,
            )
            found = distinct(
                np.append(
                    found, pairs + (np.searchsorted(text_ends, start) << self.bits)
                )
            )
        return found >> self.bits, found & ((1 << self.bits) - 1)

    def _pairs(self, characters: np.ndarray, among: np.ndarray | None) -> np.ndarray:
        """Each n-gram's feature, with the number of its text in the bits above. A 0 ends a text."""
        text_ends = np.flatnonzero(characters == 0)
        owners = (
            lengths_to_segment_ids(
                np.diff(text_ends, prepend=0, append=len(characters))
            )
            << self.bits
        )
        hashes = np.zeros(len(characters) + 1, np.uint32)
        pairs = []
        for n in range(1, self.longest + 1):
            hashes = (hashes[:-1] + characters[n - 1 :]) * np.uint32(0x9E3779B1)
            if n >= self.shortest:
                features = hashes >> (32 - self.bits)
                wanted = (
                    np.ones(len(features), bool)
                    if among is None
                    else among.take(features)
                )
                across_texts = (text_ends[:, None] - np.arange(n)).ravel()
                wanted[
                    across_texts[(across_texts >= 0) & (across_texts < len(wanted))]
                ] = False
                pairs.append(owners[: len(wanted)][wanted] | features[wanted])
        return np.concatenate(pairs)


DEFAULT_NGRAMS = CharacterNgrams()


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted ``features`` with their ``weights``, each a regression coefficient times a log-count ratio."""

    ngrams: CharacterNgrams
    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _is_feature(self) -> np.ndarray:
        marks = np.zeros(1 << self.ngrams.bits, bool)
        marks[self.features] = True
        return marks

    def occurring(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of text and index into ``features``."""
        rows, features = self.ngrams.present(texts, self._is_feature)
        return rows, np.searchsorted(self.features, features)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        rows, columns = self.occurring(texts)
        return (
            1
            + np.tanh(
                (np.bincount(rows, self.weights[columns], len(texts)) + self.bias) / 2
            )
        ) / 2

    def score(self, text: Column | str) -> Column:
        """The probability that a whole text is toxic."""
        return map_texts(text, self.probabilities, "double")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """The texts of a seeded sample of the labelled ids, stored with their labels."""
    by_id = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    known = by_id.agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    draw = pmod(xxhash64("doc_id"), lit(1 << 52))
    # Thinning out beforehand keeps the task that applies the limit from meeting a full sample of every partition.
    likely = known.where(draw < (1 << 52) * (2 * max_examples / max(known.count(), 1)))
    sample = materialize(likely.orderBy(draw, "doc_id").limit(max_examples))
    labelled = lookup(
        select_keyed_texts(docs), broadcast_if_small(sample), ["doc_id"], "inner"
    )
    return materialize(labelled.select("text", "toxic"))


def _log_count_ratios(counts: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
    """From the numbers of clean and of toxic texts, in two rows, that have each feature and that there are."""

    def log_likelihood(having: np.ndarray, total: np.ndarray) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / total)
            for count in (having, total - having)
        )

    g = 2 * (
        log_likelihood(counts, n_texts).sum(axis=0)
        - log_likelihood(counts.sum(axis=0), n_texts.sum())
    )
    clean_rate, toxic_rate = counts / n_texts + 1 / n_texts.sum()
    ratios = np.log(toxic_rate / clean_rate)
    return np.where(
        (g > _CHI_SQUARE_THRESHOLD) & (np.abs(ratios) > _MIN_LOG_RATIO), ratios, 0
    )


def _fit_naive_bayes(
    examples: DataFrame, ngrams: CharacterNgrams, n_clean: int, n_toxic: int
) -> pa.Table:
    """Each telling ``feature`` with its ``ratio``. Tasks count into one array each, which are added slice by slice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << ngrams.bits, np.int32)
        for part in split_text_batches(batches, _CHARACTERS_AT_ONCE):
            rows, features = ngrams.present(part["text"].to_pylist())
            np.add.at(
                counts,
                2 * features + part["toxic"].to_numpy(zero_copy_only=False)[rows],
                np.int32(1),
            )
        for first in range(0, 1 << ngrams.bits, _FEATURES_PER_SLICE):
            if (some := counts[2 * first : 2 * (first + _FEATURES_PER_SLICE)]).any():
                yield pa.record_batch(
                    {"first": [first], "counts": [encode_varints(some)[0].tobytes()]}
                )

    def compare(slices: pa.Table) -> pa.Table:
        counts = sum(map(decode_varints, slices["counts"].to_pylist())).reshape(-1, 2).T
        ratios = _log_count_ratios(counts, np.array([[n_clean], [n_toxic]]))
        return pa.table(
            {
                "feature": slices["first"][0].as_py() + np.flatnonzero(ratios),
                "ratio": ratios[ratios != 0],
            }
        )

    counted = examples.mapInArrow(count, "first bigint, counts binary")
    return (
        counted.groupBy("first")
        .applyInArrow(compare, "feature bigint, ratio double")
        .toArrow()
        .sort_by("feature")
    )


def _build_scaled_vectors(examples: DataFrame, scaling: ToxicityModel) -> DataFrame:
    vector_fields = list(to_arrow_type(VectorUDT()))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in split_text_batches(batches):
            rows, columns = scaling.occurring(part["text"].to_pylist())
            bounds = np.searchsorted(rows, np.arange(len(part) + 1))
            sparse = [
                np.zeros(len(part), np.int8),
                np.full(len(part), len(scaling.features), np.int32),
            ]
            sparse += [
                pa.ListArray.from_arrays(bounds, values)
                for values in (columns, scaling.weights[columns])
            ]
            typed = [
                pa.array(values).cast(field.type)
                for values, field in zip(sparse, vector_fields)
            ]
            vectors = pa.StructArray.from_arrays(typed, fields=vector_fields)
            yield pa.record_batch(
                {"label": part["toxic"].cast(pa.float64()), "features": vectors}
            )

    return examples.mapInArrow(
        vectorize, StructType().add("label", "double").add("features", VectorUDT())
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    ngrams: CharacterNgrams = DEFAULT_NGRAMS,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Learn from the whole texts of documents that have ``labels``, a table of ``doc_id`` and ``toxic``.

    At most ``max_examples`` labelled ids are used, drawn by a hash. ``penalty`` is the L2 penalty on the summed loss.
    Null ids and null labels are skipped, and an id with conflicting labels is toxic. Each row of a repeated document
    is an example. Without examples of both classes, the model gives every text the smoothed share of toxic ones.
    """
    with scratch_scope():
        examples = _sample_training_examples(docs, labels, max_examples)
        n_clean, n_toxic = examples.agg(
            count_if(~col("toxic")), count_if("toxic")
        ).first()
        prior = math.log((n_toxic + 1) / (n_clean + 2))
        if not (
            n_clean
            and n_toxic
            and len(telling := _fit_naive_bayes(examples, ngrams, n_clean, n_toxic))
        ):
            return ToxicityModel(ngrams, np.empty(0, np.int64), np.empty(0), prior)
        features = telling["feature"].to_numpy()
        ratios = telling["ratio"].to_numpy()
        vectors = materialize(
            _build_scaled_vectors(
                examples, ToxicityModel(ngrams, features, ratios, prior)
            )
        )
        regression = LogisticRegression(
            regParam=penalty / (n_clean + n_toxic), standardization=False, maxIter=60
        )
        # Every iteration is a job, and sparse vectors are so little work that more tasks would only slow it down.
        fitted = regression.fit(
            vectors.coalesce(math.ceil((n_clean + n_toxic) / _VECTORS_PER_TASK))
        )
    return ToxicityModel(
        ngrams, features, fitted.coefficients.toArray() * ratios, fitted.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and the ``score`` of its whole text, from 0 to 1, for every row and without a shuffle.

    A null or empty text has no features and gets the score of the bias alone. Null ids and repeated rows get a row
    like any other, an empty table gives no rows, and other columns are ignored.
    """
    return docs.select("doc_id", model.score("text").alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows, with all their columns, that score below the threshold."""
    scored = docs.select(
        struct("*").alias("row"), evaluate_once(score=model.score("text"))
    )
    return scored.where(col("score") < threshold).select("row.*")
