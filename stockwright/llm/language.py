"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1- to 3-grams. Vectors are clustered
per language, so a language with several scripts or styles gets a centroid for each. A text is assigned the language
of the centroid with the highest cosine similarity, and is rejected if it is an outlier for that language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.llm.corpus import text_or_empty
from stockwright.llm.workers import prepare_workers, make_row_udf
from stockwright.operators.joins import materialize_with_size

UNDETERMINED = "und"
FEATURE_BITS, LONGEST_NGRAM = 14, 3
NUM_FEATURES = 1 << FEATURE_BITS
# 2^32 divided by the golden ratio: the standard constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MAX_LANGUAGES = 500
CLUSTERING_STEPS = 10
MIN_TEXTS_PER_CENTROID = 10


class LanguageModel(NamedTuple):
    """Fitted model. ``centroids`` has a row per feature and a column per entry of ``languages`` and ``usual_fit``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual_fit: np.ndarray

    def predict(self, text: str, min_fit: float) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the text is rejected."""
        features, weights = tf_idf(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = weights @ self.centroids[features]
        nearest = cosines.argmax()
        cosine = min(float(cosines[nearest]), 1.0)
        return (
            self.languages[nearest],
            cosine,
            bool(_fit_score(cosine, len(features)) < min_fit * self.usual_fit[nearest]),
        )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram feature indices and their counts. Each run of non-letters counts as a single space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = _build_letter_mask().take(code_points)
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    code_points = np.where(is_letter, code_points, ord(" "))[
        is_letter | np.concatenate([[True], is_letter[:-1]])
    ]
    hashes = [code_points * HASH_MULTIPLIER]
    for shift in range(1, LONGEST_NGRAM):
        hashes.append((hashes[-1][:-1] + code_points[shift:]) * HASH_MULTIPLIER)
    counts = np.bincount(np.concatenate(hashes) >> (32 - FEATURE_BITS))
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and L2-normalized TF-IDF weights, using sublinear term frequency."""
    features, counts = count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1)


def fit_language_model(
    training_docs: DataFrame,
    centroids_per_language: int = 4,
    texts_per_language: int = 2000,
) -> LanguageModel:
    """Fit a language classifier on ``text`` and ``lang``, skipping rows with a null label or no letters.

    Document frequencies use all remaining rows. Centroids use a hash-based sample of at most ``texts_per_language``
    distinct, untruncated texts per language, which bounds the size of each clustering task. If no rows are usable,
    the model has no languages. To bound the model size, more than ``MAX_LANGUAGES`` labels raise ``ValueError``.
    """
    prepare_workers(training_docs.sparkSession)
    texts = training_docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = _sample_per_language(texts, texts_per_language)
    idf = _compute_idf(texts.select("text"))

    def fit_centroids(group: pa.Table) -> pa.Table:
        vectors = [tf_idf(text.as_py(), idf) for text in group.sort_by("lot")["text"]]
        centroids, median_fit = _fit_spherical_kmeans(vectors, centroids_per_language)
        k = len(centroids)
        return pa.table(
            {
                "lang": group["lang"][:k],
                "centroid": list(centroids),
                "fit": [median_fit] * k,
            }
        )

    clusters = sample.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroid array<float>, fit double"
    )
    clusters = clusters.toArrow().sort_by("lang")
    centroids = (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    return LanguageModel(
        idf,
        centroids.T.copy(),
        clusters["lang"].to_pylist(),
        clusters["fit"].to_numpy(),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_fit: float = 0.4
) -> DataFrame:
    """Predict the language of each document (``doc_id``, ``text``) from its text alone, without a shuffle.

    Returns one row per input row: ``doc_id``, ``nearest`` (the closest language), ``score`` (cosine similarity, 0 to
    1), ``rejected`` and ``language`` (``nearest``, or ``und`` if rejected). A text is rejected if its length-normalized
    fit score is below ``min_fit`` times the median for that language's training texts.

    The result is ``und`` with score 0 if the text is null, empty or has no letters, or if the model has no languages.
    Long texts are never truncated. Ties between languages are broken alphabetically. Duplicate rows and rows with null
    or duplicate ids are evaluated independently. Empty input produces an empty result, and extra columns are ignored.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "nearest string, score double, rejected boolean"
    predict_udf = make_row_udf(
        spark, lambda text: broadcast_model.value.predict(text, min_fit), schema
    )
    predicted = docs.select(
        "doc_id", predict_udf(text_or_empty()).alias("prediction")
    ).select("doc_id", "prediction.*")
    return predicted.withColumn(
        "language", F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("nearest"))
    )


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _fit_score(cosine: float, num_features: int) -> float:
    """Return a length-normalized similarity. The angle's cotangent grows with the square root of the feature count."""
    return cosine / (max(1 - cosine**2, 0.1) * max(num_features, 1)) ** 0.5


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_freq(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra element at index NUM_FEATURES holds the total document count.
        doc_freq = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freq[NUM_FEATURES] += len(batch)
            for text in batch["text"]:
                doc_freq[count_ngrams(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freq), "texts": doc_freq[doc_freq > 0]}
        )

    totals = (
        texts.mapInArrow(count_doc_freq, "feature long, texts long")
        .groupBy("feature")
        .sum("texts")
        .toArrow()
    )
    doc_freq = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), NUM_FEATURES + 1)
    return (
        1 + np.log((1 + doc_freq[NUM_FEATURES]) / (1 + doc_freq[:NUM_FEATURES]))
    ).astype(np.float32)


def _sample_per_language(texts: DataFrame, sample_size: int) -> DataFrame:
    """Sample each language's distinct texts by smallest hash, prefiltering to shuffle about twice ``sample_size``."""
    hashed = texts.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    )
    counts = materialize_with_size(
        hashed.groupBy("lang").agg(
            F.approx_count_distinct("lot").alias("distinct_texts")
        )
    )
    if counts.rows > MAX_LANGUAGES:
        raise ValueError(
            f"The labels name {counts.rows} languages; a model holds at most {MAX_LANGUAGES}."
        )
    candidates = hashed.join(counts.join_side, "lang").filter(
        F.col("lot") * F.col("distinct_texts") < 2 * sample_size + 20
    )
    row_num = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    ranked = (
        candidates.select("lang", "lot", "text").distinct().withColumn("place", row_num)
    )
    return ranked.filter(F.col("place") <= sample_size)


def _fit_spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], max_clusters: int
) -> tuple[np.ndarray, float]:
    """Run spherical k-means, initialized from the first vectors, and return the centroids and median fit score."""
    num_clusters = max(1, min(max_clusters, len(vectors) // MIN_TEXTS_PER_CENTROID))
    assignments = np.arange(num_clusters)
    for _ in range(CLUSTERING_STEPS):
        sums = np.zeros((num_clusters, NUM_FEATURES), np.float32)
        for cluster_id, (features, weights) in zip(assignments, vectors, strict=False):
            sums[cluster_id, features] += weights
        sums = sums[np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)
        cosines = np.array(
            [centroids[:, features] @ weights for features, weights in vectors]
        )
        assignments = cosines.argmax(axis=1)
    fit_scores = [
        _fit_score(cosine, len(features))
        for cosine, (features, _) in zip(cosines.max(axis=1), vectors, strict=True)
    ]
    return centroids, float(np.median(fit_scores))
