"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams of length one to three.
Spherical k-means fits several centroids per language so that different registers and scripts are not averaged
together. The model is fitted on a bounded sample; prediction uses the full text and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.llm.arrays import find_run_starts
from fibreledger.llm.columns import with_struct_fields
from fibreledger.llm.runtime import prepare_workers
from fibreledger.operators.ranking import top_n_per_key

UNDETERMINED_LANGUAGE = "und"
FEATURE_BITS = 15
MAX_LANGUAGES = 256
MIN_TEXTS_PER_CENTROID = 25
KMEANS_ITERATIONS = 6

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NGRAM_DTYPE = np.dtype([("feature", "<u2"), ("count", "<f4")])
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class NgramVector(NamedTuple):
    """A sparse TF-IDF unit vector. ``length`` is the total n-gram count of the source text."""

    features: np.ndarray
    weights: np.ndarray
    length: float

    @classmethod
    def of(cls, ngrams: np.ndarray, idf: np.ndarray) -> NgramVector:
        weights = ngrams["count"] * idf[ngrams["feature"]]
        return cls(
            ngrams["feature"],
            weights / np.linalg.norm(weights),
            float(ngrams["count"].sum()),
        )

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        return self.weights @ matrix.take(self.features, axis=0)


class DispersionModel(NamedTuple):
    """Models the angle between a language's texts and their centroid as ``tan(angle)**2 = floor + noise / length``."""

    floor: float
    noise: float

    def typical_cosine(self, length: float) -> float:
        return (1 + self.floor + self.noise / length) ** -0.5


@dataclass(frozen=True)
class LanguageCentroids:
    """A fitted language identification model. ``centroids`` has one column per entry in ``languages``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    spreads: dict[str, DispersionModel]

    def predict(
        self, text: str | None, min_closeness: float
    ) -> tuple[str, float, bool]:
        ngrams = count_ngrams(text or "")
        if not len(ngrams) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0, True
        vector = NgramVector.of(ngrams, self.idf)
        cosines = vector.dot(self.centroids)
        language = self.languages[cosines.argmax()]
        cosine = min(1.0, float(cosines.max()))
        return (
            language,
            cosine,
            cosine
            < min_closeness * self.spreads[language].typical_cosine(vector.length),
        )


def fit_language_centroids(
    labelled_df: DataFrame, centroids_per_language: int = 4, sample_size: int = 4000
) -> LanguageCentroids:
    """Fit a model on ``text`` and ``lang``, using at most ``sample_size`` full texts split evenly across languages.

    The sample is deduplicated and depends only on the text content. Rows with a null language or no letters are
    ignored. Raises ``ValueError`` if the number of languages exceeds ``sample_size`` or ``MAX_LANGUAGES``, which
    bounds the model size.
    """
    prepare_workers(labelled_df.sparkSession)
    sample = _sample_per_language(labelled_df, sample_size)
    doc_frequencies = np.zeros(2**FEATURE_BITS, np.float32)
    for _, ngrams in sample:
        doc_frequencies[ngrams["feature"]] += 1
    idf = 1 + np.log((1 + len(sample)) / (1 + doc_frequencies))

    centroid_blocks = [np.empty((len(idf), 0), np.float32)]
    languages = []
    dispersions = {}
    for language, entries in groupby(sample, key=lambda entry: entry[0]):
        vectors = [NgramVector.of(ngrams, idf) for _, ngrams in entries]
        cluster_sums, assignments = _fit_spherical_kmeans(
            vectors,
            max(1, min(centroids_per_language, len(vectors) // MIN_TEXTS_PER_CENTROID)),
        )
        centroid_blocks.append(cluster_sums / np.linalg.norm(cluster_sums, axis=0))
        languages += [language] * cluster_sums.shape[1]
        dispersions[language] = _fit_dispersion(vectors, cluster_sums, assignments)
    return LanguageCentroids(
        idf,
        np.ascontiguousarray(np.hstack(centroid_blocks)),
        tuple(languages),
        dispersions,
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageCentroids, min_closeness: float = 0.5
) -> DataFrame:
    """Classify ``text`` by its nearest centroid, adding ``lang_pred``, ``score`` (cosine similarity) and ``rejected``.

    A text is rejected if its score is below ``min_closeness`` times the typical score for a text of the same language
    and length, so short texts are not penalised. Ties are broken by language name. If the text is null or has no
    letters, or the model is empty, the prediction is ``und`` with a score of 0 and is rejected.
    """
    prepare_workers(docs_df.sparkSession)
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_model.value.predict(text, min_closeness)
                for text in texts.to_pylist()
            ],
            _PREDICTION_TYPE,
        )

    return with_struct_fields(docs_df, predict(F.make_valid_utf8("text")))


def count_ngrams(text: str) -> np.ndarray:
    """Count the hashed n-grams in a text, ignoring case and collapsing each run of non-letters to a space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = _build_letter_table().take(code_points)
    if not is_letter.any():
        return np.empty(0, _NGRAM_DTYPE)
    keep_mask = np.append(True, is_letter[1:] | is_letter[:-1])
    unigrams = np.where(is_letter, code_points, ord(" "))[keep_mask] * _HASH_MULTIPLIER
    bigrams = unigrams[:-1] * _HASH_MULTIPLIER + unigrams[1:]
    trigrams = bigrams[:-1] * _HASH_MULTIPLIER + unigrams[2:]
    features = np.sort(
        np.concatenate([unigrams[is_letter[keep_mask]], bigrams, trigrams])
        >> (32 - FEATURE_BITS)
    )
    run_starts = find_run_starts(features)
    ngrams = np.empty(len(run_starts), _NGRAM_DTYPE)
    ngrams["feature"], ngrams["count"] = features[run_starts], np.diff(
        run_starts, append=len(features)
    )
    return ngrams


@cache
def _build_letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _sample_per_language(
    labelled_df: DataFrame, sample_size: int
) -> list[tuple[str, np.ndarray]]:
    """Sample the texts with the lowest hashes per language and return (language, n-grams) pairs sorted by language."""
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid_df = valid_df.selectExpr(
        "lang",
        "make_valid_utf8(text) as text",
        "xxhash64(text) / pow(2, 64) + 0.5 as draw",
    )
    max_languages = min(MAX_LANGUAGES, sample_size)
    language_counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .head(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages to learn")
    if not language_counts:
        return []

    @F.arrow_udf("binary")
    def extract_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            [count_ngrams(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    quota = sample_size // len(language_counts)
    # Prefilter to about twice the quota to bound the number of texts shuffled for the exact top-N selection.
    sampling_rates = F.create_map(
        *(
            F.lit(value)
            for language, count in language_counts
            for value in (language, 2 * quota / count)
        )
    )
    oversampled_df = valid_df.filter(
        F.col("draw") <= sampling_rates[F.col("lang")]
    ).distinct()
    sample_df = top_n_per_key(
        oversampled_df, ["lang"], ["draw", "text"], quota, "rank"
    ).select("lang", "rank", extract_ngrams("text"))
    return [
        (language, np.frombuffer(ngrams, _NGRAM_DTYPE))
        for language, _, ngrams in sorted(sample_df.collect())
        if ngrams
    ]


def _fit_spherical_kmeans(
    vectors: Sequence[NgramVector], n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the vector sums (one column per cluster) and the cluster assignments."""

    def sum_by_cluster(assignments: np.ndarray) -> np.ndarray:
        cluster_sums = np.zeros((2**FEATURE_BITS, assignments.max() + 1), np.float32)
        for vector, cluster in zip(vectors, assignments):
            cluster_sums[vector.features, cluster] += vector.weights
        return cluster_sums

    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(KMEANS_ITERATIONS):
        cluster_sums = sum_by_cluster(assignments)
        centroids = cluster_sums / np.linalg.norm(cluster_sums, axis=0)
        assignments = np.unique(
            [vector.dot(centroids).argmax() for vector in vectors], return_inverse=True
        )[1]
    return sum_by_cluster(assignments), assignments


def _fit_dispersion(
    vectors: Sequence[NgramVector], cluster_sums: np.ndarray, assignments: np.ndarray
) -> DispersionModel:
    """Fit the dispersion model using medians, with leave-one-out centroids so that each text is scored as if unseen."""
    dot_products = np.array(
        [
            vector.dot(cluster_sums)[cluster]
            for vector, cluster in zip(vectors, assignments)
        ],
        np.float64,
    )
    leave_one_out_squared_norms = (
        (cluster_sums.astype(np.float64) ** 2).sum(axis=0)[assignments]
        - 2 * dot_products
        + 1
    )
    cosines = np.clip(
        (dot_products - 1) / np.sqrt(np.maximum(leave_one_out_squared_norms, 1)),
        0.01,
        1,
    )
    squared_tangents = cosines**-2 - 1
    lengths = np.array([vector.length for vector in vectors])
    floor = 0.0
    for _ in range(KMEANS_ITERATIONS):
        noise = max(
            0.0,
            float(
                np.median(
                    ((squared_tangents - floor) * lengths)[
                        lengths <= np.median(lengths)
                    ]
                )
            ),
        )
        floor = max(
            0.0,
            float(
                np.median(
                    (squared_tangents - noise / lengths)[lengths >= np.median(lengths)]
                )
            ),
        )
    return DispersionModel(floor, noise)
