"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character 1- to 3-grams. Each language's
examples are clustered so that different writing styles and text lengths get their own centroids, and a text is
assigned the language of the nearest centroid by cosine distance. It is rejected if that distance exceeds the
language's radius for its length. Radii depend on length because even valid short texts are far from every centroid.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import build_character_class_table, to_code_points
from skyledger.llm.frames import (
    iter_array_slices,
    map_values,
    quoted_col,
    clean_text_col,
    limit_arrow_batch_size,
    expand_struct,
)
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import stage

UNDETERMINED = "und"

_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
# Fibonacci hashing: an odd multiplier near 2^32 divided by the golden ratio mixes the high bits well.
_HASH_MULTIPLIER = 0x9E3779B1
# Word characters are letters and combining marks.
_CHAR_CLASS_PREDICATES = (
    pc.utf8_is_alpha,
    partial(pc.match_substring_regex, pattern=r"\pM"),
)
_LETTER_CLASS = 1
_NUM_LENGTH_BUCKETS = 33
_KMEANS_ITERATIONS = 8
_EXAMPLES_PER_CENTROID = 20
_BUCKETS_PER_EXAMPLE = 4


@dataclass(frozen=True)
class _Vectoriser:
    classes: np.ndarray
    idf: np.ndarray | None = None

    def counts(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the letter count, feature indices and term counts. Non-word runs collapse to one separator."""
        code_points = to_code_points(f" {text.lower()} ")
        classes = self.classes.take(code_points)
        keep_mask = classes > 0
        symbols = code_points * keep_mask
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[0] = True
        hashes = [(symbols[keep_mask] + 1) * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes.append(
                ((hashes[-1][:-1] >> 7) + hashes[0][offset:]) * _HASH_MULTIPLIER
            )
        features = np.concatenate(hashes) >> (32 - _FEATURE_BITS)
        features.sort()
        run_bounds = np.flatnonzero(
            np.concatenate([[True], features[1:] != features[:-1], [True]])
        )
        return (
            int(np.count_nonzero(classes == _LETTER_CLASS)),
            features[run_bounds[:-1]].astype(np.intp),
            run_bounds[1:] - run_bounds[:-1],
        )

    def vector(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the letter count, feature indices and L2-normalised TF-IDF weights."""
        num_letters, features, counts = self.counts(text)
        weights = (1 + np.log(counts)) * self.idf[features]
        return num_letters, features, weights / np.sqrt(weights @ weights)


@dataclass(frozen=True)
class LanguageModel:
    """A centroid matrix (one per column), with each centroid's language and rejection radius per length bucket."""

    vectoriser: _Vectoriser
    languages: Sequence[str]
    centroids: np.ndarray
    radii: np.ndarray

    def nearest(self, text: str) -> tuple[int | None, float, int]:
        """Return the nearest centroid's index (or None), its cosine similarity and the letter count."""
        num_letters, features, weights = self.vectoriser.vector(text)
        if not num_letters or not self.languages:
            return None, 0.0, num_letters
        cosines = weights @ self.centroids.take(features, axis=0)
        centroid = int(cosines.argmax())
        return centroid, min(1.0, round(float(cosines[centroid]), 9)), num_letters

    def judge(self, text: str) -> tuple[str, float, bool]:
        """Return the predicted language, its cosine similarity and whether the text is rejected."""
        centroid, cosine, num_letters = self.nearest(text)
        if centroid is None:
            return UNDETERMINED, 0.0, True
        return (
            self.languages[centroid],
            cosine,
            bool(1 - cosine > self.radii[centroid, num_letters.bit_length()]),
        )


def classify(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language as `lang_pred`, its cosine similarity as `score`, and a `rejected` flag.

    If the text is null or has no letters, or the model is empty, the row is labelled `und`, scored 0 and rejected.
    Ties go to the language that sorts first, and output columns overwrite input columns of the same name. Each row
    is classified independently on its full text, so no shuffle is needed.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return expand_struct(
        docs, map_values(clean_text_col(text_col), partial(map, model.judge), schema)
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Filter out the rows that `classify` would reject, preserving the input schema."""
    return docs.where(
        ~map_values(
            clean_text_col(text_col),
            lambda texts: (model.judge(text)[2] for text in texts),
            "boolean",
        )
    )


def fit_language_model(
    labelled_docs: DataFrame,
    centroids_per_language: int = 4,
    examples_per_language: int = 1000,
    min_similarity_ratio: float = 0.4,
    max_languages: int = 256,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on rows that have a language label and at least one letter; other rows are ignored.

    Document frequencies and radii use all those rows. Only the centroids are fitted on a sample, of at most
    `examples_per_language` distinct texts per language. A text is rejected if its cosine similarity is below
    `min_similarity_ratio` times the median for its language and length. The model uses 256 KB per centroid in
    every task, so `max_languages` bounds its size: more distinct labels than that raise ValueError.
    """
    examples = labelled_docs.select(
        quoted_col(lang_col).cast("string").alias("lang"),
        clean_text_col(text_col).alias("text"),
    )
    examples = examples.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    vectoriser = _fit_idf(
        examples, _Vectoriser(build_character_class_table(*_CHAR_CLASS_PREDICATES))
    )

    schema = "letters long, features array<long>, weights array<double>"
    sample = _sample_examples(examples, examples_per_language)
    vectors = expand_struct(
        sample, map_values(F.col("text"), partial(map, vectoriser.vector), schema)
    ).drop("text")
    clustered = vectors.groupBy("lang").applyInArrow(
        lambda group: _fit_language_centroids(group, centroids_per_language),
        "lang string, centroids array<float>",
    )
    centroid_table = clustered.orderBy("lang").limit(max_languages + 1).toArrow()
    if centroid_table.num_rows > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} values")
    matrices = [
        matrix.values.to_numpy().reshape(_NUM_FEATURES, -1)
        for matrix in centroid_table["centroids"]
    ]
    languages = [
        name
        for name, matrix in zip(
            centroid_table["lang"].to_pylist(), matrices, strict=True
        )
        for _ in matrix.T
    ]
    centroids = np.hstack([np.empty((_NUM_FEATURES, 0), np.float32), *matrices])
    model = LanguageModel(
        vectoriser, languages, centroids, np.ones((len(languages), _NUM_LENGTH_BUCKETS))
    )
    return _calibrate_model(model, examples, min_similarity_ratio)


def _fit_idf(examples: DataFrame, vectoriser: _Vectoriser) -> _Vectoriser:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_FEATURES, np.int64)
        for chunk in iter_array_slices(batch["text"] for batch in batches):
            for text in chunk.to_pylist():
                doc_counts[vectoriser.counts(text)[1]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    limit_arrow_batch_size(examples.sparkSession)
    partition_counts = examples.select("text").mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    total_counts = (
        partition_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(_NUM_FEATURES)
    frequencies[total_counts["feature"].to_numpy()] = total_counts["texts"].to_numpy()
    # Every text contains the word-boundary feature, so the maximum frequency equals the document count.
    return replace(
        vectoriser, idf=1 + np.log((1 + frequencies.max()) / (1 + frequencies))
    )


def _sample_examples(examples: DataFrame, sample_size: int) -> DataFrame:
    """Sample distinct texts per language by hash, shuffling only the sampled texts.

    Taking one hash per bucket first bounds the number of rows ranked for each language.
    """
    hashed = examples.withColumn("digest", F.xxhash64("text"))
    join_keys = ["lang", "digest"]
    buckets = hashed.groupBy(
        "lang", F.pmod("digest", F.lit(_BUCKETS_PER_EXAMPLE * sample_size))
    ).agg(F.min("digest").alias("digest"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("digest"))
    sampled = buckets.withColumn("place", rank).where(F.col("place") <= sample_size)
    return lookup_join(
        hashed, stage(sampled.select(join_keys)), join_keys, "left_semi"
    ).dropDuplicates(join_keys)


def _fit_language_centroids(sample: pa.Table, max_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's sample, initialising the clusters by text length."""
    sample = sample.sort_by([("letters", "ascending"), ("digest", "ascending")])
    features, weights = (
        [cell.values.to_numpy() for cell in sample[name]]
        for name in ("features", "weights")
    )

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        cluster_ids, assignments = np.unique(assignments, return_inverse=True)
        sums = np.zeros((_NUM_FEATURES, len(cluster_ids)))
        for doc_features, doc_weights, cluster in zip(
            features, weights, assignments, strict=True
        ):
            sums[doc_features, cluster] += doc_weights
        return sums / np.linalg.norm(sums, axis=0)

    num_clusters = min(max_centroids, max(1, len(sample) // _EXAMPLES_PER_CENTROID))
    assignments = np.arange(len(sample)) * num_clusters // len(sample)
    for _ in range(_KMEANS_ITERATIONS):
        centroids = compute_centroids(assignments)
        assignments = np.array(
            [
                (w @ centroids[f]).argmax()
                for f, w in zip(features, weights, strict=True)
            ]
        )
    # Drop tiny clusters: they are noise, which should stay far from every centroid.
    cluster_sizes = np.unique(assignments, return_counts=True)[1]
    centroids = compute_centroids(assignments)[
        :, cluster_sizes >= cluster_sizes.mean() / 3
    ]
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "centroids": [centroids.astype(np.float32).ravel()],
        }
    )


def _calibrate_model(
    model: LanguageModel, examples: DataFrame, min_similarity_ratio: float
) -> LanguageModel:
    """Classify all examples to set the rejection radii and prune centroids that mostly match another language.

    Such centroids come from mislabelled examples. They are kept only if their language has no other centroids.
    """
    nearest = map_values(
        F.col("text"),
        partial(map, model.nearest),
        "centroid int, cosine double, letters long",
    )
    length_bucket = F.length(F.bin("letters")).alias("length_class")
    cosine = F.round("cosine", 3).alias("cosine")
    histogram = stage(
        expand_struct(examples, nearest)
        .groupBy("centroid", "lang", length_bucket, cosine)
        .count()
    )
    is_correct = F.lit(list(model.languages)).cast("array<string>")[
        F.col("centroid")
    ] == F.col("lang")
    medians = (
        histogram.where(is_correct)
        .groupBy("lang", "length_class")
        .agg(F.percentile("cosine", 0.5, F.col("count")))
    )
    radii = 1 - min_similarity_ratio * _build_median_cosine_table(
        model, sorted(medians.collect())
    )

    votes = histogram.groupBy("centroid", "lang").agg(F.sum("count").alias("votes"))
    top_votes = votes.groupBy("centroid").agg(F.max(F.struct("votes", is_correct)))
    valid_centroids = {
        index for index, (_, is_valid) in top_votes.collect() if is_valid
    }
    covered_languages = {model.languages[index] for index in valid_centroids}
    keep_indices = [
        index
        for index, language in enumerate(model.languages)
        if index in valid_centroids or language not in covered_languages
    ]
    languages = [model.languages[index] for index in keep_indices]
    return LanguageModel(
        model.vectoriser,
        languages,
        model.centroids[:, keep_indices].copy(order="C"),
        radii[keep_indices],
    )


def _build_median_cosine_table(
    model: LanguageModel, medians: list[tuple[str, int, float]]
) -> np.ndarray:
    """Return the median cosine similarity of each centroid's language per length bucket, interpolating gaps."""
    median_cosines = np.zeros_like(model.radii)
    for centroid, language in enumerate(model.languages):
        if observed := [
            (bucket, cosine) for name, bucket, cosine in medians if name == language
        ]:
            curve = np.interp(
                np.arange(-1, _NUM_LENGTH_BUCKETS + 1),
                *zip((0, 0), *observed, strict=True),
            )
            # Duplicates or noise can dominate a bucket, so apply a median filter over adjacent buckets.
            median_cosines[centroid] = np.median(
                [curve[:-2], curve[1:-1], curve[2:]], axis=0
            )
    return median_cosines
