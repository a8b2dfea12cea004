"""Text quality classifier: a support vector machine over naive Bayes features (NBSVM).

See Wang and Manning, "Baselines and Bigrams" (2012), and Hsieh et al., "A Dual Coordinate Descent Method for
Large-scale Linear SVM" (2008). Texts are represented by binary n-gram features, each scaled by its log-count
ratio between good and bad texts. A linear hinge-loss model is fitted to the normalised vectors.

N-grams are built from words and from word shapes (case, punctuation, repetition of the previous word). Shape
features generalise to languages that the labels do not cover.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    octet_length,
    pmod,
    xxhash64,
)

from shelfledger.llm import arrays
from shelfledger.llm.corpus import broadcast_model, labelled_sample, map_texts

MAX_EXAMPLES = 10_000

_MIN_TEXTS_PER_GRAM = 3
_SHARD_BYTES = 16 << 20
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
_LOGIT_PER_MARGIN = 3.0
# Squared norm of a text's scaled feature vector at which its margin and the class prior get equal weight.
_PRIOR_EVIDENCE = 10.0
_LONGEST_WORD_GRAM = 2
_LONGEST_SHAPE_GRAM = 3
_MOST_REPEATS = 3

# Lookup table from byte to word-shape character class. Punctuation maps to itself.
_SHAPES = np.arange(256, dtype=np.uint64)
_SHAPES[ord("a") : ord("z") + 1] = _SHAPES[128:] = ord("a")
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")


class QualityModel(NamedTuple):
    """A vocabulary of n-gram hashes, with the log-count ratio and fitted weight of each."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    prior_logit: float

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return unit feature vectors in COO form (row, column, value), and their squared norms before normalising."""
        flat_indices = []
        n_features = max(len(self.grams), 1)
        row, ngram_groups = _ngrams(texts)
        for grams in ngram_groups:
            match_idx, column = arrays.lookup(grams, self.grams)
            flat_indices.append(row[match_idx % len(row)] * n_features + column)
        flat_indices = np.sort(np.concatenate(flat_indices))
        row, column = np.divmod(
            flat_indices[arrays.run_starts(flat_indices)], n_features
        )
        values = self.ratios[column]
        squared_norms = np.bincount(row, values**2, len(texts))
        return row, column, values / np.sqrt(squared_norms + 1e-12)[row], squared_norms

    def scores(self, texts: pa.Array) -> pa.Array:
        row, column, values, squared_norms = self.vectors(texts)
        margins = (
            np.bincount(row, values * self.weights[column], len(texts)) + self.bias
        )
        margin_weight = squared_norms / (squared_norms + _PRIOR_EVIDENCE)
        return pa.array(
            arrays.sigmoid(
                margin_weight * _LOGIT_PER_MARGIN * margins
                + (1 - margin_weight) * self.prior_logit
            )
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_grams: int = 100_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train on a :func:`labelled_sample` of ``max_examples`` documents, where label 1 means good quality.

    The vocabulary is the sample's ``max_grams`` most frequent n-grams, with ties broken by lower hash. ``cost``
    weights the hinge loss against L2 regularisation. If the sample has only one class, that class is always
    predicted; if it is empty, every text scores 0.5.
    """
    examples = labelled_sample(docs, labels, max_examples)
    n_bad, n_good, n_bytes = examples.agg(
        count_if(col("label") == 0),
        count_if(col("label") == 1),
        F.sum(octet_length("text") + 1),
    ).first()
    prior_logit = math.log((n_good + 1) / (n_bad + 1))
    if not n_bad or not n_good:
        return QualityModel(
            np.empty(0, np.uint64), np.empty(0), np.empty(0), 0.0, prior_logit
        )

    vectorizer = _log_count_ratios(examples, max_grams)
    vectorizer_bc = broadcast_model(docs.sparkSession, vectorizer)

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = _fit_hinge(
            vectorizer_bc.value,
            shard.sort_by([("text", "ascending"), ("label", "ascending")]),
            cost,
        )
        return pa.table({"column": np.arange(len(weights)), "weight": weights})

    # Train on shards small enough to fit in a task's memory, then average their weights.
    shard = pmod(xxhash64("text"), math.ceil(n_bytes / _SHARD_BYTES))
    shard_weights = (
        examples.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(fit_shard, "column long, weight double")
    )
    weights = (
        shard_weights.groupBy("column")
        .agg(avg("weight"))
        .toArrow()
        .sort_by("column")[1]
        .to_numpy()
    )
    return vectorizer._replace(
        weights=weights[:-1], bias=float(weights[-1]), prior_logit=prior_logit
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each row of ``docs``, where 0.5 or more means good quality.

    The score increases with the margin but is not a calibrated probability. Texts with less informative n-grams
    are shrunk towards the class prior, which is the score of null and empty texts. Texts are never truncated.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    return docs.select("doc_id", _score_column(docs.sparkSession, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows whose :func:`score_quality` is at least ``min_score``, preserving all columns."""
    return docs.filter(_score_column(docs.sparkSession, model) >= min_score)


def dual_coordinate_descent(
    columns: list[np.ndarray],
    values: list[np.ndarray],
    signs: np.ndarray,
    n_features: int,
    cost: float,
) -> np.ndarray:
    """Return the weights (bias last) that minimise half their squared norm plus ``cost`` times the hinge loss."""
    weights = np.zeros(n_features)
    bias = 0.0
    duals = [0.0] * len(signs)
    hessian_diag = [float(vector @ vector) + 1 for vector in values]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        largest_step = 0.0
        for i in rng.permutation(len(signs)).tolist():
            gradient = signs[i] * (weights[columns[i]] @ values[i] + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[columns[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
                largest_step = max(largest_step, abs(step) * hessian_diag[i])
        if largest_step < _TOLERANCE:
            break
    return np.append(weights, bias)


def _score_column(spark: SparkSession, model: QualityModel) -> Column:
    model_bc = broadcast_model(spark, model)
    return map_texts("text", lambda texts: model_bc.value.scores(texts), "double")


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each word's row index, and the word and shape n-gram hashes (one per word, concatenated over n)."""
    words = arrays.split_tokens(texts, arrays.VISIBLE_BYTES)
    hashes = words.hashes()
    row = arrays.group_indices(words.bounds)
    shapes = np.minimum(arrays.run_positions(hashes, row), _MOST_REPEATS).astype(
        np.uint64
    )
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _SHAPES[words.data[positions]]
    return row, [
        np.concatenate(
            [arrays.ngram_hashes(tokens, words.bounds, n) for n in range(1, max_n + 1)]
        )
        for tokens, max_n in (
            (hashes, _LONGEST_WORD_GRAM),
            (shapes, _LONGEST_SHAPE_GRAM),
        )
    ]


def _distinct_ngrams(texts: pa.Array) -> pa.Array:
    row, ngram_groups = _ngrams(texts)
    grams_per_word = _LONGEST_WORD_GRAM + _LONGEST_SHAPE_GRAM
    hashes_by_word = (
        np.concatenate(ngram_groups).reshape(grams_per_word, len(row)).T.ravel()
    )
    grams, _, offsets = arrays.count_distinct(
        hashes_by_word, grams_per_word * np.searchsorted(row, np.arange(len(texts) + 1))
    )
    return arrays.to_list_array(grams.view(np.int64), offsets)


def _log_count_ratios(examples: DataFrame, max_grams: int) -> QualityModel:
    counts = (
        examples.select(
            "label", map_texts("text", _distinct_ngrams, "array<long>").alias("grams")
        )
        .select("label", explode_outer("grams").alias("gram"))
        .groupBy("gram")
        .agg(count("gram").alias("texts"), F.sum("label").alias("good"))
        .filter(col("texts") >= _MIN_TEXTS_PER_GRAM)
        .orderBy(desc("texts"), "gram")
        .limit(max_grams)
        .toArrow()
    )
    good_counts = counts["good"].to_numpy() + 1.0
    bad_counts = counts["texts"].to_numpy() - counts["good"].to_numpy() + 1.0
    ratios = np.log(good_counts / good_counts.sum()) - np.log(
        bad_counts / bad_counts.sum()
    )
    return QualityModel(
        counts["gram"].to_numpy().view(np.uint64),
        ratios,
        np.zeros(len(ratios)),
        0.0,
        0.0,
    )


def _fit_hinge(vectorizer: QualityModel, shard: pa.Table, cost: float) -> np.ndarray:
    texts = shard["text"].combine_chunks()
    columns = []
    values = []
    for chunk in arrays.text_slices(texts):
        row, column, value, _ = vectorizer.vectors(texts[chunk])
        split_points = np.searchsorted(row, np.arange(1, chunk.stop - chunk.start))
        columns += np.split(column, split_points)
        values += np.split(value, split_points)
    return dual_coordinate_descent(
        columns,
        values,
        2.0 * shard["label"].to_numpy() - 1,
        len(vectorizer.grams),
        cost,
    )
