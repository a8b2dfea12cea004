"""Toxicity scoring on deobfuscated text.

A few words can make a text toxic regardless of its length. The scorer therefore first learns a lexicon of
toxicity markers (words and word stems), then fits a logistic regression on marker count and density.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, explode

from shelfledger.llm import arrays
from shelfledger.llm.corpus import broadcast_model, labelled_sample, map_texts
from shelfledger.llm.deobfuscation import Restorer, fit_restorer
from shelfledger.sources.scratch import materialize_as_parquet

MAX_EXAMPLES = 10_000

# Terms are whole words and their six-byte and four-byte prefixes.
_TERM_BYTES = (None, 6, 4)
# Priors: one term in a thousand is a marker, and a marker multiplies the odds of toxicity by 30.
_MARKER_SHARE, _MARKER_ODDS = 0.001, 30
_MIN_WEIGHT = 0.05
_RIDGE_PENALTY = 0.3
_NEWTON_STEPS = 25


class Lexicon(NamedTuple):
    """Term hashes, the log odds that each is a marker, and the log-odds contribution of one clean or toxic text."""

    terms: np.ndarray
    log_odds: np.ndarray
    evidence: np.ndarray

    def features(
        self, restored: pa.Array, train_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one feature row per text. With ``train_labels``, exclude each text's contribution (leave-one-out)."""
        offsets, term_groups = _hash_terms(restored)
        n_words = np.diff(offsets)
        columns = [np.ones(len(restored))]
        for terms in term_groups:
            match_idx, term_idx = arrays.lookup(terms, self.terms)
            row = np.searchsorted(offsets, match_idx, "right") - 1
            label_contribution = (
                0 if train_labels is None else self.evidence[train_labels[row]]
            )
            weights = arrays.sigmoid(self.log_odds[term_idx] - label_contribution)
            marker_counts = np.bincount(
                row, weights * (weights >= _MIN_WEIGHT), len(restored)
            )
            columns += [
                np.log1p(marker_counts),
                np.log1p(100 * marker_counts / (n_words + 20)),
            ]
        return np.column_stack(columns)


class ToxicityModel(NamedTuple):
    restorer: Restorer
    lexicon: Lexicon
    coefficients: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        features = self.lexicon.features(self.restorer.restore(texts))
        return pa.array(arrays.sigmoid((features * self.coefficients).sum(axis=1)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Fit the character model to all of ``docs``, and the scorer to a :func:`labelled_sample` where 1 is toxic.

    The lexicon keeps the ``max_terms`` most likely markers, with ties broken by lower hash. If the sample has
    only one class, that class is always predicted; if it is empty, every text scores 0.5.
    """
    restorer = fit_restorer(docs)
    restorer_bc = broadcast_model(docs.sparkSession, restorer)
    restored = map_texts(
        "text", lambda texts: restorer_bc.value.restore(texts), "string"
    )
    examples = materialize_as_parquet(
        labelled_sample(docs, labels, max_examples).select(
            restored.alias("text"), "label"
        )
    )
    lexicon = _learn_lexicon(examples, max_terms)
    n_features = 1 + 2 * len(_TERM_BYTES)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, train_labels: pa.Array) -> pa.Array:
        rows = [
            lexicon.features(texts[chunk], train_labels[chunk].to_numpy())
            for chunk in arrays.text_slices(texts)
        ]
        return arrays.to_list_array(
            np.concatenate(rows).ravel(), n_features * np.arange(len(texts) + 1)
        )

    table = examples.select(extract_features("text", "label"), "label").toArrow()
    features = arrays.flatten_list_array(table[0])[0].reshape(-1, n_features)
    return ToxicityModel(
        restorer, lexicon, _fit_logistic(features, table["label"].to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of being toxic, for each row of ``docs``.

    Null and empty texts score the same as any text without markers, and texts are never truncated.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    return docs.select(
        "doc_id",
        map_texts("text", lambda texts: model_bc.value.scores(texts), "double").alias(
            "score"
        ),
    )


def _hash_terms(restored: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    words = arrays.split_tokens(restored, arrays.WORD_BYTES)
    return words.bounds, [
        words.hashes(max_bytes) + group_idx
        for group_idx, max_bytes in enumerate(_TERM_BYTES)
    ]


def _distinct_terms(restored: pa.Array) -> pa.Array:
    offsets, term_groups = _hash_terms(restored)
    terms, _, offsets = arrays.count_distinct(
        np.column_stack(term_groups).ravel(), len(term_groups) * offsets
    )
    return arrays.to_list_array(terms.view(np.int64), offsets)


def _learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Estimate each term's log odds of being a marker rather than occurring in toxic texts at the base rate."""
    counts = materialize_as_parquet(
        examples.select(
            "label", map_texts("text", _distinct_terms, "array<long>").alias("terms")
        )
        .select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum(1 - col("label")).alias("clean"), F.sum("label").alias("toxic"))
    )
    clean_total, toxic_total = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean_total or not toxic_total:
        return Lexicon(np.empty(0, np.uint64), np.empty(0), np.zeros(2))

    clean_log_ratio = math.log(
        (clean_total + toxic_total) / (clean_total + _MARKER_ODDS * toxic_total)
    )
    toxic_log_ratio = clean_log_ratio + math.log(_MARKER_ODDS)
    log_odds = (
        math.log(_MARKER_SHARE)
        + clean_log_ratio * col("clean")
        + toxic_log_ratio * col("toxic")
    )
    top_terms = (
        counts.select("term", log_odds.alias("log_odds"))
        .filter(col("log_odds") - clean_log_ratio >= math.log(_MIN_WEIGHT))
        .orderBy(desc("log_odds"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return Lexicon(
        top_terms[0].to_numpy().view(np.uint64),
        top_terms[1].to_numpy(),
        np.array([clean_log_ratio, toxic_log_ratio]),
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method.

    Features with negative coefficients are dropped so that markers never lower a text's toxicity score.
    """
    active_idx = np.arange(features.shape[1])
    while True:
        active_features = features[:, active_idx]
        coefficients = np.zeros(len(active_idx))
        for _ in range(_NEWTON_STEPS):
            probs = arrays.sigmoid(active_features @ coefficients)
            hessian = (
                active_features.T * probs * (1 - probs)
            ) @ active_features + _RIDGE_PENALTY * np.eye(len(active_idx))
            coefficients += np.linalg.solve(
                hessian,
                active_features.T @ (labels - probs) - _RIDGE_PENALTY * coefficients,
            )
        if (coefficients[1:] >= 0).all():
            return np.bincount(active_idx, coefficients, features.shape[1])
        active_idx = np.delete(active_idx, 1 + coefficients[1:].argmin())
