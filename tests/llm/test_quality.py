"""Tests for the quality classifier on held-out texts. Low-quality samples are synthetic."""

import numpy as np
import pytest

from shelfledger.llm import quality
from shelfledger.llm.corpus import labelled_sample
from shelfledger.llm.quality import (
    drop_low_quality,
    dual_coordinate_descent,
    fit_quality,
    score_quality,
)
from tests.builders import values
from tests.llm.rows import (
    collect_by_doc_id,
    create_documents_df,
    create_labels_df,
    create_edge_case_documents_df,
    generate_text,
)

JUNK_GENERATORS = [
    lambda words: " ".join(f"{word.upper()}??" for word in words),
    lambda words: " > ".join(words),
    lambda words: " ".join(word for word in words[:5] for _ in range(9)),
    lambda words: " buy cheap now ".join(words),
]


def text_of(number):
    text = generate_text(number, 10 + number % 150)
    return text if number % 3 else JUNK_GENERATORS[number % 4](text.split())


def quality_model(spark):
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    )
    return fit_quality(create_documents_df(spark, map(text_of, range(300))), labels_df)


@pytest.mark.parametrize("shard_bytes", [1 << 16, 1 << 24])
def test_held_out_accuracy(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(quality, "_SHARD_BYTES", shard_bytes)
    held_out_seeds = range(1000, 1300)
    scores = collect_by_doc_id(
        score_quality(
            create_documents_df(spark, map(text_of, held_out_seeds)),
            quality_model(spark),
        ),
        "score",
    )
    assert (
        sum(
            (score >= 0.5) == (seed % 3 > 0)
            for seed, score in zip(held_out_seeds, scores)
        )
        >= 297
    )


def test_dual_coordinate_descent_converges_to_known_optimum():
    feature_indices = [np.array([0])] * 3
    feature_values = [np.array([x]) for x in (2.0, -2.0, 9.0)]
    labels = np.array([1, -1, 1])
    assert np.allclose(
        dual_coordinate_descent(feature_indices, feature_values, labels, 1, cost=10),
        [0.5, 0],
        atol=0.03,
    )
    assert np.allclose(
        dual_coordinate_descent(feature_indices, feature_values, labels, 1, cost=0.05),
        [0.2, 0],
        atol=0.01,
    )


def test_labelled_sample_is_bounded_and_skips_invalid_labels(spark):
    docs_df = create_documents_df(
        spark,
        [(1, None), (2, "b"), (2, "a"), (3, "c"), (4, "d"), (None, "e"), (5, "f")],
    )
    labels_df = create_labels_df(
        spark,
        [(1, 0), (2, 1), (2, 1), (3, 0), (3, 1), (4, None), (None, 1), (5, 7), (6, 1)],
    )
    assert values(labelled_sample(docs_df, labels_df, 10)) == [("", 0), ("a", 1)]
    assert labelled_sample(docs_df, labels_df, 1).count() <= 1


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_edge_case_documents_df(spark, text_of(3))
    model = quality_model(spark)
    scores = collect_by_doc_id(score_quality(docs_df, model), "score")
    assert (
        0 < scores[0] == scores[1] < 1
        and scores[4] == scores[5] == scores[6] < 0.5 < scores[3]
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        score >= 0.5 for score in scores
    )
    assert score_quality(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "known, n_kept",
    [([], 7), ([(5, 1)], 7), ([(5, 0)], 0), ([(1, 1), (3, 1), (5, 0)], 7)],
)
def test_too_few_labels(spark, known, n_kept):
    docs_df = create_edge_case_documents_df(spark, "bata")
    assert (
        drop_low_quality(
            docs_df, fit_quality(docs_df, create_labels_df(spark, known))
        ).count()
        == n_kept
    )
