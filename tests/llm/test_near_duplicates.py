"""Test near-duplicate clustering against an all-pairs comparison, and check MinHash similarity estimates."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from shelfledger.llm import near_duplicates
from shelfledger.llm.bag_minhash import (
    ShingleBags,
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from shelfledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shelfledger.operators.skew import MIN_HOT_ROWS_SETTING
from tests.builders import values
from tests.llm.rows import (
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)


def cluster_by_brute_force(texts):
    bags = [
        Counter(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    class_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (bags[left] & bags[right]).total() >= 0.8 * (
            bags[left] | bags[right]
        ).total():
            min_id, max_id = sorted([class_ids[left], class_ids[right]])
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def generate_borderline_corpus():
    """Generate text groups that straddle the similarity threshold, a long chain of edits, and texts that share a passage."""
    rng, texts = random.Random(0), []

    def replace_random_words(text, n_changes):
        words = text.split()
        for _ in range(n_changes):
            words[rng.randrange(len(words))] = f"x{rng.random()}".replace(".", "")
        return " ".join(words)

    for seed in range(4):
        texts += [
            replace_random_words(generate_text(seed, 120), rng.randint(1, 3))
            for _ in range(30)
        ]
    texts.append(generate_text(10, 100))
    for _ in range(40):
        texts.append(replace_random_words(texts[-1], 2))
    texts += [
        f"{generate_text(11, 100)} {generate_text(100 + n, 8 + n)}" for n in range(40)
    ]
    texts += [
        " ".join([generate_text(12, 10)] * n_repeats) for n_repeats in (2, 4, 9, 10, 30)
    ]
    rng.shuffle(texts)
    return texts + texts[:10]


@pytest.mark.parametrize("tile_shingles", [3000, 500_000])
def test_clusters_match_brute_force(spark, configure, monkeypatch, tile_shingles):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", tile_shingles // 50)
    texts = generate_borderline_corpus()
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(tile_shingles=tile_shingles)
    )
    expected = cluster_by_brute_force(texts)
    assert 20 < len(set(expected)) < 150
    assert collect_by_doc_id(clusters_df, "class_id") == expected
    assert collect_by_doc_id(clusters_df, "class_size") == [
        expected.count(class_id) for class_id in expected
    ]


def test_clusters_most_templated_pages_without_tiling(spark, configure):
    """Two pages match if they have at most 49 non-template words combined, so the shortest page determines every page's cluster."""
    configure({MIN_HOT_ROWS_SETTING: 0})
    suffix_lengths = [15 + page % 35 for page in range(700)]
    texts = [
        " ".join(
            [generate_text(0, 200), *(f"p{page}w{position}" for position in range(n))]
        )
        for page, n in enumerate(suffix_lengths)
    ]
    with patch.object(
        near_duplicates, "_links_in_tiles", wraps=near_duplicates._links_in_tiles
    ) as tiling_spy:
        class_ids = collect_by_doc_id(
            cluster_near_duplicates(create_documents_df(spark, texts)), "class_id"
        )
    assert class_ids == [
        0 if 15 + n <= 49 else page for page, n in enumerate(suffix_lengths)
    ]
    assert (
        tiling_spy.call_args.args[0].select("node").distinct().count() < len(texts) / 4
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{number}" for number in range(14)]
    word_lists = [
        words,
        words[:12],
        [word.upper() + "," for word in words[3:]],
        ["Hi", "there"],
        ["hi", "there!"],
        ["hi"],
    ]
    assert collect_by_doc_id(
        cluster_near_duplicates(create_documents_df(spark, map(" ".join, word_lists))),
        "class_id",
    ) == [0, 0, 2, 3, 3, 5]


@pytest.mark.parametrize(
    "ours, theirs",
    [([1], [3]), ([5, 1, 2], [7, 1, 1]), ([1000, 3], [600, 40]), ([1] * 50, [2] * 50)],
)
def test_signature_match_rate_approximates_weighted_jaccard(ours, theirs):
    shingles = (
        np.random.default_rng(0)
        .integers(0, 2**63, (200, 1, len(ours)))
        .astype(np.uint64)
    )
    bags = ShingleBags(
        np.tile(shingles, (1, 2, 1)).ravel(),
        np.tile(ours + theirs, 200),
        np.arange(401) * len(ours),
    )
    signatures = compute_signatures(bags, 128)
    expected = np.minimum(ours, theirs).sum() / np.maximum(ours, theirs).sum()
    assert abs((signatures[::2] == signatures[1::2]).mean() - expected) < 0.012


def test_weighted_jaccard_counts_repeated_shingles():
    distinct_bag, repeated_bag = (
        build_shingle_bags(pa.array([text]), 1) for text in ("a b c", "a a b")
    )
    assert weighted_jaccard(distinct_bag, repeated_bag).tolist() == [0.5]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_edge_case_documents_df(spark, generate_text(1))
    assert collect_by_doc_id(cluster_near_duplicates(docs_df), "class_id") == [
        1,
        1,
        3,
        4,
        5,
        5,
        5,
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and values(
        deduplicated_df, "doc_id"
    ) == [1, 3, 4, 5]
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
