"""Test benchmark leak detection against brute-force alignment. The edited passages are synthetic."""

import random
import re

import numpy as np
import pytest

from shelfledger.llm.decontamination import MatchRule, drop_contaminated, find_leaks
from tests.llm.rows import (
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)

BENCHMARK_ITEM = generate_text(1, 30)


def create_benchmark_df(spark, texts):
    return create_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def collect_leaked_item_ids(leaks_df):
    return [
        sorted({leak["item_id"] for leak in leaks})
        for leaks in collect_by_doc_id(leaks_df, "leaks")
    ]


def min_edit_distance(item, text, length):
    """Return the minimum edit distance between any ``length``-character window of ``item`` and any substring of ``text``."""
    passages = np.lib.stride_tricks.sliding_window_view(
        np.array(list(map(ord, item))), length
    )
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    dp_row = np.zeros((len(passages), len(text) + 1), int)
    for position in range(length):
        dp_row[:, 1:] = np.minimum(
            dp_row[:, 1:] + 1,
            dp_row[:, :-1] + (passages[:, position, None] != code_points),
        )
        dp_row[:, 0] = position + 1
        dp_row = np.minimum.accumulate(dp_row - offsets, axis=1) + offsets
    return dp_row.min()


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", "x" + text[position]])
            + text[position + 1 :]
        )
    return re.sub(" +", " ", text).strip()


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(passage_chars=40, max_edits=7, q=4)]
)
def test_qgram_filter_and_banded_alignment_match_brute_force(spark, rule):
    rng = random.Random(0)
    items = [generate_text(seed, 14) for seed in (1, 2)]
    edited_items = [
        apply_random_edits(items[n % 2], n % (7 * rule.max_edits), rng)
        for n in range(200)
    ]
    texts = [
        f"{generate_text(9 + n, n % 7 + 1)} {edited_item} {generate_text(n, 3)}"
        for n, edited_item in enumerate(edited_items)
    ]
    expected = [
        [
            n
            for n, item in enumerate(items)
            if min_edit_distance(item, text, rule.passage_chars) <= rule.max_edits
        ]
        for text in texts
    ]
    assert 30 < sum(map(bool, expected)) < 195
    assert (
        collect_leaked_item_ids(
            find_leaks(
                create_documents_df(spark, texts),
                create_benchmark_df(spark, items),
                rule,
            )
        )
        == expected
    )


def test_ignores_case_and_punctuation_and_reports_code_point_offsets(spark):
    reformatted_item = BENCHMARK_ITEM.upper().replace(" ", ",\n ")
    leaks_df = find_leaks(
        create_documents_df(
            spark,
            [f"É😀 -- {reformatted_item}! {generate_text(2)}", BENCHMARK_ITEM[:50]],
        ),
        create_benchmark_df(spark, [BENCHMARK_ITEM]),
    )
    assert collect_by_doc_id(leaks_df, "leaks") == [
        [{"item_id": 0, "start": 6, "end": 6 + len(reformatted_item)}],
        [],
    ]


def test_does_not_match_across_document_boundaries(spark):
    docs_df = create_documents_df(
        spark, [BENCHMARK_ITEM[:50], BENCHMARK_ITEM[50:100]]
    ).coalesce(1)
    assert collect_leaked_item_ids(
        find_leaks(docs_df, create_benchmark_df(spark, [BENCHMARK_ITEM]))
    ) == [[], []]


def test_handles_short_and_duplicate_items_across_block_sizes(spark):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (3, "name the largest moon"),
        (4, "yes"),
        (5, None),
        (6, ""),
    ]
    docs_df = create_documents_df(
        spark, [BENCHMARK_ITEM, "Yes: name the largest moon.", "yes name the largest"]
    )
    for block_chars in (10, 10_000):
        assert collect_leaked_item_ids(
            find_leaks(
                docs_df, create_benchmark_df(spark, items), block_chars=block_chars
            )
        ) == [[1, 2], [3], []]


def test_searches_highly_repetitive_text_in_bounded_slices(spark):
    leaks_df = find_leaks(
        create_documents_df(spark, ["a" * 20_000]),
        create_benchmark_df(spark, ["a" * 100]),
    )
    assert collect_leaked_item_ids(leaks_df) == [[0]]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_edge_case_documents_df(spark, BENCHMARK_ITEM)
    benchmark_df = create_benchmark_df(spark, [BENCHMARK_ITEM])
    assert collect_leaked_item_ids(find_leaks(docs_df, benchmark_df)) == [
        [],
        [],
        [],
        [0],
        [0],
        [0],
        [0],
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_by_doc_id(
        clean_df, "text"
    ) == [None, "", " \n.\n"]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 7
    assert find_leaks(create_documents_df(spark, []), benchmark_df).isEmpty()


def test_rejects_rule_incompatible_with_qgram_lemma():
    with pytest.raises(ValueError, match="q-gram"):
        MatchRule(passage_chars=40, max_edits=4, q=11)
