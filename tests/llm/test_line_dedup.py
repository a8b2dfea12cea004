"""Test the line index against a full recompute, and test its underlying cuckoo filter."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfledger.llm.cuckoo import CuckooFilter
from shelfledger.llm.line_dedup import LineIndex, dedup_lines
from tests.llm.rows import (
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
)


def deduplicate_lines_reference(indexed_texts, texts, min_docs):
    doc_counts = Counter(
        line for text in indexed_texts for line in set(text.split("\n"))
    )
    return [
        "\n".join(line for line in text.split("\n") if doc_counts[line] < min_docs)
        for text in texts
    ]


def test_keys_ignore_ascii_padding_and_case_and_threshold_is_inclusive(spark):
    texts = [
        "Menu\n\nÉ\ntwice\ntwice\ntwice",
        " \tMENU\r\n \né",
        "menu\x0b\n\né\n\xa0menu\nmenu",
    ]
    result_df = dedup_lines(create_documents_df(spark, texts), min_docs=3)
    assert collect_by_doc_id(result_df, "text") == [
        "\nÉ\ntwice\ntwice\ntwice",
        " \né",
        "\né\n\xa0menu",
    ]
    assert (
        collect_by_doc_id(result_df, "n_lines"),
        collect_by_doc_id(result_df, "n_dropped"),
    ) == ([6, 3, 5], [1, 1, 2])


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "\n".join(str(int(rng.paretovariate(0.25))) for _ in range(40))
        for _ in range(300)
    ]
    docs_df = create_documents_df(spark, texts)
    # Use tiny shards and fingerprints to force filter overflows, splits and many false positives.
    initial_index = LineIndex.empty(
        spark, min_docs=3, shard_size=64, fingerprint_bytes=1
    ).insert(docs_df.filter("doc_id < 20"))
    full_index = initial_index.insert(docs_df)
    assert initial_index.n_shards < full_index.n_shards
    assert collect_by_doc_id(
        full_index.strip(docs_df), "text"
    ) == deduplicate_lines_reference(texts, texts, 3)
    assert collect_by_doc_id(
        full_index.strip(docs_df, max_broadcast_bytes=0), "text"
    ) == deduplicate_lines_reference(texts, texts, 3)

    full_index.save(str(tmp_path))
    delete_ids_df = spark.range(20, 400).toDF("doc_id")
    index_after_delete = (
        LineIndex.load(spark, str(tmp_path)).delete(delete_ids_df).delete(delete_ids_df)
    )
    assert collect_by_doc_id(
        index_after_delete.strip(docs_df), "text"
    ) == deduplicate_lines_reference(texts[:20], texts, 3)
    index_after_reinsert = index_after_delete.insert(docs_df.filter("doc_id < 150"))
    assert collect_by_doc_id(
        index_after_reinsert.strip(docs_df), "text"
    ) == deduplicate_lines_reference(texts[:150], texts, 3)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_handles_edge_case_rows(spark, max_broadcast_bytes):
    docs_df = create_edge_case_documents_df(spark, "shared\nlines").selectExpr(
        "*", "'stale' AS n_lines"
    )
    result_df = (
        LineIndex.empty(spark, min_docs=3)
        .insert(docs_df)
        .strip(docs_df, max_broadcast_bytes)
    )
    assert collect_by_doc_id(result_df, "n_lines") == [
        1,
        1,
        3,
        3,
        2,
        2,
        2,
    ] and collect_by_doc_id(result_df, "n_dropped") == [0, 0, 0, 2, 2, 2, 2]
    assert result_df.columns == [*docs_df.columns, "n_dropped"] and collect_by_doc_id(
        result_df, "text"
    )[:3] == ["", "", " \n.\n"]


def test_counts_duplicate_rows_once_and_handles_empty_input(spark):
    assert (
        collect_by_doc_id(
            dedup_lines(create_documents_df(spark, [(1, "same")] * 10)), "n_dropped"
        )
        == [0] * 10
    )
    assert dedup_lines(create_documents_df(spark, [])).isEmpty()


def test_cuckoo_filter_removes_only_deleted_keys():
    keys, absent_keys = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 5000))
    cuckoo_filter = CuckooFilter.of(keys, fingerprint_bytes=2)
    assert (
        cuckoo_filter.contains(keys).all()
        and cuckoo_filter.contains(absent_keys).sum() < 10
    )
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes(), 2)
    cuckoo_filter.delete(keys[:2500])
    assert (
        cuckoo_filter.contains(keys[2500:]).all()
        and cuckoo_filter.contains(keys[:2500]).sum() < 10
    )
    assert not CuckooFilter.of(keys[:10], 2).insert(absent_keys)
