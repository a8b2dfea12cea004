"""Test detection of license phrases and modified license notices."""

from operator import itemgetter

import pytest

from shelfledger.llm.license_templates import BASE_PHRASES, Template
from shelfledger.llm.licenses import scan_licenses
from tests.llm.rows import (
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
)

NOTICE_WORDS = [f"w{number}" for number in range(20)]


def collect_spans(scanned_df):
    get_fields = itemgetter("label", "first_word", "end_word", "coverage")
    return [
        list(map(get_fields, spans)) for spans in collect_by_doc_id(scanned_df, "spans")
    ]


def test_phrases_require_consecutive_words_and_ignore_only_ascii_case(spark):
    texts = [
        "CC-BY cc_by; ALL\nrights  reserved",
        "all the rights reserved",
        "general public licenſe",
        "écc by",
        "cc",
    ]
    scanned_df = scan_licenses(create_documents_df(spark, texts), BASE_PHRASES)
    assert collect_spans(scanned_df) == [
        [("cc-by", 0, 2, 1), ("cc-by", 2, 4, 1), ("reserved", 4, 7, 1)],
        [],
        [],
        [],
        [],
    ]
    assert collect_by_doc_id(scanned_df, "n_words") == [7, 4, 3, 2, 1]


def test_reports_all_overlapping_matches(spark):
    scanned_df = scan_licenses(
        create_documents_df(spark, ["no no no no no"]), [Template("no", "no no no no")]
    )
    assert collect_spans(scanned_df) == [[("no", 0, 4, 1), ("no", 1, 5, 1)]]


def test_merges_only_nearby_alignment_diagonals(spark):
    word_lists = [
        ["x", *NOTICE_WORDS[:10], "two", "more", *NOTICE_WORDS[10:]],
        [*NOTICE_WORDS[:8], *NOTICE_WORDS[10:]],
        [*NOTICE_WORDS, *NOTICE_WORDS],
        [*NOTICE_WORDS[:10], *["x"] * 30, *NOTICE_WORDS[10:]],
        [*NOTICE_WORDS[10:], *NOTICE_WORDS[:10]],
        NOTICE_WORDS[:14],
        NOTICE_WORDS[:13],
    ]
    scanned_df = scan_licenses(
        create_documents_df(spark, map(" ".join, word_lists)),
        [Template("n", " ".join(NOTICE_WORDS), 0.7)],
    )
    assert collect_spans(scanned_df) == [
        [("n", 1, 23, 1)],
        [("n", 0, 18, 0.9)],
        [("n", 0, 20, 1), ("n", 20, 40, 1)],
        [],
        [],
        [("n", 0, 14, 0.7)],
        [],
    ]


def test_detects_reworded_standard_notice(spark):
    text = (
        "# Permission is hereby granted, free of charge, to anyone obtaining a copy of this\n"
        "# software and its associated documentation files, to deal in the Software without restriction"
    )
    ((label, first_word, _, coverage),) = collect_spans(
        scan_licenses(create_documents_df(spark, [text]))
    )[0]
    assert (label, first_word) == ("mit", 0) and 0.7 < coverage < 1


def test_handles_edge_case_rows_and_empty_input(spark):
    scanned_df = scan_licenses(
        create_edge_case_documents_df(spark, "CC BY"), BASE_PHRASES
    )
    assert collect_spans(scanned_df) == [
        [],
        [],
        [],
        [("cc-by", 200_000, 200_002, 1)],
        *[[("cc-by", 0, 2, 1)]] * 3,
    ]
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(create_documents_df(spark, []), [Template("dots", "...")])
