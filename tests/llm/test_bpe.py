"""Test that byte-pair encoding matches tiktoken and that decoding is lossless."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken

from shelfledger.llm import bpe
from tests.llm.rows import (
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
    table,
)

TEXT_FRAGMENTS = [
    *"aab  \n\t'sstll01.,!é",
    "\r\n",
    "\x00",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2028",
    "\u0301",
    "中",
    "😀",
    "½",
    "'re",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


def get_expected_token_ids(vocabulary, texts):
    reference_encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [reference_encoding.encode_ordinary(text or "") for text in texts]


@pytest.mark.parametrize("rank_file", [bpe.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, rank_file):
    vocabulary = bpe.load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], rank_file)
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=length)) for length in range(300)]
    texts += [
        "<|endoftext|>",
        "a" * 127,
        "a" * 128,
        "a" * 129,
        "=" * 5000,
        generate_text(1, 3000).replace(" ", ""),
        " " * 999,
    ]
    encoded_df = bpe.encode(create_documents_df(spark, texts), vocabulary)
    assert collect_by_doc_id(encoded_df, "ids") == get_expected_token_ids(
        vocabulary, texts
    )
    assert collect_by_doc_id(bpe.decode(encoded_df, vocabulary), "decoded") == [
        text.encode() for text in texts
    ]


def test_merges_leftmost_pair_first_on_rank_tie(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"ab": 257}
    assert collect_by_doc_id(
        bpe.encode(create_documents_df(spark, ["aaa", "aaab"]), bpe.Vocabulary(ranks)),
        "ids",
    ) == [[256, 97], [256, 257]]


def test_handles_edge_case_rows_and_empty_input(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_MAX_KNOWN_WORDS", 100)
    docs_df = create_edge_case_documents_df(spark, "It's twice the same.").coalesce(1)
    encoded_df = bpe.encode(docs_df, vocabulary, decode_again=True)
    texts = collect_by_doc_id(docs_df, "text")
    assert collect_by_doc_id(encoded_df, "ids") == get_expected_token_ids(
        vocabulary, texts
    )
    assert collect_by_doc_id(encoded_df, "decoded") == [
        (text or "").encode() for text in texts
    ]
    assert bpe.decode(
        bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_decode_accepts_empty_input_and_partial_utf8_but_rejects_unknown_ids(
    spark, vocabulary
):
    def decode_ids(*id_lists):
        ids_df = table(
            spark,
            {"doc_id": pa.int64(), "ids": pa.list_(pa.int64())},
            enumerate(id_lists),
        )
        return collect_by_doc_id(bpe.decode(ids_df, vocabulary), "decoded")

    assert decode_ids(None, [], [vocabulary.ranks[b"\xc3"]]) == [b"", b"", b"\xc3"]
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_ids([10**6])
