"""Byte-level byte-pair encoding (BPE) and decoding, implemented in DuckDB SQL inside each Spark task.

Each word is represented as one row per token. Each iteration of a recursive CTE joins adjacent tokens to the
merge table and merges each word's leftmost lowest-rank pair, until no mergeable pair remains.
Each task caches the encoding of distinct words. Decoding is a join to the vocabulary and an ordered aggregation.
Neither operation requires a shuffle.
"""

import base64
import functools
import heapq
import itertools
import os
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfledger.llm import arrays
from shelfledger.llm.corpus import broadcast_model, select_id_and_text

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row stores the next token as its follower. A merge drops the pair's left row, writes the merged token
# to its right row, and updates the preceding row's follower.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, follower, settled) AS (
    SELECT word, start, start + 1, token, follower, false FROM word_bytes
    UNION ALL (
        WITH lowest AS (
            SELECT word, min(rank::BIGINT << 32 | (start << 16 | stop)) AS pair
            FROM tokens JOIN merges USING (token, follower)
            WHERE NOT settled
            GROUP BY word
        ), pairs AS (
            SELECT word, (pair >> 32)::INT AS rank, (pair >> 16 & 65535)::INT AS head, (pair & 65535)::INT AS seam
            FROM lowest
        )
        SELECT word, if(start = seam, head, start), stop, if(start = seam, rank, token),
               if(stop = head, rank, follower), rank IS NULL
        FROM tokens LEFT JOIN pairs USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM head
    )
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, start
"""

# Sorting once before the aggregation is far cheaper than sorting per text. Running single-threaded preserves order.
DECODE_SQL = """
SELECT doc, count(*) AS n_tokens, unhex(string_agg(hex, '')) AS decoded
FROM (SELECT doc, hex FROM doc_tokens JOIN pieces USING (token) ORDER BY position)
GROUP BY doc
"""

# The query runs one iteration per merge and scans the whole word each time, so longer words use a heap instead.
_MAX_SQL_WORD_LENGTH = 128
_BYTES_PER_QUERY = 1 << 18
_MAX_KNOWN_WORDS = 400_000
_MAX_CACHED_TOKENS = 1 << 22


class Vocabulary(NamedTuple):
    """Token ids, which double as merge ranks, and the pre-tokenization regex that splits text into words."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a rank file of base64 tokens and ids, defaulting to ``RANK_FILE`` under ``TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb"
    ) as file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, file))
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return Vocabulary(ranks, pattern)


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, plus the round-trip ``decoded`` bytes if ``decode_again``.

    There are no special tokens. Rank ties are broken by merging the leftmost pair first. Null and empty texts
    produce no tokens, and texts and words are never truncated. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    broadcast_tables = broadcast_model(docs_df.sparkSession, _Tables.of(vocabulary))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codec, batch in _with_codec(broadcast_tables.value, batches):
            for chunk in arrays.text_slices(batch["text"]):
                columns = {
                    "doc_id": batch["doc_id"][chunk],
                    "ids": codec.encode(batch["text"][chunk]),
                }
                yield pa.record_batch(
                    columns
                    | (
                        {"decoded": codec.decode(columns["ids"])}
                        if decode_again
                        else {}
                    )
                )

    return select_id_and_text(docs_df).mapInArrow(
        encode_partition,
        "doc_id long, ids array<int>" + ", decoded binary" * decode_again,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the bytes ``decoded`` from each row's ``ids``. The bytes may not be valid UTF-8.

    A null or empty list decodes to empty bytes. A null or unknown token id raises an error.
    """
    broadcast_tables = broadcast_model(encoded_df.sparkSession, _Tables.of(vocabulary))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codec, batch in _with_codec(broadcast_tables.value, batches):
            token_counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for chunk in arrays.chunk_slices(token_counts, arrays.CHUNK_BYTES // 2):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "decoded": codec.decode(batch["ids"][chunk]),
                    }
                )

    columns = col("doc_id").cast("long").alias("doc_id"), col("ids").cast(
        "array<int>"
    ).alias("ids")
    return encoded_df.select(*columns).mapInArrow(
        decode_partition, "doc_id long, decoded binary"
    )


class _Tables(NamedTuple):
    """A vocabulary and its lookup tables: hex-encoded token bytes and all valid token pair merges."""

    vocabulary: Vocabulary
    pieces: pa.Table
    merges: pa.Table

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "_Tables":
        ranks = vocabulary.ranks
        pieces = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "hex": [piece.hex() for piece in ranks],
            }
        )
        merges = [
            (ranks[piece[:split_idx]], ranks[piece[split_idx:]], rank)
            for piece, rank in ranks.items()
            for split_idx in range(1, len(piece))
            if piece[:split_idx] in ranks and piece[split_idx:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        return cls(
            vocabulary, pieces, pa.table(list(columns), ["token", "follower", "rank"])
        )


def _with_codec(
    tables: _Tables, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple["_Codec", pa.RecordBatch]]:
    for first_batch in batches:
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as connection:
            codec = _Codec(tables, connection)
            for batch in itertools.chain([first_batch], batches):
                yield codec, batch


class _Codec:
    """Per-task encoder and decoder, backed by an in-memory database and a bounded cache of encoded words."""

    def __init__(self, tables: _Tables, connection: duckdb.DuckDBPyConnection):
        self._database = connection
        self._ranks = tables.vocabulary.ranks
        self._split = functools.partial(
            regex.compile(tables.vocabulary.pattern).findall, concurrent=False
        )
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        connection.from_arrow(tables.pieces).create("pieces")
        connection.from_arrow(tables.merges).create("merges")
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        if (
            len(self._numbers) > _MAX_KNOWN_WORDS
            or len(self._tokens) > _MAX_CACHED_TOKENS
        ):
            self._forget()
        n_cached = len(self._numbers)
        word_ids_by_text = [
            np.fromiter(map(self._numbers.__getitem__, self._split(text)), np.int64)
            for text in texts.to_pylist()
        ]
        self._learn(
            [word.encode() for word in itertools.islice(self._numbers, n_cached, None)]
        )

        word_ids = np.concatenate(word_ids_by_text)
        starts = self._bounds[word_ids]
        lengths = self._bounds[word_ids + 1] - self._bounds[word_ids]
        word_idx, token_pos = arrays.expand_groups(lengths)
        text_offsets = arrays.counts_to_offsets(lengths)[
            arrays.counts_to_offsets(
                [len(text_word_ids) for text_word_ids in word_ids_by_text]
            )
        ]
        return arrays.to_list_array(
            self._tokens[starts[word_idx] + token_pos], text_offsets
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        tokens = pc.list_flatten(ids)
        doc_idx = arrays.group_indices(
            arrays.counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ).astype(np.int32)
        columns = {
            "doc": doc_idx,
            "position": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
        }
        decoded = self._query(DECODE_SQL, "doc_tokens", columns)
        if (pc.sum(decoded["n_tokens"]).as_py() or 0) != len(tokens):
            raise ValueError("a token id is null or not in the vocabulary")
        order = pc.index_in(
            np.arange(len(ids), dtype=np.int32), decoded["doc"].combine_chunks()
        )
        return (
            decoded["decoded"]
            .combine_chunks()
            .cast(pa.binary())
            .take(order)
            .fill_null(b"")
        )

    def _forget(self) -> None:
        self._numbers = defaultdict(itertools.count().__next__)
        self._tokens, self._bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words and append their tokens to the cache. Words already in the vocabulary skip merging."""
        word_array = pa.array(words, pa.binary())
        lengths = pc.binary_length(word_array).to_numpy()
        vocab_ids = np.array([self._ranks.get(word, -1) for word in words], np.int32)
        encoded_chunks = [(np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0])]
        short_word_idx = np.flatnonzero(
            (vocab_ids < 0) & (lengths <= _MAX_SQL_WORD_LENGTH)
        )
        for chunk in arrays.chunk_slices(lengths[short_word_idx], _BYTES_PER_QUERY):
            word_idx, tokens = self._contract(word_array.take(short_word_idx[chunk]))
            encoded_chunks.append((short_word_idx[chunk][word_idx], tokens))
        for long_word_idx in np.flatnonzero(
            (vocab_ids < 0) & (lengths > _MAX_SQL_WORD_LENGTH)
        ):
            tokens = np.array(
                _encode_long_word(words[long_word_idx], self._ranks), np.int32
            )
            encoded_chunks.append((np.full(len(tokens), long_word_idx), tokens))

        word_idx, tokens = map(np.concatenate, zip(*encoded_chunks))
        self._tokens = np.concatenate(
            [self._tokens, tokens[np.argsort(word_idx, kind="stable")]]
        )
        self._bounds = np.append(
            self._bounds,
            self._bounds[-1] + np.cumsum(np.bincount(word_idx, minlength=len(words))),
        )

    def _contract(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.texts_to_bytes(words)
        word_idx, byte_pos = (
            column.astype(np.int32) for column in arrays.expand_groups(np.diff(offsets))
        )
        tokens = self._byte_tokens[data]
        next_tokens = np.where(np.roll(byte_pos, -1) > 0, np.roll(tokens, -1), -1)
        columns = {
            "word": word_idx,
            "start": byte_pos,
            "token": tokens,
            "follower": next_tokens,
        }
        merged = self._query(BPE_MERGE_SQL, "word_bytes", columns)
        return merged["word"].to_numpy(), merged["token"].to_numpy()

    def _query(self, sql: str, table: str, columns: dict) -> pa.Table:
        self._database.register(table, pa.table(columns))
        return pa.table(self._database.sql(sql))


def _encode_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply the same merges as ``BPE_MERGE_SQL`` in O(n log n) using a heap. Each token spans ``start:stops[start]``."""
    stops = list(range(1, len(word) + 2))
    prev_starts = list(range(-1, len(word)))
    heap = []

    def push_pair(start: int) -> None:
        if start >= 0 and stops[start] < len(word):
            end = stops[stops[start]]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

    for start in range(len(word)):
        push_pair(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        right_start = stops[start]
        if right_start and stops[right_start] == end:
            stops[start], stops[right_start], prev_starts[end] = end, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:stop]] for start, stop in enumerate(stops[:-1]) if stop]
