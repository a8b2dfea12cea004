"""Detect benchmark contamination in documents using q-gram filtering and banded alignment.

See Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given
length" (2006). If n characters of an item align to a document with k edits, the two share at least
n + 1 - q(k + 1) character q-grams, all within k + 1 adjacent diagonals. Only diagonal bands with
that many shared q-grams need to be aligned, and the filter has no false negatives.

The benchmark is broadcast one size-limited block at a time, and documents are searched within their partitions.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    size,
)

from shelfledger.llm.arrays import (
    counts_to_offsets,
    code_points,
    expand_groups,
    group_indices,
    run_starts,
    chunk_slices,
)
from shelfledger.llm.corpus import broadcast_model, document_key, map_texts, clean_text
from shelfledger.sources.scratch import materialize_as_parquet

BLOCK_CHARS = 2_000_000

_LEAKS_TYPE = "array<struct<item_id: long, start: long, end: long>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
)
_BAND_WIDTH = 16
_SLOT_BITS = 22
_N_COUNTERS = 1 << 20
_HITS_PER_BATCH = 1 << 19
_REGIONS_PER_BATCH = 4096
_SPACE = ord(" ")


@dataclass(frozen=True)
class MatchRule:
    """Defines a leak as ``passage_chars`` consecutive characters of an item matching within ``max_edits`` edits.

    Shorter items must match in full, with a proportionally smaller edit budget.
    """

    passage_chars: int = 64
    max_edits: int = 4
    q: int = 11

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edits <= _BAND_WIDTH
            or not 0 < self.q * (self.max_edits + 1) <= self.passage_chars
        ):
            raise ValueError(
                f"max_edits must be 0 to {_BAND_WIDTH}, and must leave a passage at least one whole q-gram"
            )


class _NormalisedTexts(NamedTuple):
    """Normalised characters, the offsets of each text, and each character's position in its original text."""

    chars: np.ndarray
    bounds: np.ndarray
    places: np.ndarray


class _CandidateRegions(NamedTuple):
    """Diagonal band segments that passed the q-gram filter. ``start`` and ``end`` span their shared q-grams."""

    doc: np.ndarray
    item: np.ndarray
    band: np.ndarray
    tile: np.ndarray
    start: np.ndarray
    end: np.ndarray


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id`` and ``leaks``, a sorted array of (item_id, start, end) benchmark matches, for each document.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Texts are lowercased and runs of whitespace and
    punctuation are collapsed to one space. Spans are code point offsets into the original text, end exclusive.

    Null and empty texts have no leaks, and texts are never truncated. Items shorter than q characters never
    match. Identical items with different ids are all reported, while duplicate benchmark rows are deduplicated.
    Null ids and duplicate documents are preserved, and other columns are ignored. An empty benchmark
    produces no leaks, and empty input produces empty output.
    """
    searched_df, leaks_col = _search_leaks(docs_df, benchmark_df, rule, block_chars)
    return searched_df.select("doc_id", array_sort(leaks_col).alias("leaks"))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows of ``docs_df`` for which :func:`find_leaks` finds no leaks, preserving all columns."""
    searched_df, leaks_col = _search_leaks(docs_df, benchmark_df, rule, block_chars)
    return searched_df.filter(size(leaks_col) == 0).drop(
        *searched_df.columns[len(docs_df.columns) :]
    )


def _search_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule, block_chars: int
) -> tuple[DataFrame, Column]:
    """Return the documents and a column expression for their leaks.

    Each benchmark block except the last requires a separate scan, whose results are materialized and joined back.
    """

    def build_leaks_column(items: list) -> Column:
        broadcast_index = broadcast_model(
            benchmark_df.sparkSession, _ItemIndex(items, rule)
        )
        return map_texts(
            "text", lambda texts: broadcast_index.value.search(texts), _LEAKS_TYPE
        )

    temp_name = f"leaks_{uuid.uuid4().hex}"
    block_leak_dfs = []
    leaks_col = empty_leaks_col = array().cast(_LEAKS_TYPE)
    for items in _iter_benchmark_blocks(benchmark_df, block_chars):
        if leaks_col is not empty_leaks_col:
            block_leaks_df = docs_df.select(
                document_key().alias(f"{temp_name}_of"), leaks_col.alias(temp_name)
            )
            block_leak_dfs.append(
                materialize_as_parquet(block_leaks_df.filter(size(temp_name) > 0))
            )
        leaks_col = build_leaks_column(items)
    if not block_leak_dfs:
        return docs_df, leaks_col
    prior_leaks_df = (
        reduce(DataFrame.union, block_leak_dfs)
        .groupBy(f"{temp_name}_of")
        .agg(flatten(collect_set(temp_name)).alias(temp_name))
    )
    joined_df = docs_df.join(
        materialize_as_parquet(prior_leaks_df),
        document_key() == col(f"{temp_name}_of"),
        "left",
    )
    return joined_df, concat(coalesce(temp_name, empty_leaks_col), leaks_col)


def _iter_benchmark_blocks(benchmark_df: DataFrame, block_chars: int) -> Iterator[list]:
    block, n_chars = [], 0
    for item_id, text in (
        benchmark_df.select(col("item_id").cast("long"), clean_text())
        .distinct()
        .toLocalIterator()
    ):
        if block and n_chars + len(text) > block_chars:
            yield block
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += len(text) + 1
    if block:
        yield block


class _ItemIndex:
    """Positional inverted index of the q-grams in one block of benchmark items."""

    def __init__(self, items: list, rule: MatchRule):
        self.rule = rule
        self.item_ids = [item_id for item_id, _ in items]
        self.lower = np.array(
            [
                ord(c.lower()[0]) if c.isalnum() else _SPACE
                for c in map(chr, range(1 << 16))
            ],
            "u4",
        )
        self.items = self._fold(pa.array([text for _, text in items]))
        lengths = np.diff(self.items.bounds)
        self.needed = np.minimum(lengths, rule.passage_chars)
        self.edits = np.minimum(
            self.needed * rule.max_edits // rule.passage_chars,
            self.needed // rule.q - 1,
        )
        self.min_shared = self.needed + 1 - rule.q * (self.edits + 1)

        item_idx, item_pos = expand_groups(np.maximum(lengths - rule.q + 1, 0))
        qgrams = self._grams(self.items.chars)[self.items.bounds[item_idx] + item_pos]
        order = np.argsort(qgrams, kind="stable")
        self.item = item_idx[order].astype(np.int32)
        self.position = item_pos[order].astype(np.int32)
        self.grams, counts = np.unique(qgrams, return_counts=True)
        self.postings = counts_to_offsets(counts)
        self.occupied = np.zeros(1 << _SLOT_BITS, bool)
        self.occupied[self.grams >> (32 - _SLOT_BITS)] = True

    def search(self, texts: pa.Array) -> pa.Array:
        docs = self._fold(texts)
        spans = []
        for hits in self._shared_grams(docs):
            regions = self._filter(*hits)
            for batch_start in range(0, len(regions.doc), _REGIONS_PER_BATCH):
                batch = _CandidateRegions(
                    *(
                        column[batch_start : batch_start + _REGIONS_PER_BATCH]
                        for column in regions
                    )
                )
                spans += np.column_stack(
                    [batch.doc, batch.item, batch.start, batch.end]
                )[self._aligns(docs, batch)].tolist()

        merged = []
        for span in sorted(spans):
            if merged and merged[-1][:2] == span[:2] and span[2] <= merged[-1][3]:
                merged[-1][3] = max(merged[-1][3], span[3])
            else:
                merged.append(span)
        leaks = [[] for _ in range(len(texts))]
        for doc_idx, item_idx, start, end in merged:
            original_pos = docs.places[docs.bounds[doc_idx] :]
            leaks[doc_idx].append(
                (
                    self.item_ids[item_idx],
                    int(original_pos[start]),
                    int(original_pos[end - 1]) + 1,
                )
            )
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _fold(self, texts: pa.Array) -> _NormalisedTexts:
        codepoints, offsets = code_points(texts)
        chars = np.where(
            codepoints < len(self.lower),
            self.lower.take(codepoints, mode="clip"),
            codepoints,
        )
        is_word_char = np.append(chars != _SPACE, False)
        keep_previous = is_word_char.copy()
        keep_previous[offsets] = False
        retained_pos = np.flatnonzero(is_word_char[:-1] | keep_previous[1:])
        text_starts = np.searchsorted(retained_pos, offsets)
        text_starts = text_starts[text_starts < len(retained_pos)]
        retained_pos = np.delete(
            retained_pos, text_starts[~is_word_char[retained_pos[text_starts]]]
        )
        new_offsets = np.searchsorted(retained_pos, offsets)
        return _NormalisedTexts(
            chars[retained_pos],
            new_offsets,
            retained_pos - np.repeat(offsets[:-1], np.diff(new_offsets)),
        )

    def _grams(self, chars: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only add false positives to the candidate regions."""
        hashes = np.zeros(max(len(chars) - self.rule.q + 1, 0), np.uint32)
        for offset in range(self.rule.q):
            hashes += chars[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes

    def _shared_grams(self, docs: _NormalisedTexts) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (doc_idx, doc_pos, item_idx, item_pos) for shared q-grams, in batches overlapping by one passage."""
        qgrams = self._grams(docs.chars)
        positions = np.flatnonzero(self.occupied.take(qgrams >> (32 - _SLOT_BITS)))
        qgram_idx = np.minimum(
            np.searchsorted(self.grams, qgrams[positions]), len(self.grams) - 1
        )
        doc_idx = np.searchsorted(docs.bounds, positions, "right") - 1
        is_match = (self.grams[qgram_idx] == qgrams[positions]) & (
            positions + self.rule.q <= docs.bounds[doc_idx + 1]
        )
        positions = positions[is_match]
        qgram_idx = qgram_idx[is_match]
        doc_idx = doc_idx[is_match]
        counts = self.postings[qgram_idx + 1] - self.postings[qgram_idx]
        for chunk in chunk_slices(counts, _HITS_PER_BATCH):
            batch_start = max(
                chunk.start - self.rule.passage_chars - self.rule.max_edits, 0
            )
            hit_idx, posting_offset = expand_groups(counts[batch_start : chunk.stop])
            hit_idx += batch_start
            posting_idx = self.postings[qgram_idx[hit_idx]] + posting_offset
            yield doc_idx[hit_idx], positions[hit_idx] - docs.bounds[
                doc_idx[hit_idx]
            ], self.item[posting_idx], self.position[posting_idx]

    def _filter(
        self,
        doc_idx: np.ndarray,
        doc_pos: np.ndarray,
        item_idx: np.ndarray,
        item_pos: np.ndarray,
    ) -> _CandidateRegions:
        """Return the band segments where a passage-length window meets the q-gram lemma's hit threshold."""
        band, band_offset = np.divmod(doc_pos - item_pos, _BAND_WIDTH)
        overlap_idx = np.flatnonzero(band_offset < self.rule.max_edits)
        hit_idx = np.concatenate([np.arange(len(band)), overlap_idx])
        band = np.concatenate([band, band[overlap_idx] - 1])

        # Prefilter with hashed per-band counters to avoid sorting most hits. Collisions can only overcount.
        counter_idx = (
            doc_idx[hit_idx] * 611_953
            + item_idx[hit_idx].astype(np.int64) * 15_485_863
            + band
        ) % _N_COUNTERS
        meets_threshold = (
            np.bincount(counter_idx)[counter_idx] >= self.min_shared[item_idx[hit_idx]]
        )
        hit_idx = hit_idx[meets_threshold]
        band = band[meets_threshold]
        order = np.lexsort(
            (
                doc_pos[hit_idx],
                item_pos[hit_idx],
                band,
                item_idx[hit_idx],
                doc_idx[hit_idx],
            )
        )
        hit_idx, band = hit_idx[order], band[order]
        doc_idx = doc_idx[hit_idx]
        doc_pos = doc_pos[hit_idx]
        item_idx = item_idx[hit_idx]
        item_pos = item_pos[hit_idx]

        group_offsets = np.append(
            np.flatnonzero(run_starts(doc_idx, item_idx, band)), len(doc_idx)
        )
        last_hit = np.arange(len(doc_idx)) + self.min_shared[item_idx] - 1
        first_hit = np.flatnonzero(
            last_hit < group_offsets[group_indices(group_offsets) + 1]
        )
        first_hit = first_hit[
            item_pos[last_hit[first_hit]] - item_pos[first_hit]
            <= self.needed[item_idx[first_hit]] - self.rule.q
        ]
        keys = (
            doc_idx[first_hit],
            item_idx[first_hit],
            band[first_hit],
            item_pos[first_hit] // self.rule.passage_chars,
        )
        region_offsets = np.flatnonzero(run_starts(*keys))
        start = np.minimum.reduceat(doc_pos[first_hit], region_offsets)
        end = np.maximum.reduceat(doc_pos[last_hit[first_hit]], region_offsets)
        return _CandidateRegions(
            *(key[region_offsets] for key in keys), start, end + self.rule.q
        )

    def _aligns(self, docs: _NormalisedTexts, regions: _CandidateRegions) -> np.ndarray:
        """Return whether a passage aligns within each region's band.

        ``match_lengths[e, d]`` is the length of the longest item substring that ends at the current character on
        diagonal d with at most e edits. The document and item are padded with sentinels that never match.
        """
        passage_chars = self.rule.passage_chars
        n_edit_levels = self.rule.max_edits + 1
        band_width = _BAND_WIDTH + self.rule.max_edits
        window_starts = (regions.tile - 1) * passage_chars
        item_chars = _extract_windows(
            self.items, regions.item, window_starts, 3 * passage_chars, padding=-1
        )
        doc_chars = _extract_windows(
            docs,
            regions.doc,
            window_starts + regions.band * _BAND_WIDTH,
            3 * passage_chars + band_width,
            padding=-2,
        )
        match_lengths = np.zeros(
            (n_edit_levels, band_width, len(window_starts)), np.int32
        )
        max_lengths = match_lengths.copy()
        for row, chars in enumerate(item_chars):
            extended_lengths = match_lengths + 1
            match_lengths = extended_lengths * (
                doc_chars[row : row + band_width] == chars
            )
            np.maximum(match_lengths[1:], extended_lengths[:-1], out=match_lengths[1:])
            np.maximum(
                match_lengths[1:, :-1],
                extended_lengths[:-1, 1:],
                out=match_lengths[1:, :-1],
            )
            for edits in range(1, n_edit_levels):
                np.maximum(
                    match_lengths[edits, 1:],
                    match_lengths[edits - 1, :-1],
                    out=match_lengths[edits, 1:],
                )
            np.maximum(max_lengths, match_lengths, out=max_lengths)
        return (
            max_lengths.max(axis=1)[
                self.edits[regions.item], np.arange(len(window_starts))
            ]
            >= self.needed[regions.item]
        )


def _extract_windows(
    texts: _NormalisedTexts,
    text_idx: np.ndarray,
    starts: np.ndarray,
    length: int,
    padding: int,
) -> np.ndarray:
    """Return one column of ``length`` characters per region, filling out-of-bounds positions with ``padding``."""
    positions = texts.bounds[text_idx] + starts + np.arange(length)[:, None]
    in_bounds = (positions >= texts.bounds[text_idx]) & (
        positions < texts.bounds[text_idx + 1]
    )
    return np.where(
        in_bounds, texts.chars.take(positions, mode="clip").astype(np.int32), padding
    )
