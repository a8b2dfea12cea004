"""NumPy and Arrow helpers for vectorized text processing within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

# Lookup tables that classify UTF-8 bytes as word bytes and as visible (non-whitespace) bytes.
WORD_BYTES = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
VISIBLE_BYTES = np.arange(256) > 32

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Tokens(NamedTuple):
    """Tokens as byte ranges in ``data``. The tokens of text i are at indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first ``max_bytes`` bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = (self.ends - self.starts).clip(0, max_bytes)
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_tokens = np.flatnonzero(lengths > 8)
        group_idx, block_idx = expand_groups((lengths[long_tokens] - 1) // 8)
        token_idx = long_tokens[group_idx]
        byte_offsets = 8 * (block_idx + 1)
        blocks = (
            uint64_view[self.starts[token_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[token_idx] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            token_idx,
            mix64(blocks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    offsets = counts_to_offsets(counts)
    group_idx = group_indices(offsets)
    return group_idx, np.arange(offsets[-1]) - offsets[group_idx]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_positions(*columns: np.ndarray) -> np.ndarray:
    """Return each row's position within its run of equal rows."""
    return expand_groups(
        np.diff(np.flatnonzero(run_starts(*columns)), append=len(columns[0]))
    )[1]


def count_distinct(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's sorted distinct values, their counts within the group, and the new group offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    first_idx = np.flatnonzero(run_starts(values, group_indices(offsets)))
    return (
        values[first_idx],
        np.diff(first_idx, append=len(values)),
        np.searchsorted(first_idx, offsets),
    )


def lookup(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in ``keys``, and their corresponding indices in ``keys``."""
    key_idx = pc.index_in(values, pa.array(keys)).fill_null(-1).to_numpy()
    matched_idx = np.flatnonzero(key_idx >= 0)
    return matched_idx, key_idx[matched_idx]


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, sized so that their intermediate arrays fit in the CPU cache."""
    return chunk_slices(pc.binary_length(texts).to_numpy() + 64, max_bytes)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of :func:`texts_to_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points and per-text offsets. Texts must be non-null."""
    joined = str(texts_to_bytes(texts)[0].data, "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), counts_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def split_tokens(texts: pa.Array, token_bytes: np.ndarray) -> Tokens:
    """Tokenize each text into maximal runs of the bytes allowed by ``token_bytes``."""
    data, offsets = texts_to_bytes(texts)
    in_token = token_bytes.take(data)
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    return Tokens(
        data,
        starts,
        np.flatnonzero(in_token & ~continues_token[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def split_words(texts: pa.Array) -> Tokens:
    """Tokenize each text into lowercase words: runs of ASCII letters, digits and non-ASCII characters."""
    return split_tokens(pc.utf8_lower(texts), WORD_BYTES)


def ngram_hashes(hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each token. N-grams are truncated at the end of their text."""
    padded_idx = np.arange(len(hashes)) + (n - 1) * group_indices(offsets)
    padded = np.zeros(len(hashes) + (n - 1) * len(offsets), np.uint64)
    padded[padded_idx] = hashes
    ngrams = padded[: len(padded) - n + 1].copy()
    for shift in range(1, n):
        ngrams *= GOLDEN_GAMMA
        ngrams += padded[shift : shift + len(ngrams)]
    return mix64(ngrams[padded_idx])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists to values and offsets, treating null lists as empty. Inverse of :func:`to_list_array`."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), counts_to_offsets(
        lengths
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)
