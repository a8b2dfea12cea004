"""Deobfuscate leetspeak, spaced-out letters and repeated letters using a noisy-channel model.

Each potentially obfuscated word becomes a lattice in which a character can be kept, replaced by a letter it
resembles, or deleted. The Viterbi algorithm finds the lowest-cost path under the channel costs and a
character language model trained on the corpus. Unambiguous words skip decoding.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.llm import arrays
from shelfledger.llm.corpus import broadcast_model, map_texts, clean_text

# Leetspeak substitutions for digits and symbols, and the separators used between spaced-out letters.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "i",
    "|": "il",
}
SEPARATORS = " .-_*"

# The model's alphabet: a word boundary, a to z, one symbol for digits, and four hash buckets for all other letters.
_BOUNDARY = 0
_DIGIT = 27
_OTHER_LETTER = 28
_SYMBOLS = 32
_NGRAM_ORDER = 4
_N_CONTEXTS = _SYMBOLS ** (_NGRAM_ORDER - 1)

# An observation encodes a character's kind (plain symbol, lookalike or separator) and its repetition level.
_SEPARATOR_KIND = _SYMBOLS + len(LOOKALIKES)
_N_KINDS = _SEPARATOR_KIND + 1
_NOT_REPEATED, _DOUBLED, _STRETCHED = range(3)

# Costs are negative log probabilities scaled by 100. A separator between spaced-out letters is rarely a word break.
_LOOKALIKE_COST = 150
_DOUBLED_COST = 900
_STRETCHED_COST = 30
_SPACER_COST, _WORD_BREAK_COST = 30, 300
_NOTHING, _ITSELF = -1, 0
_MAX_LATTICE_LENGTH = 64


class Restorer(NamedTuple):
    """Deobfuscation model holding within-word 4-gram costs and a lookup table from code point to character kind."""

    costs: np.ndarray
    kinds: np.ndarray

    def restore(self, texts: pa.Array) -> pa.Array:
        codepoints, offsets = _lowercase_code_points(texts)
        observations, starts, ends = _build_lattices(
            codepoints, self.kinds.take(codepoints, mode="clip")
        )
        hashes = arrays.Tokens(observations, starts, ends, offsets).hashes()
        _, unique_idx, inverse_idx = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        decoded = _viterbi(
            observations, starts[unique_idx], ends[unique_idx], self.costs
        )

        word_idx, char_pos = arrays.expand_groups(ends - starts)
        positions = starts[word_idx] + char_pos
        outputs = decoded[starts[unique_idx][inverse_idx][word_idx] + char_pos]
        restored = codepoints.copy()
        deleted_pos = positions[outputs == _NOTHING]
        restored[positions[outputs > 0]] = outputs[outputs > 0]
        joined_text = str(np.delete(restored, deleted_pos).data, "utf-32-le")
        offsets = (offsets - np.searchsorted(deleted_pos, offsets)).tolist()
        return pa.array(
            [joined_text[start : end - 1] for start, end in zip(offsets, offsets[1:])],
            pa.string(),
        )


def fit_restorer(docs_df: DataFrame, smoothing: float = 5.0) -> Restorer:
    """Fit a character 4-gram model, smoothing each order with ``smoothing`` pseudo-counts from the next lower order.

    The alphabet is fixed, so model size is independent of the corpus. An empty corpus gives a uniform distribution.
    """
    kinds = _character_kinds()
    symbols = np.array([_plain_symbol(kind) for kind in range(_N_KINDS)], np.uint8)[
        kinds
    ]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
        for batch in batches:
            for chunk in arrays.text_slices(batch[0]):
                np.add.at(
                    counts,
                    _grams(
                        symbols.take(
                            _lowercase_code_points(batch[0][chunk])[0], mode="clip"
                        )
                    ),
                    1,
                )
        seen_ngrams = np.flatnonzero(counts)
        yield pa.record_batch({"gram": seen_ngrams, "count": counts[seen_ngrams]})

    partial_counts_df = docs_df.select(clean_text()).mapInArrow(
        count_ngrams, "gram long, count long"
    )
    totals = (
        partial_counts_df.filter("gram > 0")
        .groupBy("gram")
        .agg(F.sum("count"))
        .toArrow()
    )
    counts = np.zeros([_SYMBOLS] * _NGRAM_ORDER)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()

    probabilities = np.array(1 / _SYMBOLS)
    for n_summed_axes in reversed(range(_NGRAM_ORDER)):
        marginal_counts = counts.sum(axis=tuple(range(n_summed_axes)))
        probabilities = (marginal_counts + smoothing * probabilities) / (
            marginal_counts.sum(axis=-1, keepdims=True) + smoothing
        )
    costs = np.rint(-100 * np.log(probabilities)).astype(np.int16).ravel()
    costs[0] = 0
    return Restorer(costs, kinds)


def restore_texts(docs_df: DataFrame, restorer: Restorer) -> DataFrame:
    """Return ``doc_id`` and the lowercase ``restored`` text for each row. Null text is treated as empty."""
    broadcast_restorer = broadcast_model(docs_df.sparkSession, restorer)
    restored_col = map_texts(
        "text", lambda texts: broadcast_restorer.value.restore(texts), "string"
    )
    return docs_df.select("doc_id", restored_col.alias("restored"))


def _lowercase_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and text offsets, appending a newline to each text so words cannot span texts."""
    terminated_texts = pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
    )
    return arrays.code_points(pc.utf8_lower(terminated_texts))


def _character_kinds() -> np.ndarray:
    codepoints = np.arange(1 << 16)
    is_letter = np.array(
        [chr(codepoint).isalpha() for codepoint in codepoints.tolist()]
    )
    kinds = np.where(
        is_letter, _OTHER_LETTER + codepoints % (_SYMBOLS - _OTHER_LETTER), _BOUNDARY
    ).astype(np.uint8)
    kinds[list(map(ord, string.ascii_lowercase))] = np.arange(1, _DIGIT)
    kinds[list(map(ord, LOOKALIKES))] = np.arange(_SYMBOLS, _SEPARATOR_KIND)
    kinds[list(map(ord, SEPARATORS))] = _SEPARATOR_KIND
    return kinds


def _plain_symbol(kind: int) -> int:
    if kind < _SYMBOLS:
        return kind
    return (
        _DIGIT
        if kind < _SEPARATOR_KIND and list(LOOKALIKES)[kind - _SYMBOLS].isdigit()
        else _BOUNDARY
    )


def _grams(symbols: np.ndarray) -> np.ndarray:
    """Encode the 4-gram ending at each symbol, truncating context at word boundaries. Id 0 is a repeated boundary."""
    ngrams, in_word = symbols.astype(np.int32), True
    for lag in range(1, _NGRAM_ORDER):
        lagged_symbols = np.roll(symbols, lag) * in_word
        in_word = lagged_symbols != _BOUNDARY
        ngrams += lagged_symbols * np.int32(_SYMBOLS**lag)
    return ngrams


def _build_lattices(
    codepoints: np.ndarray, kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the observation for each character, and the start and end offsets of ambiguous words."""
    in_word = (kinds != _BOUNDARY) & (kinds != _SEPARATOR_KIND)
    is_exclamation = codepoints == ord("!")
    in_word &= ~is_exclamation | np.roll(in_word & ~is_exclamation, -1)
    is_isolated = in_word & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
    is_letter_separator = (
        (kinds == _SEPARATOR_KIND) & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    )
    is_letter_separator &= np.roll(is_letter_separator, 2) | np.roll(
        is_letter_separator, -2
    )
    is_repeat = in_word & (codepoints == np.roll(codepoints, 1))
    is_stretched = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    observations = kinds + np.uint8(_N_KINDS) * (
        is_repeat.view(np.uint8) + is_stretched
    )

    in_span = in_word | is_letter_separator
    boundaries = np.flatnonzero(in_span != np.roll(in_span, 1))
    ambiguous_pos = np.flatnonzero(is_repeat | in_span & (kinds >= _SYMBOLS))
    end_idx = np.searchsorted(boundaries, ambiguous_pos, "right")
    end_idx = end_idx[arrays.run_starts(end_idx)]
    starts = boundaries[end_idx - 1]
    ends = boundaries[end_idx]
    is_letter = in_word & (kinds < _SYMBOLS)
    has_letter = np.logical_or.reduceat(
        is_letter, np.column_stack([starts, ends]).ravel()
    )[::2]
    starts = starts[has_letter]
    ends = ends[has_letter]

    word_idx, segment_idx = arrays.expand_groups(
        -((starts - ends) // _MAX_LATTICE_LENGTH)
    )
    starts = starts[word_idx] + segment_idx * _MAX_LATTICE_LENGTH
    return (
        observations,
        starts,
        np.minimum(starts + _MAX_LATTICE_LENGTH, ends[word_idx]),
    )


def _build_arcs() -> tuple[np.ndarray, np.ndarray]:
    """Return the (symbol, cost, output) arrays for all lattice arcs, and each observation's offsets into them."""
    arcs_by_observation = []
    for observation in range(3 * _N_KINDS):
        repetition, kind = divmod(observation, _N_KINDS)
        arcs = [
            (
                _plain_symbol(kind),
                _WORD_BREAK_COST if kind == _SEPARATOR_KIND else 0,
                _ITSELF,
            )
        ]
        if kind == _SEPARATOR_KIND:
            arcs.append((_NOTHING, _SPACER_COST, _NOTHING))
        elif kind >= _SYMBOLS:
            letters = list(LOOKALIKES.values())[kind - _SYMBOLS]
            arcs += [
                (string.ascii_lowercase.index(letter) + 1, _LOOKALIKE_COST, ord(letter))
                for letter in letters
            ]
        if repetition != _NOT_REPEATED:
            arcs.append(
                (
                    _NOTHING,
                    _DOUBLED_COST if repetition == _DOUBLED else _STRETCHED_COST,
                    _NOTHING,
                )
            )
        arcs_by_observation.append(arcs)
    return np.concatenate(arcs_by_observation).T.copy(), arrays.counts_to_offsets(
        [len(arcs) for arcs in arcs_by_observation]
    )


def _viterbi(
    observations: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    ngram_costs: np.ndarray,
) -> np.ndarray:
    """Return each character's output on its word's lowest-cost path. Vectorized over words, one character per step."""
    (arc_symbols, arc_costs, arc_outputs), arc_offsets = _build_arcs()
    word_idx = path_idx = np.arange(len(starts))
    context = cost = np.zeros(len(starts), np.int64)
    backpointers = []
    while len(word_idx):
        positions = starts[word_idx] + len(backpointers)
        observation = np.where(
            positions < ends[word_idx], observations[positions], _BOUNDARY
        ).astype(np.int64)
        source_idx, arc_pos = arrays.expand_groups(
            arc_offsets[observation + 1] - arc_offsets[observation]
        )
        arc_idx = arc_offsets[observation][source_idx] + arc_pos
        word_idx = word_idx[source_idx]
        context = context[source_idx]
        symbol = arc_symbols[arc_idx]
        ngram = np.where(symbol == _NOTHING, 0, context * _SYMBOLS + symbol)
        cost = cost[source_idx] + arc_costs[arc_idx] + ngram_costs[ngram]
        context = np.where(
            symbol == _NOTHING,
            context,
            (ngram & (_N_CONTEXTS - 1)) * (symbol != _BOUNDARY),
        )

        state = word_idx * _N_CONTEXTS + context
        order = np.argsort(state << 24 | cost, kind="stable")
        best_idx = order[arrays.run_starts(state[order])]
        positions, finished = (
            positions[source_idx[best_idx]],
            positions[source_idx[best_idx]] == ends[word_idx[best_idx]],
        )
        backpointers.append(
            (
                path_idx[source_idx[best_idx]],
                positions,
                arc_idx[best_idx],
                np.flatnonzero(finished),
            )
        )
        path_idx = np.flatnonzero(~finished)
        word_idx = word_idx[best_idx[path_idx]]
        context = context[best_idx[path_idx]]
        cost = cost[best_idx[path_idx]]

    outputs = np.zeros(len(observations), np.int16)
    for predecessors, positions, arc_idx, finished in reversed(backpointers):
        outputs[positions[path_idx]] = arc_outputs[arc_idx[path_idx]]
        path_idx = predecessors[np.concatenate([path_idx, finished])]
    return outputs
