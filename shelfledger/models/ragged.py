"""NumPy helpers for ragged arrays of concatenated series. Series i is ``values[bounds[i]:bounds[i + 1]]``."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from shelfledger.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and zero-based bounds of non-null Arrow lists."""
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), bounds - bounds[0]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so no group spans batches, yielding each batch with its per-row group ids."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        codes = [
            rows[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            for key in keys
        ]
        group_ids = np.cumsum(np.diff(codes, prepend=0).any(axis=0))
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        if last_group_start:
            yield rows[:last_group_start], group_ids[:last_group_start]
        carryover = [rows[last_group_start:]]
    for rows in carryover:
        yield rows, np.zeros(len(rows), np.int64)


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group id and offset within its group, given the group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


def group_medians(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the upper median of each group. Groups must be non-empty."""
    sizes = np.diff(bounds)
    return values[np.lexsort((values, expand_group_indices(sizes)[0]))][
        bounds[:-1] + sizes // 2
    ]


def group_argmax(scores: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the index of each group's highest score, taking the first on ties."""
    order = np.lexsort((-scores, group_ids))
    return order[np.diff(group_ids[order], prepend=-1) != 0]
