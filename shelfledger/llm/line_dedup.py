"""Line-level deduplication using an incremental index that supports document inserts and deletes.

Tables track the exact document frequency of each line. Sharded cuckoo filters store only the lines at or above
the threshold, at about eight bytes each, so that texts can be cleaned map-side. When a document is inserted
or deleted, only the lines that cross the threshold are added to or removed from a filter.
"""

import math
import uuid
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from shelfledger.llm import arrays
from shelfledger.llm.corpus import (
    broadcast_model,
    document_key,
    select_id_and_text,
    map_texts,
    clean_text,
)
from shelfledger.llm.cuckoo import CuckooFilter
from shelfledger.operators.skew import MAX_BROADCAST_BYTES, salted_summary_join
from shelfledger.sources.scratch import materialize_as_parquet

# Lines are keyed by the two halves of a 128-bit hash. The first selects the shard, the second is the filter key.
_LINE_KEY = ["high", "low"]
_LINE_KEYS_TYPE = "array<struct<high: long, low: long>>"
_TABLE_SCHEMAS = {
    "members": f"doc_id long, text_hash long, lines {_LINE_KEYS_TYPE}",
    "counts": "high long, low long, change long",
    "crossings": "high long, low long, change long",
    "filters": "shard long, table binary",
}
_SETTINGS = ["min_docs", "shard_size", "fingerprint_bytes", "n_shards"]


@dataclass(frozen=True)
class LineIndex:
    """Index of the lines that occur in at least ``min_docs`` inserted documents. Updates return a new index.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lower-casing A-Z.
    Blank lines are never dropped. A document is a distinct pair of ``doc_id`` (nullable) and text:
    duplicate or reinserted rows count once, as does a line repeated within a document.

    ``members`` lists each document's line keys. ``counts`` and ``crossings`` are append-only change logs:
    a line's deltas sum to its document frequency in ``counts``, and to 1 in ``crossings`` if it is frequent.
    """

    members: DataFrame
    counts: DataFrame
    crossings: DataFrame
    filters: DataFrame
    min_docs: int
    shard_size: int
    fingerprint_bytes: int
    n_shards: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_docs: int = 10,
        shard_size: int = 250_000,
        fingerprint_bytes: int = 4,
    ) -> "LineIndex":
        """Create an empty index. The shard count doubles whenever shards average more than ``shard_size`` lines."""
        if min_docs < 1 or fingerprint_bytes not in (1, 2, 4):
            raise ValueError(
                "min_docs must be positive, and fingerprint_bytes 1, 2 or 4"
            )
        tables = (
            spark.createDataFrame([], schema).limit(0)
            for schema in _TABLE_SCHEMAS.values()
        )
        return cls(*tables, min_docs, shard_size, fingerprint_bytes, 1)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index written by :meth:`save`."""
        tables = (
            spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(
            *tables, *spark.read.parquet(f"{path}/settings").select(_SETTINGS).first()
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, compacting each change log to one row per line."""
        compacted = replace(
            self,
            counts=_net_line_counts(self.counts),
            crossings=_net_line_counts(self.crossings),
        )
        for name in _TABLE_SCHEMAS:
            getattr(compacted, name).write.parquet(f"{path}/{name}")
        settings = (lit(getattr(self, name)).alias(name) for name in _SETTINGS)
        self.members.sparkSession.range(1).select(*settings).write.parquet(
            f"{path}/settings"
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index with ``docs`` added."""
        line_keys = map_texts("text", _distinct_line_keys, _LINE_KEYS_TYPE)
        incoming = select_id_and_text(docs).select(
            "doc_id", xxhash64("text").alias("text_hash"), line_keys.alias("lines")
        )
        existing_keys = self.members.select(
            struct("doc_id", "text_hash").alias("known")
        )
        added = materialize_as_parquet(
            incoming.dropDuplicates(["doc_id", "text_hash"]).join(
                existing_keys,
                struct("doc_id", "text_hash") == col("known"),
                "left_anti",
            )
        )
        return replace(self._recount(added, 1), members=self.members.unionByName(added))

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Return a new index without the documents that have these ``doc_id`` values. Unknown ids are ignored."""
        delete_ids = materialize_as_parquet(
            doc_ids.select(col("doc_id").cast("long").alias("leaving")).distinct()
        )
        id_matches = col("doc_id").eqNullSafe(col("leaving"))
        removed = self.members.join(delete_ids, id_matches, "left_semi")
        return replace(
            self._recount(removed, -1),
            members=self.members.join(delete_ids, id_matches, "left_anti"),
        )

    def strip(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Remove frequent lines from ``text`` in each row of ``docs``, and add ``n_lines`` and ``n_dropped``.

        The documents need not be in the index. The result is exact: filter false positives are first
        identified against the tables. Falls back to a join if the filters are too large to broadcast.

        A null or empty text counts as one empty line, and long texts are never truncated. Duplicate rows are
        preserved. Other columns pass through, but existing ``n_lines`` and ``n_dropped`` columns are overwritten.
        """
        temp_col = f"stripped_{uuid.uuid4().hex}"
        line_filter = self._sieve(docs, max_broadcast_bytes)
        if line_filter is None:
            stripped = self._strip_by_join(docs, temp_col)
        else:
            filter_bc = broadcast_model(docs.sparkSession, line_filter)
            result_type = "struct<text: string, n_lines: long, n_dropped: long>"
            stripped = docs.withColumn(
                temp_col,
                map_texts(
                    "text", lambda texts: filter_bc.value.strip(texts), result_type
                ),
            )
        return stripped.withColumns(
            {field: col(temp_col)[field] for field in ("text", "n_lines", "n_dropped")}
        ).drop(temp_col)

    def _recount(self, members: DataFrame, sign: int) -> "LineIndex":
        deltas = materialize_as_parquet(
            members.select(inline("lines"))
            .groupBy(_LINE_KEY)
            .agg((sign * count("*")).alias("change"))
        )
        previous_counts = (
            self.counts.join(deltas, _LINE_KEY, "left_semi")
            .groupBy(_LINE_KEY)
            .agg(F.sum("change").alias("before"))
        )
        old_count = coalesce("before", lit(0))
        crossing_delta = (old_count + col("change") >= self.min_docs).cast("long") - (
            old_count >= self.min_docs
        ).cast("long")
        new_crossings = (
            deltas.join(previous_counts, _LINE_KEY, "left")
            .select(*_LINE_KEY, crossing_delta.alias("change"))
            .filter("change != 0")
        )
        return replace(
            self._refilter(materialize_as_parquet(new_crossings)),
            counts=self.counts.unionByName(deltas),
        )

    def _refilter(self, new_crossings: DataFrame) -> "LineIndex":
        """Apply new threshold crossings to each shard's filter. Earlier ones are included in case it needs a rebuild."""
        crossings = self.crossings.unionByName(new_crossings)
        fingerprint_bytes = self.fingerprint_bytes
        n_frequent = crossings.agg(F.sum("change")).first()[0] or 0
        n_shards = max(
            self.n_shards,
            1 << math.ceil(math.log2(max(n_frequent / self.shard_size, 1))),
        )
        filters = self.filters if n_shards == self.n_shards else self.filters.limit(0)
        entries = self.crossings.withColumn("is_new", lit(False)).union(
            new_crossings.withColumn("is_new", lit(True))
        )

        def update_shard(
            shard_key: tuple, shard_entries: pa.Table, stored_filters: pa.Table
        ) -> pa.Table:
            filter_bytes = _update_filter(
                shard_entries, stored_filters["table"].to_pylist(), fingerprint_bytes
            ).to_bytes()
            return pa.table({"shard": [shard_key[0].as_py()], "table": [filter_bytes]})

        by_shard = entries.withColumn("shard", pmod("high", lit(n_shards))).groupBy(
            "shard"
        )
        filters = materialize_as_parquet(
            by_shard.cogroup(filters.groupBy("shard")).applyInArrow(
                update_shard, _TABLE_SCHEMAS["filters"]
            )
        )
        return replace(self, crossings=crossings, filters=filters, n_shards=n_shards)

    def _sieve(self, docs: DataFrame, max_bytes: int) -> "_Sieve | None":
        """Collect the filters and their false positives in ``docs``. Return None if either is too large to broadcast."""
        if (self.filters.agg(F.sum(length("table"))).first()[0] or 0) > max_bytes:
            return None
        filters = {
            shard: CuckooFilter(table, self.fingerprint_bytes)
            for shard, table in self.filters.collect()
        }
        filter_bc = broadcast_model(
            docs.sparkSession,
            line_filter := _Sieve(filters, self.n_shards, frozenset()),
        )
        candidates = map_texts(
            "text", lambda texts: filter_bc.value.suspects(texts), _LINE_KEYS_TYPE
        )
        candidates = (
            docs.select(candidates.alias("lines")).select(inline("lines")).distinct()
        )
        max_keys = max_bytes // 256
        false_positives = (
            candidates.join(_net_line_counts(self.crossings), _LINE_KEY, "left_anti")
            .orderBy(_LINE_KEY)
            .limit(max_keys + 1)
            .collect()
        )
        return (
            line_filter._replace(innocent=frozenset(map(tuple, false_positives)))
            if len(false_positives) <= max_keys
            else None
        )

    def _strip_by_join(self, docs: DataFrame, output_col: str) -> DataFrame:
        doc_key = document_key()
        line_keys = map_texts("text", _all_line_keys, _LINE_KEYS_TYPE)
        lines = (
            docs.select(doc_key.alias("document"), line_keys.alias("keys"))
            .select("document", posexplode("keys").alias("line", "key"))
            .select("document", "line", "key.*")
        )
        frequent_lines = salted_summary_join(
            lines,
            _net_line_counts(self.crossings),
            _LINE_KEY,
            salt_by="document",
            how="left_semi",
        )
        drop_indices = frequent_lines.groupBy(
            col("document").alias(f"{output_col}_of")
        ).agg(collect_set("line").alias(output_col))
        joined = docs.join(
            drop_indices.hint("rebalance"), doc_key == col(f"{output_col}_of"), "left"
        ).drop(f"{output_col}_of")
        return joined.withColumn(
            output_col, _remove_lines(coalesce(output_col, array()))
        )


def dedup_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Index ``docs`` and apply :meth:`LineIndex.strip`. ``min_docs`` is inclusive; empty input returns no rows."""
    return LineIndex.empty(docs.sparkSession, min_docs).insert(docs).strip(docs)


class _Sieve(NamedTuple):
    filters: dict[int, CuckooFilter]
    n_shards: int
    innocent: frozenset

    def suspects(self, texts: pa.Array) -> pa.Array:
        _, keys, offsets = _split_lines(texts)
        match_indices = np.flatnonzero(self._holds(keys))
        return _key_lists(keys[match_indices], np.searchsorted(match_indices, offsets))

    def strip(self, texts: pa.Array) -> pa.Array:
        lines, keys, offsets = _split_lines(texts)
        drop_mask = self._holds(keys)
        drop_flags = drop_mask.tolist()
        offset_list = offsets.tolist()
        stripped = [
            b"\n".join(lines[i] for i in range(*span) if not drop_flags[i])
            for span in zip(offset_list, offset_list[1:])
        ]
        columns = (
            pa.array(stripped, pa.string()),
            np.diff(offsets),
            np.diff(arrays.counts_to_offsets(drop_mask)[offsets]),
        )
        return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])

    def _holds(self, keys: np.ndarray) -> np.ndarray:
        is_match = np.zeros(len(keys), bool)
        shards = keys[:, 0] % self.n_shards
        for shard, shard_filter in self.filters.items():
            key_indices = np.flatnonzero(shards == shard)
            is_match[key_indices] = shard_filter.contains(keys[key_indices, 1])
        is_match[is_match] = [
            tuple(key) not in self.innocent for key in keys[is_match].tolist()
        ]
        return is_match


def _net_line_counts(change_log: DataFrame) -> DataFrame:
    return (
        change_log.groupBy(_LINE_KEY)
        .agg(F.sum("change").alias("change"))
        .filter("change > 0")
    )


def _split_lines(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the flattened lines, their (high, low) hash keys, and each text's offsets into them."""
    lines_by_text = [
        text.split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    lines = [line for text_lines in lines_by_text for line in text_lines]
    keys = np.frombuffer(
        b"".join([xxhash.xxh3_128_digest(line.strip().lower()) for line in lines]),
        "<i8",
    )
    return (
        lines,
        keys.reshape(-1, 2),
        arrays.counts_to_offsets([len(text_lines) for text_lines in lines_by_text]),
    )


def _key_lists(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.to_list_array(pa.StructArray.from_arrays(keys.T, _LINE_KEY), offsets)


def _all_line_keys(texts: pa.Array) -> pa.Array:
    return _key_lists(*_split_lines(texts)[1:])


def _distinct_line_keys(texts: pa.Array) -> pa.Array:
    _, keys, offsets = _split_lines(texts)
    row_indices = arrays.group_indices(offsets)
    keys = keys[np.lexsort((*keys.T, row_indices))]
    is_blank = (keys == np.frombuffer(xxhash.xxh3_128_digest(b""), "<i8")).all(axis=1)
    distinct_indices = np.flatnonzero(
        arrays.run_starts(row_indices, *keys.T) & ~is_blank
    )
    return _key_lists(
        keys[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )


def _update_filter(
    crossings: pa.Table, stored_filters: list[bytes], fingerprint_bytes: int
) -> CuckooFilter:
    if stored_filters:
        new_crossings = crossings.filter(crossings["is_new"])
        keys = new_crossings["low"].to_numpy()
        is_insert = new_crossings["change"].to_numpy() > 0
        shard_filter = CuckooFilter(stored_filters[0], fingerprint_bytes)
        shard_filter.delete(keys[~is_insert])
        if shard_filter.insert(keys[is_insert]):
            return shard_filter
    net_counts = crossings.group_by(_LINE_KEY, use_threads=False).aggregate(
        [("change", "sum")]
    )
    return CuckooFilter.of(
        net_counts["low"].to_numpy()[net_counts["change_sum"].to_numpy() > 0],
        fingerprint_bytes,
    )


def _remove_lines(drop_indices: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        remaining_lines = transform(
            array_except(sequence(lit(0), size(lines) - 1), drop_indices),
            lambda i: lines[i],
        )
        counts = size(lines).cast("long").alias("n_lines"), size(drop_indices).cast(
            "long"
        ).alias("n_dropped")
        return struct(array_join(remaining_lines, "\n").alias("text"), *counts)

    # Wrap in a one-element array so that the text is split once rather than once per line.
    return transform(array(split(clean_text(), "\n")), rebuild_text)[0]
