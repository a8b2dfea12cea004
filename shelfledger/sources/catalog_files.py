"""Convert between a directory of catalog CSV files and a DataFrame of their contents.

Tasks open the files directly, so the directory must be on a file system that PyArrow can access, such as HDFS,
S3 or a shared mount.
"""

import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string
from pyspark.sql.pandas.types import to_arrow_schema

from shelfledger.models.shipping import register_pickle_by_value
from shelfledger.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, schema
from shelfledger.sources.csv_ranges import get_end_quote_states, read_range
from shelfledger.sources.files import SharedPath
from shelfledger.sources.scratch import materialize

register_pickle_by_value(__name__)

RANGE_BYTES = 4 * 1024 * 1024

_FILE = {"file_id": BIGINT, "file_name": STRING, "received_at": TIMESTAMP}
_RANGES = schema(**_FILE, start=BIGINT, end=BIGINT, is_quoted=BOOLEAN)
_CONTENTS = schema(**_FILE, content=STRING)


def read_catalog_folder(
    spark: SparkSession,
    input_dir: str,
    manifest: DataFrame | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read a directory's CSV files, of any name or size, as rows of (file_id, file_name, received_at, content).

    Each file produces one row per ``range_bytes``, and at least one. Each ``content`` is the file's header followed
    by that range's records, so a large file is split across tasks and never fully loaded into memory.

    ``manifest`` maps each file name to its id and arrival time. Without it, ids are assigned in file
    name order and the modification time is used as ``received_at``.
    """
    uri = _arrow_uri(SharedPath(spark, input_dir))
    ranges = _list_ranges(uri, range_bytes)
    _resolve_quote_states(spark, uri, ranges)
    arrow_schema = to_arrow_schema(_CONTENTS)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_chars = [], 0
        for split, file in _open_range_files(uri, batches):
            rows.append(
                split
                | {
                    "content": read_range(
                        file, split["start"], split["end"], split["is_quoted"]
                    )
                }
            )
            buffered_chars += len(rows[-1]["content"])
            if buffered_chars >= range_bytes:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = _create_ranges_df(spark, ranges).mapInArrow(read_ranges, _CONTENTS)
    if manifest is not None:
        files = manifest.join(files.select("file_name", "content"), "file_name")
    return files.select(_CONTENTS.names)


def unpack_catalog_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write each row's content to a new directory as ``<file_id>.csv`` and return the file manifest.

    Tasks write the files directly, because Spark's writers can neither set a file's name nor preserve
    its last line exactly. Task retries are idempotent: they write the same bytes under the same names.
    """
    target = SharedPath(files.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(f"{target} already exists")
    target.make_folder()
    uri = _arrow_uri(target)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{path}/{name}")
            yield batch.drop_columns("content")

    file_name = format_string("%d.csv", "file_id").alias("file_name")
    output_files = files.select("file_id", file_name, "received_at", "content")
    return materialize(
        output_files.mapInArrow(write_files, output_files.drop("content").schema)
    )


def _arrow_uri(path: SharedPath) -> str:
    return path.uri().replace("s3a://", "s3://", 1)


def _list_ranges(uri: str, range_bytes: int) -> list[dict]:
    """List CSV byte ranges using PyArrow, since Spark skips empty files and names starting with ``_`` or ``.``."""
    file_system, path = FileSystem.from_uri(uri)
    entries = file_system.get_file_info(FileSelector(path))
    files = [
        entry for entry in entries if entry.is_file and entry.extension.lower() == "csv"
    ]
    return [
        dict(
            zip(
                _RANGES.names,
                (
                    file_id,
                    file.base_name,
                    file.mtime,
                    start,
                    start + range_bytes,
                    False,
                ),
            )
        )
        for file_id, file in enumerate(
            sorted(files, key=lambda file: file.base_name), 1
        )
        for start in range(0, max(file.size, 1), range_bytes)
    ]


def _resolve_quote_states(spark: SparkSession, uri: str, ranges: list[dict]) -> None:
    """Mark ranges that start inside a quoted field, collecting two flags from each range but a file's last."""
    adjacent_pairs = [
        (split, next_split)
        for split, next_split in zip(ranges, ranges[1:])
        if next_split["start"]
    ]
    if not adjacent_pairs:
        return

    def scan_quote_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split, file in _open_range_files(uri, batches):
            states = get_end_quote_states(file, split["start"], split["end"])
            yield pa.record_batch(
                {
                    "file_id": [split["file_id"]],
                    "start": [split["start"]],
                    "states": [states],
                }
            )

    ranges_df = _create_ranges_df(spark, [split for split, _ in adjacent_pairs])
    states_df = ranges_df.mapInArrow(
        scan_quote_states, "file_id long, start long, states array<boolean>"
    )
    states = {
        (file_id, start): end_states
        for file_id, start, end_states in states_df.collect()
    }
    for split, next_split in adjacent_pairs:
        next_split["is_quoted"] = states[split["file_id"], split["start"]][
            split["is_quoted"]
        ]


def _create_ranges_df(spark: SparkSession, ranges: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(ranges, to_arrow_schema(_RANGES)), _RANGES
    )


def _open_range_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, BinaryIO]]:
    file_system, path = FileSystem.from_uri(uri)
    for batch in batches:
        for split in batch.to_pylist():
            with io.BufferedReader(
                file_system.open_input_file(f"{path}/{split['file_name']}"), 1 << 18
            ) as file:
                yield split, file
