"""Stream WARC records to and from archive files on the executors."""

import gzip
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.sources.files import SharedPath

_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("block", pa.binary()),
    ]
)


def write_records(records: DataFrame, folder: str) -> int:
    """Write the binary ``record`` column to a new folder, one ``.warc.gz`` per partition, and return the count.

    Each record is a separate gzip member, so it can be read by offset. Each task writes a temporary file and
    renames it to a deterministic name when complete, so retries after executor loss create no duplicates.
    """
    target = SharedPath(records.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(record, 6, mtime=0)
            for batch in batches
            for record in batch[0].to_pylist()
        )
        if (first_member := next(members, None)) is None:
            return
        filesystem, path = _locate(uri)
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        count = 1
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            archive.write(first_member)
            for member in members:
                archive.write(member)
                count += 1
        filesystem.move(
            temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        )
        yield pa.record_batch({"count": [count]})

    return (
        records.select("record")
        .mapInArrow(write_partition, "count long")
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record in a folder's WARC files as ``archive``, ``fields`` (with lowercase keys) and ``block``.

    Files may be uncompressed or gzipped and of any size. A truncated or non-WARC file raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
            filesystem, path = _locate(uri)
            with io.BufferedReader(
                filesystem.open_input_stream(path), 1 << 20
            ) as archive:
                for fields, block in _parse_records(archive, uri):
                    rows.append({"archive": uri, "fields": fields, "block": block})
                    buffered_bytes += len(block) + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    schema = "archive string, fields map<string, string>, block binary"
    return files.select("_metadata.file_path").mapInArrow(read_partition, schema)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _parse_records(
    archive: BinaryIO, uri: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while version_line := archive.readline():
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"{uri} holds something other than a WARC record")
        fields, field = {}, None
        while line := archive.readline().rstrip(b"\r\n").decode("utf-8", "replace"):
            if line[0] in " \t" and field:
                fields[field] += " " + line.strip(" \t")
            else:
                field, _, value = line.partition(":")
                field = field.lower()
                fields[field] = value.strip(" \t")
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := archive.read(length)) < length:
            raise ValueError(f"{uri} ends inside a record")
        yield fields, block
