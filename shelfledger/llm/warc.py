"""Read and write WARC 1.1 archives, deduplicating large payloads with revisit records.

Only headers are grouped by payload digest. The result is joined back to the payloads by page, so a payload
shared by a third of all pages does not cause partition skew.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    instr,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sha1,
    struct,
    when,
)

from shelfledger.llm.warc_files import read_records, write_records
from shelfledger.operators.skew import salted_summary_join
from shelfledger.sources.scratch import materialize_as_parquet

MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of ``pages`` (page_id, url, html) to a new folder and return the record count.

    Among pages with identical payloads of at least ``min_bytes``, the largest ``page_id`` is written as a
    response and the rest as revisits. Headers are generated for every record, dated ``captured_at`` (default:
    now). ``html`` may be a string, which is stored as UTF-8, or binary.

    Null html becomes an empty payload, and payloads are never truncated. A null ``page_id`` ranks lowest;
    rows tied for the largest are all responses. Duplicate rows are each written, with the same record id.
    A null URL becomes ``about:blank``, and line breaks in a URL are percent-encoded. Other columns are
    ignored, and empty input produces an empty folder.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A")).alias(
            "url"
        ),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha1("payload"))

    headers = materialize_as_parquet(
        captures.filter(length("payload") >= min_bytes).drop("payload")
    )
    originals = (
        headers.groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    revisits = materialize_as_parquet(
        salted_summary_join(headers, originals, ["digest"], salt_by="page_id")
        .filter(~col("page_id").eqNullSafe(col("original.page_id")))
        .select(
            col("page_id").alias("revisit_id"),
            col("digest").alias("revisit_digest"),
            "original",
        )
        .distinct()
    )
    is_revisit = col("page_id").eqNullSafe(col("revisit_id")) & (
        col("digest") == col("revisit_digest")
    )
    return write_records(
        captures.join(revisits, is_revisit, "left").select(
            _build_record(warc_date).alias("record")
        ),
        folder,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from a folder of archives.

    Columns: archive, record_id, record_type, page_id, url, refers_to_record, declared_digest (from the
    header) and payload, which is null for a revisit. ``page_id`` is null in archives from other tools.
    """
    fields, block = col("fields"), col("block")
    separator_pos = instr(decode(block, "ISO-8859-1"), _BLANK_LINE.decode())
    has_http_header = fields["content-type"].startswith("application/http") & (
        separator_pos > 0
    )
    payload = when(
        has_http_header, block.substr(separator_pos + len(_BLANK_LINE), length(block))
    ).otherwise(block)
    return (
        read_records(spark, folder)
        .filter(fields["warc-type"].isin("response", "revisit"))
        .select(
            "archive",
            fields["warc-record-id"].alias("record_id"),
            fields["warc-type"].alias("record_type"),
            fields["warc-page-id"].try_cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-refers-to"].alias("refers_to_record"),
            fields["warc-payload-digest"].alias("declared_digest"),
            when(fields["warc-type"] == "response", payload).alias("payload"),
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each record from :func:`read_archives` to the metadata of its stored payload.

    Columns: page_id, payload_bytes, payload_digest (hexadecimal SHA-1 of the stored bytes), record_type,
    refers_to (the page id of a revisit's response), url and payload_archive (the file containing the bytes).
    A revisit resolves to the response with the same digest and the largest page id. If no response matches,
    its payload columns are null.
    """
    headers = materialize_as_parquet(
        records.select(
            "page_id",
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            "record_type",
            lit(None).cast("long").alias("refers_to"),
            "url",
            col("archive").alias("payload_archive"),
            "declared_digest",
            "record_id",
        )
    )
    responses, revisits = (
        headers.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    original = struct(
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        "payload_archive",
    )
    originals = responses.groupBy("declared_digest").agg(
        F.max(original).alias("original")
    )
    resolved = salted_summary_join(
        revisits, originals, ["declared_digest"], salt_by="record_id", how="left"
    )
    resolved = resolved.select("page_id", "record_type", "url", "original.*")
    return responses.drop("declared_digest", "record_id").unionByName(resolved)


def _record_id(page_id: Column, url: Column, warc_date: str) -> Column:
    """Build a deterministic, name-based UUID, so a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws("\n", lit(warc_date), "digest", url, page_id))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record(warc_date: str) -> Column:
    original = col("original")
    is_revisit = original.isNotNull()
    http_header = concat(
        lit(_HTTP_HEADER_PREFIX), length("payload").cast("string")
    ).cast("binary")
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url"), warc_date),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(original["page_id"], original["url"], warc_date)
        ),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + len(_BLANK_LINE) + length(body),
    }
    header_lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *header_lines).cast("binary")
    blank_line = lit(_BLANK_LINE)
    return concat(warc_header, blank_line, http_header, blank_line, body, blank_line)
