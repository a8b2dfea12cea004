"""Test skew handling when a third of all rows share a text, near-duplicate cluster, line or payload.

No single task may receive all rows for the hot key.
"""

import pytest
from pyspark.sql.functions import col, concat, format_string, lit, md5, when

from shelfledger.llm import near_duplicates, warc
from shelfledger.llm.line_dedup import LineIndex
from shelfledger.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from shelfledger.llm.secret_scan import scan_secrets
from tests.llm.rows import generate_text
from tests.task_log import SKEW_TEST_CONF, measure_max_shuffle_read

N_HOT = 2000


@pytest.fixture
def largest_task(spark, configure, tmp_path):
    configure(SKEW_TEST_CONF)
    return lambda job: measure_max_shuffle_read(spark, tmp_path, job)


def create_skewed_corpus(spark, hot_text):
    """Create synthetic documents where a third contain ``hot_text`` and the rest contain one unique word each."""
    text = when(col("id") % 3 == 0, hot_text).otherwise(format_string("word%d", "id"))
    return spark.range(0, 3 * N_HOT, numPartitions=4).select(
        col("id").alias("doc_id"), text.alias("text")
    )


@pytest.mark.parametrize("ending", ["", " end%d"], ids=["exact", "near"])
def test_duplicate_clustering_avoids_skew(spark, largest_task, monkeypatch, ending):
    """Use one LSH band so each document shuffles one row, making a task that reads a whole bucket detectable."""
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", N_HOT // 8)
    docs_df = create_skewed_corpus(
        spark, format_string(generate_text(1, 200) + ending, "id")
    )
    assert (
        largest_task(
            lambda: cluster_near_duplicates(docs_df, SimilarityConfig(bands=1))
        )
        < 0.75 * N_HOT
    )


def test_line_dedup_avoids_skew_when_filters_are_too_large_to_broadcast(
    spark, largest_task
):
    docs_df = create_skewed_corpus(spark, lit("Subscribe now"))
    assert (
        largest_task(
            lambda: LineIndex.empty(spark)
            .insert(docs_df)
            .strip(docs_df, max_broadcast_bytes=0)
        )
        < 0.75 * N_HOT
    )


def test_warc_round_trip_avoids_skew_on_duplicate_payloads(
    spark, largest_task, tmp_path
):
    pages_df = create_skewed_corpus(spark, lit("x" * 1000)).selectExpr(
        "doc_id AS page_id", "string(doc_id) AS url", "text AS html"
    )

    def round_trip():
        warc.write_archives(pages_df, archive_dir := str(tmp_path / "archives"))
        return warc.resolve_revisits(warc.read_archives(spark, archive_dir))

    assert largest_task(round_trip) < 0.75 * N_HOT


def test_secret_scan_avoids_skew_on_common_credential_format(spark, largest_task):
    # The credentials are synthetic: they are hashes of row numbers.
    docs_df = create_skewed_corpus(
        spark, concat(lit("token = "), md5(col("id").cast("string")))
    )
    assert largest_task(lambda: scan_secrets(docs_df)) < 0.75 * N_HOT
