"""Validate the named corpus queries on sample tables against SQL, brute-force results and held-out labels."""

import hashlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col, count_distinct, when

from shelfledger.llm import bpe, queries, queries_sql
from shelfledger.llm.corpus import read_corpus_table
from shelfledger.sources.tables import table_path
from tests.builders import values
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def larger_dir(sample_dir):
    """Return the path to a dataset with enough queries and held-out labels to measure recall reliably."""
    return str(Path(sample_dir).with_name("sf0.1"))


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{table_path(data_dir, table_name)}'"
            )
        return pa.table(connection.sql(sql))


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.license_labels, queries_sql.BASE_LICENSE_PHRASES_SQL),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL),
        (queries.secret_spans, queries_sql.SECRET_RULE_COUNTS_SQL),
        (queries.repeated_lines, queries_sql.REPEATED_LINES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql(spark, sample_dir, query, sql):
    expected = run_sql(sql, sample_dir)
    assert_same_rows(query(spark, sample_dir).select(expected.column_names), expected)


def test_benchmark_leaks_flags_exactly_the_verbatim_matches(spark, sample_dir):
    sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    contaminated_df = queries.benchmark_leaks(spark, sample_dir).filter("contaminated")
    assert_same_rows(contaminated_df.select("doc_id"), run_sql(sql, sample_dir))


def test_nearest_neighbors_recall(spark, larger_dir):
    sql = """
        SELECT q.vec_id AS query_id, e.vec_id FROM embeddings q JOIN embeddings e ON q.vec_id != e.vec_id
        WHERE q.vec_id % 50 = 0
        QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY q.embedding <=> e.embedding, e.vec_id) <= 5
    """
    exact_pairs = set(zip(*run_sql(sql, larger_dir).to_pydict().values()))
    actual_pairs = values(
        queries.nearest_neighbors(spark, larger_dir), "query_id", "vec_id"
    )
    assert len(actual_pairs) == len(exact_pairs) and len(
        exact_pairs.intersection(actual_pairs)
    ) >= 0.9 * len(exact_pairs)


def test_token_digests_match_tiktoken(spark, sample_dir):
    ranks, pattern = bpe.load_vocabulary()
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in values(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        token_ids = reference_tokenizer.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert values(queries.token_digests(spark, sample_dir)) == expected


def test_identical_texts_share_a_duplicate_cluster(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    clusters_df = queries.near_duplicates(spark, sample_dir).join(docs_df, "doc_id")
    clusters_per_text = values(
        clusters_df.groupBy("text").agg(count_distinct("class_id").alias("n")), "n"
    )
    assert set(clusters_per_text) == {1} and 0.9 * len(
        clusters_per_text
    ) < clusters_df.filter("doc_id = class_id").count() < len(clusters_per_text)


@pytest.mark.parametrize(
    "query, fold",
    [
        (queries.toxicity_scores, queries.TOXICITY_FOLD),
        (queries.quality_scores, queries.QUALITY_FOLD),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, larger_dir, tmp_path, query, fold
):
    labels_df = read_corpus_table(spark, larger_dir, "labels")
    scored_df = query(spark, larger_dir)
    y_true, y_pred = np.array(
        values(
            scored_df.filter("held_out").join(labels_df, "doc_id"),
            fold.label,
            "predicted",
        )
    ).T
    assert min(np.mean(y_pred[y_true == label] == label) for label in (0, 1)) >= 0.9

    flipped_label = when(fold.held_out(), 1 - col(fold.label)).otherwise(
        col(fold.label)
    )
    labels_df.withColumn(fold.label, flipped_label).write.parquet(
        table_path(tmp_path, "labels")
    )
    (tmp_path / "documents.parquet").symlink_to(table_path(larger_dir, "documents"))
    assert_same_rows(query(spark, str(tmp_path)), scored_df)
