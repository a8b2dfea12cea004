"""Corpus table readers and Spark utilities shared by the operators."""

import math
import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from shelfledger.llm.arrays import CHUNK_BYTES, text_slices
from shelfledger.operators.skew import MAX_BROADCAST_BYTES
from shelfledger.sources.scratch import materialize_as_parquet
from shelfledger.sources.tables import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are too few input files to use all cores.

    Also caps Arrow batches at 8 MB unless the session already sets a limit, as each task holds several copies of one.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, 8 << 20)
    docs_df = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        docs_df.rdd.getNumPartitions() <= parallelism
        and len(docs_df.inputFiles()) < parallelism
    ):
        return docs_df.repartition(parallelism)
    return docs_df


def clean_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the Unicode replacement character."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid name collisions with intermediate columns."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), clean_text().alias("text")
    )


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and text hash. Duplicate rows match even if their id is null."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(clean_text()).alias("text_hash")
    )


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per text with an Arrow UDF, passing ``func`` about ``chunk_bytes`` of whole texts per call."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_slices(texts, chunk_bytes)]
        )

    # Mark the UDF nondeterministic so Spark evaluates it once instead of inlining it into every filter and projection.
    return arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        clean_text(text_col)
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object along with its class definition, which need not be installed on executors."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def broadcast_if_small(materialized_df: DataFrame, row_bytes: int = 96) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits the broadcast limit at ``row_bytes`` per row."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() * row_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def is_sample_candidate(hash_col: Column, sample_size: int, row_count: int) -> Column:
    """Return whether a 64-bit hash could be among the ``sample_size`` lowest of ``row_count`` hashes.

    Slightly more than ``sample_size`` hashes pass. The probability that too few pass is under one in a trillion.
    """
    return (hash_col / 2.0**64 + 0.5) * row_count <= sample_size + 10 * math.sqrt(
        sample_size
    ) + 50


def hash_sample(df: DataFrame, hash_col: Column, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``hash_col``, a 64-bit hash of a unique key.

    Rows are prefiltered because a plain top-k would send ``sample_size`` rows from every partition to one task.
    """
    return (
        df.filter(is_sample_candidate(hash_col, sample_size, df.count()))
        .orderBy(hash_col)
        .limit(sample_size)
    )


def labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Return distinct ``text`` and ``label`` pairs for up to ``max_examples`` labelled ids, sampled by id hash.

    ``labels_df`` has ``doc_id`` and ``label`` columns. Null ids, labels other than 0 and 1, and ids with
    conflicting labels are excluded. If an id has several texts, the one that sorts first is used.
    """
    typed_labels_df = labels_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("label").cast("int").alias("label"),
    )
    consistent_labels_df = (
        typed_labels_df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    sampled_labels_df = hash_sample(
        consistent_labels_df.select("doc_id", "label"), xxhash64("doc_id"), max_examples
    )
    if max_examples * 32 <= MAX_BROADCAST_BYTES:
        sampled_labels_df = broadcast(sampled_labels_df)
    examples_df = (
        select_id_and_text(docs_df)
        .join(sampled_labels_df, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    return materialize_as_parquet(examples_df.select("text", "label").distinct())
