"""Named queries over a corpus directory. Each applies one operator to a full table and summarises its output."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from shelfledger.llm import bpe, neighbors, quality, secret_scan, toxicity, warc
from shelfledger.llm.corpus import read_corpus_table, read_documents
from shelfledger.llm.decontamination import find_leaks
from shelfledger.llm.license_templates import BASE_PHRASES
from shelfledger.llm.licenses import scan_licenses
from shelfledger.llm.line_dedup import dedup_lines
from shelfledger.llm.near_duplicates import cluster_near_duplicates
from shelfledger.sources.scratch import new_scratch_path

QUERY_ID_STEP = 50
N_NEIGHBORS = 5


class HoldoutFold(NamedTuple):
    """Holdout split for ``label``: documents where the CRC-32 of the id string modulo ``modulus`` is ``remainder``."""

    label: str
    modulus: int
    remainder: int

    def held_out(self) -> Column:
        """Return whether a row is in the holdout set. False for null ids, which have no label."""
        return (crc32(col("doc_id").cast("string")) % self.modulus).eqNullSafe(
            self.remainder
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_corpus_table(spark, data_dir, "labels")
        return labels.filter(~self.held_out()).select(
            "doc_id", col(self.label).alias("label")
        )

    def predictions(self, scores: DataFrame) -> DataFrame:
        predicted = (col("score") >= 0.5).cast("int")
        return scores.select(
            "doc_id",
            self.held_out().alias("held_out"),
            "score",
            predicted.alias("predicted"),
        )


TOXICITY_FOLD = HoldoutFold("toxic", 5, 0)
QUALITY_FOLD = HoldoutFold("quality", 3, 1)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items and spans."""
    doc_leaks = find_leaks(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    leaks = col("leaks")
    return doc_leaks.select(
        "doc_id",
        (size(leaks) > 0).alias("contaminated"),
        _array_size(array_distinct(leaks["item_id"])).alias("n_items"),
        _format_spans(leaks, "item_id", "start", "end").alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, and the positions of the three base phrases."""
    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span["template"] < len(BASE_PHRASES))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(base_spans).alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        array_join(array_sort(array_distinct(base_spans["label"])), ",").alias(
            "base_labels"
        ),
        array_join(array_sort(array_distinct(spans["label"])), ",").alias("labels"),
        coalesce(array_max(spans["coverage"]), lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read back and return each page's record."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).drop(
        "url", "payload_archive"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, detected by fixed rules or by formats learned from the corpus."""
    secrets = col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda secret: secret["kind"].isin(*kinds))

    rule_kinds = [rule.kind for rule in secret_scan.RULES]
    return secret_scan.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in rule_kinds),
        sha2(
            _format_spans(filter_by_kind(*rule_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(secrets, "kind", "start", "end").alias("spans"),
        _array_size(filter_by_kind(secret_scan.LEARNED_KIND)).alias("n_format"),
    )


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return neighbors.search(neighbors.build_index(embeddings), queries, N_NEIGHBORS)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded bytes."""
    encoded = bpe.encode(
        read_documents(spark, data_dir), bpe.load_vocabulary(), decode_again=True
    )
    return with_token_digests(encoded).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, TOXICITY_FOLD.training_labels(spark, data_dir))
    return TOXICITY_FOLD.predictions(toxicity.score_toxicity(docs, model))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return line counts and a digest of each remaining text."""
    deduplicated = dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its smallest document id."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    model = quality.fit_quality(docs, QUALITY_FOLD.training_labels(spark, data_dir))
    return QUALITY_FOLD.predictions(quality.score_quality(docs, model))


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add token counts and SHA-256 digests to encoded documents, and drop the decoded bytes."""
    return encoded.select(
        "doc_id",
        _array_size(col("ids")).alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _array_size(values: Column) -> Column:
    return size(values).cast("long")


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with colons between each span's fields."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
