"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the full output of the previous one. Every stage but the last returns only the
``documents`` columns and drops any others, regardless of name. Nulls in any column pass through, null text
is treated as empty, text is never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfledger.llm import bpe
from shelfledger.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table, read_documents
from shelfledger.llm.decontamination import drop_contaminated
from shelfledger.llm.line_dedup import dedup_lines
from shelfledger.llm.near_duplicates import drop_near_duplicates
from shelfledger.llm.quality import drop_low_quality, fit_quality
from shelfledger.llm.queries import QUALITY_FOLD, with_token_digests
from shelfledger.session import get_submit_session
from shelfledger.sources.scratch import materialize_as_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    A score of exactly 0.5 passes, so all rows are kept when there are no labels. Duplicate rows are kept or
    dropped together.
    """
    model = fit_quality(
        read_documents(spark, sf_dir), QUALITY_FOLD.training_labels(spark, sf_dir)
    )
    return drop_low_quality(docs.select(DOCUMENT_COLUMNS), model)


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``.

    Every row is kept, even if its text becomes empty. Duplicate rows count as one document.
    """
    deduplicated = dedup_lines(docs.select(DOCUMENT_COLUMNS))
    return deduplicated.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per cluster of exact and near duplicates, including duplicate rows."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage from ``sf_dir``. Duplicate rows are kept or dropped together."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and of the decoded bytes."""
    return with_token_digests(
        bpe.encode(docs, bpe.load_vocabulary(), decode_again=True)
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", strip_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn the documents of a corpus folder into training tokens."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new Parquet folder for the tokens")
    args = parser.parse_args()
    run(get_submit_session(), args.data_dir).write.parquet(args.output)
