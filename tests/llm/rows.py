"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = "ba ker lo min ta ru ven do sha pel ni gor".split()
# Names of the intermediate columns that the operators use internally.
INTERNAL_COLUMN_NAMES = "label score node class buckets fingerprint lines words leaks spans matches ids first known".split()


def generate_text(seed, n_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def table(spark, schema, rows):
    """Create a DataFrame from tuples using the given Arrow fields."""
    schema = pa.schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def create_documents_df(spark, texts):
    """Create a documents DataFrame from texts (assigned ids from 0) or (doc_id, text) pairs."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return table(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows)


def create_labels_df(spark, pairs):
    return table(spark, {"doc_id": pa.int64(), "label": pa.int32()}, pairs)


def with_clashing_columns(df, names=INTERNAL_COLUMN_NAMES):
    return df.withColumns({name: lit("extra") for name in names})


def create_edge_case_documents_df(spark, text):
    """Create documents with edge-case ids and texts.

    Documents 1 to 3 have no words. Document 4 is very long and ends with ``text``.
    Both rows with id 5 and the row with a null id contain exactly ``text``.
    """
    rows = [
        (1, None),
        (2, ""),
        (3, " \n.\n"),
        (4, f"{generate_text(0, 200_000)}\n{text}"),
        (5, text),
        (5, text),
        (None, text),
    ]
    return with_clashing_columns(create_documents_df(spark, rows))


def collect_by_doc_id(df, column):
    """Collect a column's values ordered by ``doc_id``, with null ids last."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[1].to_pylist()
