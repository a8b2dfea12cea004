"""Detect license text in documents using k-gram matching and diagonal voting.

Every word k-gram of every document is hashed and joined to the template k-grams. A match at word i of
the document and word j of a template votes for the diagonal i - j. A verbatim copy falls on one diagonal, while
insertions and deletions shift later matches to a neighbouring one. Only the votes are shuffled.
"""

import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    lag,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfledger.llm.corpus import select_id_and_text
from shelfledger.llm.license_templates import TEMPLATES, Template
from shelfledger.operators.skew import MAX_BROADCAST_BYTES

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DOCUMENT_COLUMNS = ["doc_id", "text_key", "n_words"]
_TEMPLATE_COLUMNS = [
    "template",
    "label",
    "length",
    "gram_size",
    "min_coverage",
    "slack",
]
_MAX_SLACK = 8


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, k: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched license ``spans`` for each row of ``docs``.

    A span has ``first_word`` and ``end_word`` (zero-based, end exclusive), ``template`` (an index into
    ``templates``), ``label`` and ``coverage``, the fraction of template words matched. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A template of fewer than k words
    is matched as a single n-gram. Every occurrence of a phrase produces a span, including overlapping ones.

    Null and empty texts have no words and no spans, and long texts are never truncated. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
    """
    template_grams, gram_sizes = _template_grams(docs.sparkSession, templates, k)
    matches = _document_grams(docs, gram_sizes).join(template_grams, "gram", "left")

    # Each document also emits a sentinel row with no template, so it appears in the output even if nothing matches.
    is_sentinel = col("gram").isNull()
    verified_offset = when(col("seen") == col("wording"), col("offset"))
    votes = (
        matches.filter(is_sentinel | col("template").isNotNull())
        .groupBy(
            *_DOCUMENT_COLUMNS,
            *_TEMPLATE_COLUMNS,
            (col("word") - col("offset")).alias("diagonal"),
        )
        .agg(
            collect_set(verified_offset).alias("offsets"),
            count_if(is_sentinel).alias("copies"),
        )
    )
    doc_spans = (
        _merge_diagonals(votes)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            array_sort(collect_list(_verified_span())).alias("spans"),
            F.sum("copies").alias("copies"),
        )
    )
    return doc_spans.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "doc_id", "n_words", "spans"
    )


def _template_grams(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> tuple[DataFrame, list[int]]:
    """Return all template k-grams with their offsets, and the distinct gram sizes."""
    rows = []
    for template_id, (label, text, min_coverage) in enumerate(templates):
        words = re.findall(WORD_PATTERN, text.translate(_LOWER_CASE))
        if not words:
            raise ValueError(f"the template for {label!r} has no words")
        gram_size, slack = min(k, len(words)), (
            0 if min_coverage >= 1 else min(_MAX_SLACK, len(words) // 4)
        )
        metadata = dict(
            zip(
                _TEMPLATE_COLUMNS,
                (template_id, label, len(words), gram_size, float(min_coverage), slack),
            )
        )
        rows += [
            metadata | {"offset": i, "words": words[i : i + gram_size]}
            for i in range(len(words) - gram_size + 1)
        ]
    if not rows:
        raise ValueError("there are no templates")
    table = pa.Table.from_pylist(rows)
    gram_sizes = sorted({row["gram_size"] for row in rows})
    words = _gram_words(lit(0), gram_sizes)
    grams = spark.createDataFrame(table).select(
        *_TEMPLATE_COLUMNS,
        "offset",
        xxhash64("gram_size", *words).alias("gram"),
        struct(*words).alias("wording"),
    )
    return (
        broadcast(grams) if table.nbytes <= MAX_BROADCAST_BYTES else grams
    ), gram_sizes


def _gram_words(start: Column, gram_sizes: list[int]) -> list[Column]:
    return [
        when(col("gram_size") > i, get("words", start + i)).alias(f"w{i}")
        for i in range(max(gram_sizes))
    ]


def _document_grams(docs: DataFrame, gram_sizes: list[int]) -> DataFrame:
    """Return one row per start position and gram size, plus a sentinel row with a null gram per document."""
    lower_case = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = select_id_and_text(docs).select(
        "doc_id",
        xxhash64("text").alias("text_key"),
        regexp_extract_all(lower_case, lit(WORD_PATTERN), 0).alias("words"),
    )
    with_sizes = tokenized.select(
        "*",
        size("words").cast("long").alias("n_words"),
        explode(lit([0, *gram_sizes])).alias("gram_size"),
    )
    last_start = when(col("gram_size") > 0, size("words") - col("gram_size")).otherwise(
        0
    )
    starts = with_sizes.filter(last_start >= 0).withColumn(
        "word", explode(sequence(lit(0), last_start))
    )
    words = _gram_words(col("word"), gram_sizes)
    gram_hash = when(
        col("gram_size") > 0, xxhash64(col("gram_size").cast("long"), *words)
    )
    return starts.select(
        *_DOCUMENT_COLUMNS,
        "word",
        gram_hash.alias("gram"),
        struct(*words).alias("seen"),
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge a template's diagonals that are at most ``slack`` apart, and sort their matches by document position."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("template", "diagonal")
    exceeds_slack = col("diagonal") - lag("diagonal").over(window) > col("slack")
    matches = transform(
        "offsets",
        lambda i: struct((col("diagonal") + i).alias("word"), i.alias("offset")),
    )
    return (
        votes.withColumn("is_apart", exceeds_slack)
        .withColumn("bundle", count_if("is_apart").over(window))
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "bundle")
        .agg(
            array_sort(flatten(collect_list(matches))).alias("hits"),
            F.sum("copies").alias("copies"),
        )
    )


def _verified_span() -> Column:
    """Chain matches that advance in both document and template into a span, or null if below ``min_coverage``."""
    gram_size = col("gram_size")
    zero = lit(0).cast("long")

    def build_state(word: Column, offset: Column, covered: Column) -> Column:
        return struct(
            word.alias("word"), offset.alias("offset"), covered.alias("covered")
        )

    def merge_match(acc: Column, match: Column) -> Column:
        gain = least(
            gram_size,
            match["word"] + gram_size - acc["word"],
            match["offset"] + gram_size - acc["offset"],
        )
        next_state = build_state(
            match["word"] + gram_size,
            match["offset"] + gram_size,
            acc["covered"] + gain,
        )
        return when(gain > 0, next_state).otherwise(acc)

    def finalize_span(acc: Column) -> Column:
        coverage = acc["covered"] / col("length")
        bounds = get("hits", 0)["word"].alias("first_word"), acc["word"].alias(
            "end_word"
        )
        span = struct(*bounds, "template", "label", coverage.alias("coverage"))
        return when(coverage >= col("min_coverage"), span)

    return aggregate("hits", build_state(zero, zero, zero), merge_match, finalize_span)
