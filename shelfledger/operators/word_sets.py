"""Exact Jaccard similarity joins between word sets, without an all-pairs comparison.

Inputs have a blocking key ``block`` (sets are only compared within a block), an ``id`` and sorted, distinct ``words``.

Product names are short and use a small vocabulary, so even their rarest word appears in a constant
fraction of the catalogue, and any join on single words is quadratic in catalogue size. Short sets are
therefore joined on whole subsets: two sets meet the threshold if and only if they share a large enough
subset, so there are no false positives. Long sets have too many subsets to enumerate; candidate pairs
involving one are generated by prefix and positional filtering (Xiao et al., 2008) and then verified.
Together the two strategies find every match.
"""

from fractions import Fraction
from math import ceil, comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    bit_count,
    bit_get,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    split,
    when,
)

from shelfledger.operators.grouping import top_n_per_group
from shelfledger.operators.skew import join_summary, salted_join, repartition_by_keys
from shelfledger.sources.scratch import materialize

MAX_SHORT_SET = 12


def similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (id, other_id, similarity) once for each pair of the distinct ``sets`` that meets the threshold."""
    shared_words = (
        _explode_words(sets).groupBy("block", "word").count().filter("count > 1")
    )
    subsets = _explode_subsets(_restrict_to_vocabulary(sets, shared_words), threshold)
    # Length filter: joining on size excludes sets that contain the subset but are too large to match.
    max_union_size = floor(
        col("shared") * threshold.denominator / threshold.numerator
    ).cast("int")
    max_other_size = max_union_size + col("shared") - col("size")
    probes = subsets.filter(max_other_size >= col("size")).withColumn(
        "other_size", explode(sequence("size", max_other_size))
    )
    short_pairs = probes.join(
        _with_other_prefix(subsets).hint("merge"), ["block", "subset", "other_size"]
    )
    pairs = short_pairs.select("id", "other_id", _similarity()).unionByName(
        _match_long_sets(sets, sets, threshold)
    )
    pair_key = [
        least("id", "other_id").alias("id"),
        greatest("id", "other_id").alias("other_id"),
    ]
    return (
        pairs.filter(col("id") != col("other_id"))
        .groupBy(*pair_key)
        .agg(F.max("similarity").alias("similarity"))
    )


def best_matches(
    sets: DataFrame, others: DataFrame, threshold: Fraction, n: int
) -> DataFrame:
    """Return the ``n`` most similar ``others`` for each set, ranked in ``position`` with ties broken by lowest id.

    Only the ``n`` lowest ids of ``others`` per size and subset are joined. This pruning is lossless:
    if the subset is a higher id's entire overlap with a set, each of the lower ids overlaps at
    least as much and so ranks ahead of it.
    """
    others = materialize(
        top_n_per_group(others, ["block", "words"], ["id"], n).drop("position")
    )
    shared_words = materialize(_explode_words(sets).intersect(_explode_words(others)))
    left_df, right_df = (
        _explode_subsets(_restrict_to_vocabulary(df, shared_words), threshold)
        for df in (sets, others)
    )
    top_candidates = top_n_per_group(right_df, ["block", "subset", "size"], ["id"], n)
    short_pairs = left_df.join(
        _with_other_prefix(top_candidates).hint("merge"), ["block", "subset"]
    )
    matches = (
        short_pairs.filter(_meets_threshold(col("shared"), _union_size(), threshold))
        .select("id", "other_id", _similarity())
        .unionByName(_match_long_sets(sets, others, threshold))
        .groupBy("id", "other_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_n_per_group(matches, ["id"], [desc("similarity"), "other_id"], n)


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _union_size() -> Column:
    return col("size") + col("other_size") - col("shared")


def _similarity() -> Column:
    return (col("shared") / _union_size()).alias("similarity")


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.drop("shared").withColumnsRenamed(
        {name: f"other_{name}" for name in ("id", "size", "words", "left")}
    )


def _explode_words(sets: DataFrame) -> DataFrame:
    return sets.select("block", explode("words").alias("word"))


def _restrict_to_vocabulary(sets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the short sets with ``words`` filtered to the vocabulary, keeping their original ``size``."""
    short_sets = sets.withColumn("size", F.size("words")).filter(
        col("size") <= MAX_SHORT_SET
    )
    words = short_sets.select("block", "id", "size", explode("words").alias("word"))
    filtered_words = repartition_by_keys(
        join_summary(words, vocabulary, ["block", "word"], "left_semi"), "id"
    )
    return filtered_words.groupBy("block", "id", "size").agg(
        sort_array(collect_list("word")).alias("words")
    )


def _explode_subsets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each set's filtered words into all subsets that meet the minimum overlap for the threshold.

    The bitmasks for n words are sorted by descending bit count, so the qualifying masks form a prefix of the list.
    """

    def count_subsets(n: int, size: int) -> int:
        return sum(comb(n, k) for k in range(ceil(size * threshold), n + 1))

    lengths = range(MAX_SHORT_SET + 1)
    masks = _array_literal(
        [sorted(range(1, 2**n), key=int.bit_count, reverse=True) for n in lengths]
    )
    counts = _array_literal(
        [[count_subsets(n, size) for size in lengths] for n in lengths]
    )
    n_words = F.size("words")
    subset_words = F.filter("words", lambda _, index: bit_get("mask", index) == 1)
    return sets.withColumn(
        "mask", explode(F.slice(masks[n_words], 1, counts[n_words][col("size")]))
    ).select(
        "block",
        "id",
        "size",
        bit_count("mask").alias("shared"),
        array_join(subset_words, " ").alias("subset"),
    )


def _array_literal(lists: list[list[int]]) -> Column:
    """Build a nested array literal from strings, since Spark would otherwise create an expression per element."""
    return array(
        *[
            split(lit(",".join(map(str, numbers or [0]))), ",").cast("array<int>")
            for numbers in lists
        ]
    )


def _match_long_sets(
    sets: DataFrame, others: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the similar pairs in which at least one set is long."""
    can_match_long_set = _meets_threshold(
        F.size("words"), lit(MAX_SHORT_SET + 1), threshold
    )
    sets = sets.filter(can_match_long_set)
    others = others.filter(can_match_long_set)
    combined = sets.withColumn("is_other", lit(False)).unionByName(
        others.withColumn("is_other", lit(True))
    )
    prefix_words = materialize(_prefix_filter_words(combined, threshold))

    # Long sets join to all others that share a prefix word; short sets join only to the long ones.
    left_df = prefix_words.filter(~col("is_other")).withColumn(
        "meets_all", col("size") > MAX_SHORT_SET
    )
    join_flags = when(col("size") > MAX_SHORT_SET, lit([True, False])).otherwise(
        lit([True])
    )
    right_df = _with_other_prefix(
        prefix_words.filter("is_other").withColumn("meets_all", explode(join_flags))
    )
    return (
        salted_join(
            right_df, left_df, ["block", "word", "meets_all"], salt_by="other_id"
        )
        .withColumn("shared", least("left", "other_left"))
        .filter(_meets_threshold(col("shared"), _union_size(), threshold))
        .select("id", "size", "other_id", "other_size")
        .distinct()
        .join(sets.select("id", "words"), "id")
        .join(_with_other_prefix(others.select("id", "words")), "other_id")
        .withColumn("shared", F.size(array_intersect("words", "other_words")))
        .filter(_meets_threshold(col("shared"), _union_size(), threshold))
        .select("id", "other_id", _similarity())
    )


def _prefix_filter_words(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: just enough of its rarest words that two similar sets must share one.

    ``left`` counts a word and the more frequent words after it, an upper bound on the overlap of a pair
    whose first shared word it is.
    """
    words = (
        sets.withColumn("size", F.size("words"))
        .withColumn("word", explode("words"))
        .drop("words")
    )
    words_with_counts = join_summary(
        words, words.groupBy("block", "word").count(), ["block", "word"]
    )
    rank = row_number().over(
        Window.partitionBy("is_other", "id").orderBy("count", "word")
    )
    ranked = words_with_counts.withColumn("left", col("size") - rank + 1)
    return ranked.filter(_meets_threshold(col("left"), col("size"), threshold)).drop(
        "count"
    )
