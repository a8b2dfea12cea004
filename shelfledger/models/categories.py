"""Naive Bayes classifier that predicts a product's category from the words in its name and brand.

The model is a table of counts per word and category. It grows with the vocabulary, so it is joined and
never collected to the driver. Subtracting a labelled product's own contribution from those counts gives
an exact leave-one-out prediction without retraining.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    log1p,
    struct,
)

from shelfledger.functions.text import words
from shelfledger.models.scored import Scored
from shelfledger.operators.skew import repartition_by_keys
from shelfledger.settings import DEFAULTS, Defaults
from shelfledger.sources.scratch import materialize, materialize_as_parquet

# Pseudocount added to each word, distributed across categories in proportion to their size.
SMOOTHING = 10.0


def classify_products(products: DataFrame, defaults: Defaults = DEFAULTS) -> Scored:
    """Return a ``predicted`` category for every product, training on those with a non-blank, non-default category."""
    tokenized = materialize(
        products.select(
            "product_id",
            "category",
            (~col("category").isin("", defaults.category)).alias("is_labelled"),
            words(concat_ws(" ", "brand", "product")).alias("words"),
        )
    )
    predicted_labels = _predict_labels(tokenized)
    predictions = materialize(
        tokenized.drop("words").join(predicted_labels, "product_id", "left")
    )

    is_correct = col("predicted").eqNullSafe(col("category"))
    per_category = predictions.filter("is_labelled").groupBy("category")
    metrics = per_category.agg(
        count("*").alias("n"), count_if(is_correct).alias("n_right")
    ).agg(
        (F.sum("n_right") / F.sum("n")).alias("held_out_accuracy"),
        (F.max("n") / F.sum("n")).alias("commonest_category_share"),
    )
    return Scored(predictions, metrics.first().asDict())


def _predict_labels(tokenized: DataFrame) -> DataFrame:
    labelled = tokenized.filter("is_labelled").withColumnRenamed("category", "label")
    label_counts = materialize(
        labelled.groupBy("label").agg(count("*").alias("n_in_label"))
    )
    model = (
        labelled.select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .agg(count("*").alias("n_with_word"))
        .join(label_counts, "label")
    )
    # A category that shares no word with a product can only be predicted if it has the largest prior. An empty
    # sentinel word makes the top two candidates for every product: two, since leave-one-out may shrink the first.
    top_labels = label_counts.orderBy(desc("n_in_label"), "label").limit(2)
    model = materialize_as_parquet(
        model.unionByName(
            top_labels.withColumns({"word": lit(""), "n_with_word": lit(0)})
        )
    )

    def leave_one_out(count_col: str) -> Column:
        return greatest(
            col(count_col) - (col("label") == col("category")).cast("int"), lit(0)
        )

    n_training_rows = label_counts.agg(F.sum("n_in_label")).scalar() - col(
        "is_labelled"
    ).cast("int")
    log_likelihood = log1p(leave_one_out("n_with_word") / (SMOOTHING * col("prior")))
    # Round so that floating-point summation order cannot break ties between categories.
    score = F.round(log("prior") + F.sum(log_likelihood), 9)
    return (
        repartition_by_keys(tokenized, "product_id")
        .withColumn("word", explode(array_append("words", "")))
        .join(model, "word")
        .filter(leave_one_out("n_in_label") > 0)
        .withColumn("prior", leave_one_out("n_in_label") / n_training_rows)
        .groupBy("product_id", "label", "prior")
        .agg(score.alias("score"))
        .groupBy("product_id")
        .agg(F.min(struct(-col("score"), "label"))["label"].alias("predicted"))
    )
