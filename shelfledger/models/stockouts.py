"""Predict which in-stock listings will go out of stock within a week.

Uses logistic regression on a listing's historical stockout rate, observation frequency, and current
or expected promotions. The model is trained on all weeks before the prediction week.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    max_by,
    median,
    when,
    zeroifnull,
)

from shelfledger.functions.dates import utc_midnight
from shelfledger.models.scored import Scored
from shelfledger.operators.closes import daily_stock
from shelfledger.schemas import LISTING_KEYS
from shelfledger.sources.scratch import materialize

# Smooth each listing's stockout rate with a prior of one stockout in this many days.
PRIOR_DAYS = 70

_FEATURES = [
    "log_stockout_rate",
    "days_seen",
    "promoted_share",
    "promoted_last_week",
    "promotion_due",
]


def predict_stockout_risk(prices: DataFrame, week_start: date) -> Scored:
    """Predict the stockout ``risk`` of each listing last seen in stock in the week before ``week_start``.

    Training uses the full earlier history. Rows from ``week_start`` onward only populate the ``ran_out`` label.
    """
    history = prices.filter(
        col("scraped_at") < utc_midnight(lit(week_start + timedelta(days=7)))
    )
    examples = materialize(
        _build_training_examples(
            _aggregate_listing_weeks(daily_stock(history), week_start)
        )
    )
    risk = _fit_risk_model(
        examples.filter((col("week") < -1) & col("ran_out").isNotNull())
    )
    predictions = examples.filter(col("week") == -1).select(
        *LISTING_KEYS, risk.alias("risk"), "ran_out"
    )
    return Scored(
        predictions,
        {"area_under_roc": _area_under_roc(predictions.dropna(subset="ran_out"))},
    )


def _aggregate_listing_weeks(stock: DataFrame, week_start: date) -> DataFrame:
    """Aggregate daily stock states by listing and week. Week 0 is the prediction week; -1 is the week before."""
    listing_window = Window.partitionBy(*LISTING_KEYS).orderBy("day")
    price = col("price").cast("double")
    median_price = median(when(col("day") < week_start, price)).over(
        Window.partitionBy(*LISTING_KEYS)
    )
    daily_features = stock.withColumns(
        {
            "days_at_risk": when(
                lag("in_stock").over(listing_window),
                datediff("day", lag("day").over(listing_window)),
            ),
            "is_promoted": (price > 0) & (price < median_price * 0.92),
        }
    )
    return daily_features.groupBy(
        *LISTING_KEYS, floor(datediff("day", lit(week_start)) / 7).alias("week")
    ).agg(
        count("*").alias("days_seen"),
        zeroifnull(F.sum("days_at_risk")).alias("days_at_risk"),
        count_if(col("days_at_risk").isNotNull() & ~col("in_stock")).alias(
            "n_stockouts"
        ),
        (count_if("is_promoted") / count("*")).alias("promoted"),
        max_by("in_stock", "day").alias("ends_in_stock"),
        bool_or(~col("in_stock")).alias("was_out"),
    )


def _build_training_examples(weekly_stats: DataFrame) -> DataFrame:
    """Build features and a next-week stockout label for each past listing week that ends in stock."""
    listing_window = Window.partitionBy(*LISTING_KEYS).orderBy("week")

    def value_at_offset(column: str, offset: int) -> Column:
        return F.max(column).over(listing_window.rangeBetween(offset, offset))

    def promotion_due_score(cycle_weeks: int) -> Column:
        return least(
            *[
                zeroifnull(value_at_offset("promoted", 1 - cycles * cycle_weeks))
                for cycles in (1, 2)
            ]
        )

    stockout_rate = (F.sum("n_stockouts").over(listing_window) + 1) / (
        F.sum("days_at_risk").over(listing_window) + PRIOR_DAYS
    )
    features = weekly_stats.withColumns(
        {
            "log_stockout_rate": log(stockout_rate),
            "promoted_share": avg("promoted").over(listing_window),
            "promoted_last_week": col("promoted"),
            "promotion_due": greatest(*map(promotion_due_score, (3, 4, 6))),
            "ran_out": value_at_offset("was_out", 1),
        }
    )
    is_example = col("ends_in_stock") & (col("week") < 0)
    return features.filter(is_example).select(
        *LISTING_KEYS, "week", *_FEATURES, "ran_out"
    )


def _count_outcomes(examples: DataFrame) -> tuple[int, int]:
    """Return the number of positive (``ran_out``) examples and the total number of examples."""
    return tuple(examples.agg(count_if("ran_out"), count("*")).first())


def _fit_risk_model(training: DataFrame) -> Column:
    n_positive, n_total = _count_outcomes(training)
    if n_positive in (0, n_total):
        return lit((n_positive + 1) / (n_total + 2))
    labelled = training.withColumn("label", col("ran_out").cast("double"))
    model = LogisticRegression(regParam=1e-3).fit(
        VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(labelled)
    )
    # Round the coefficients so that scores do not depend on floating-point summation order across tasks.
    weights = model.coefficients.toArray().round(4).tolist()
    log_odds = round(model.intercept, 4) + sum(
        col(name) * weight for name, weight in zip(_FEATURES, weights)
    )
    return 1 / (1 + exp(-log_odds))


def _area_under_roc(predictions: DataFrame) -> float | None:
    n_positive, n_total = _count_outcomes(predictions)
    if n_positive in (0, n_total):
        return None
    labelled = predictions.withColumn("label", col("ran_out").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )
