"""Weekly category price index that stays comparable as listings are added and removed.

Each log price is modelled as a series fixed effect plus a week fixed effect. Demeaning each series removes
the series effects and leaves one normal equation per week. Spark aggregates those equations over all
series, so each category only requires solving a weeks-by-weeks linear system in a task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    log,
    size,
    sort_array,
)

from shelfledger.models.shipping import register_pickle_by_value
from shelfledger.schemas import SERIES_KEYS

register_pickle_by_value(__name__)

_INDEX_SCHEMA = (
    "category string, currency string, week date, n_series bigint, price_index double"
)


def fixed_effects_price_index(
    products: DataFrame, weekly_closes: DataFrame
) -> DataFrame:
    """Estimate a least-squares price index per category and week from weekly closes (first week = 100).

    The index is null for weeks that are not connected to the first through overlapping series.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    log_price = log(col("price").cast("double"))
    # Most series are observed in the same weeks, so pre-aggregating by set of weeks leaves few rows to explode.
    week_set_totals = (
        weekly_closes.join(products.select("product_id", "category"), "product_id")
        .withColumn("weeks", sort_array(collect_list("week").over(series_window)))
        .withColumn("deviation", log_price - avg(log_price).over(series_window))
        .groupBy("category", "currency", "week", "weeks")
        .agg(count("*").alias("n_series"), F.sum("deviation").alias("deviation"))
    )
    equations = (
        week_set_totals.withColumn("other_week", explode("weeks"))
        .groupBy("category", "currency", "week", "other_week")
        .agg(
            F.sum("n_series").alias("n_series"),
            F.sum("deviation").alias("deviation"),
            F.sum(col("n_series") / size("weeks")).alias("overlap"),
        )
    )
    return equations.groupBy("category", "currency").applyInPandas(
        _solve_price_index, _INDEX_SCHEMA
    )


def _solve_price_index(equations: pd.DataFrame) -> pd.DataFrame:
    weeks = equations[equations["week"] == equations["other_week"]].sort_values("week")
    overlap = (
        equations.pivot(index="week", columns="other_week", values="overlap")
        .fillna(0)
        .to_numpy()
    )

    is_connected = np.arange(len(weeks)) == 0
    for _ in range(len(weeks)):
        is_connected = overlap[is_connected].any(axis=0)
    free_idx = np.flatnonzero(is_connected)[1:]

    normal_matrix = np.diag(weeks["n_series"].to_numpy()) - overlap
    effects = np.where(is_connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        normal_matrix[np.ix_(free_idx, free_idx)],
        weeks["deviation"].to_numpy()[free_idx],
    )
    return weeks[["category", "currency", "week", "n_series"]].assign(
        price_index=100 * np.exp(effects)
    )
