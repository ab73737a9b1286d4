"""Regression model that estimates revenue, which is missing for many movies."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.model import FACT
from reelhouse.operators.regression import fit_least_squares
from reelhouse.sources.warehouse import open_warehouse
from reelhouse.storage import output_folder, replace_table

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def split_name(is_labelled: Column) -> Column:
    """Assign a deterministic split by movie id: ``train``, ``test`` (one in five), or ``unknown`` if unlabelled."""
    is_held_out = F.col("movie_id") % HOLDOUT_MODULUS == 0
    return (
        F.when(is_labelled & is_held_out, "test")
        .when(is_labelled, "train")
        .otherwise("unknown")
    )


def revenue_estimate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict log revenue from log budget, votes and popularity, for every movie that has all three.

    The test set RMSE is logged and written to ``<output>/revenue_error``.
    """
    fact_df = open_warehouse(spark, folder).table(FACT)
    movies_df = fact_df.filter(
        "budget > 0 AND vote_count >= 0 AND popularity >= 0"
    ).withColumns(
        {"split_name": split_name(F.col("revenue") > 0), "log_revenue": F.ln("revenue")}
    )
    predictors = [F.ln("budget"), F.log1p("vote_count"), F.log1p("popularity")]
    prediction = fit_least_squares(
        movies_df.filter("split_name = 'train'"), predictors, F.col("log_revenue")
    )
    predictions_df = movies_df.select(
        "movie_id",
        "split_name",
        "log_revenue",
        prediction.alias("predicted_log_revenue"),
    )

    metrics_df = predictions_df.filter("split_name = 'test'").selectExpr(
        "count(*) AS test_movies",
        "sqrt(avg(pow(predicted_log_revenue - log_revenue, 2))) AS rmse",
    )
    log.info(
        "Revenue estimate: %s",
        replace_table(
            metrics_df, output_folder(spark, output), "revenue_error"
        ).first(),
    )
    return predictions_df
