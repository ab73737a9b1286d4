"""Anomaly detection for movies whose values are individually valid but inconsistent with each other."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import join_with_commas
from reelhouse.operators.profiling import QUARTILES, unpivot_columns
from reelhouse.operators.ranking import exact_quantiles
from reelhouse.operators.regression import fit_least_squares
from reelhouse.parallel import run_concurrently
from reelhouse.sources.lake import open_silver
from reelhouse.sources.silver import get_latest_per_movie
from reelhouse.storage import checkpoint

# Scores are robust z-scores. About 1 in 16,000 valid movies exceeds this threshold on any given relation.
ANOMALY_THRESHOLD = 4.0

# Log-transformed measures. Unknown and invalid values become null, as validation handles them.
_LOG_MEASURES = {
    "revenue": "ln(revenue)",
    "budget": "ln(budget)",
    "votes": "IF(vote_count >= 0, log1p(vote_count), NULL)",
    "popularity": "IF(popularity >= 0, log1p(popularity), NULL)",
}

# Each relation regresses its first measure on the others. Amounts in the wrong currency are consistent with
# each other, so they can only be detected against the audience measures (votes and popularity).
RELATIONS = {
    "revenue_vs_budget": ("revenue", "budget"),
    "revenue_vs_audience": ("revenue", "votes", "popularity"),
    "budget_vs_audience": ("budget", "votes", "popularity"),
    "popularity_vs_votes": ("popularity", "votes"),
}

# Rules that flag impossible values or combinations. Each violation scores exactly ANOMALY_THRESHOLD.
CONTRADICTIONS = {
    "rating_without_votes": "vote_average > 0 AND vote_count = 0",
    "revenue_while_unreleased": "revenue > 0 AND status IN ('Rumored', 'Planned', 'In Production', 'Post Production')",
    "runtime_over_a_day": "runtime > 1440",
}

_IQR_PER_STDDEV = 1.349


def implausible_movie_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest anomaly score for each movie's latest silver row, and the checks it fails.

    Each relation is scored by its regression residual, standardised with the median and interquartile range of
    all movies' residuals, which are robust to outliers. The output includes ``score``, its ``main_reason``,
    a ``suspect`` flag, and all ``reasons`` that score at least ``ANOMALY_THRESHOLD``.
    """
    columns = [
        "title",
        "revenue",
        "budget",
        "vote_count",
        "vote_average",
        "popularity",
        "runtime",
        "status",
    ]
    movies_df = checkpoint(
        get_latest_per_movie(open_silver(spark, folder).read(), columns)
    )

    def compute_residual(measures: tuple[str, ...]) -> Column:
        target, *predictors = log_measures = [
            F.expr(_LOG_MEASURES[name]) for name in measures
        ]
        return target - fit_least_squares(
            movies_df.filter(F.isnotnull(sum(log_measures))), predictors, target
        )

    residual_cols = run_concurrently(
        spark, [partial(compute_residual, measures) for measures in RELATIONS.values()]
    )
    residuals_df = movies_df.withColumns(dict(zip(RELATIONS, residual_cols)))
    quartiles_df = exact_quantiles(
        unpivot_columns(residuals_df, list(RELATIONS), "double", []),
        "value",
        ["column_name"],
        QUARTILES,
    )
    anomaly_scores = {
        name: F.abs(F.col(name) - median) * (_IQR_PER_STDDEV / (q3 - q1))
        for name, q1, median, q3 in quartiles_df.collect()
        if q3 - q1 > 1e-9
    }
    anomaly_scores |= {
        name: F.when(F.expr(condition), ANOMALY_THRESHOLD)
        for name, condition in CONTRADICTIONS.items()
    }

    findings = F.array(
        *[
            F.struct(F.round(score, 6).alias("score"), F.lit(name).alias("reason"))
            for name, score in anomaly_scores.items()
        ]
    )
    sorted_findings = F.sort_array(
        F.filter(findings, lambda x: x.score.isNotNull()), asc=False
    )
    scored_df = residuals_df.withColumn("findings", sorted_findings)
    top_finding = F.get("findings", 0)
    score = F.coalesce(top_finding.score, F.lit(0.0))
    return scored_df.select(
        "movie_id",
        "title",
        score.alias("score"),
        top_finding.reason.alias("main_reason"),
        (score >= ANOMALY_THRESHOLD).alias("suspect"),
        join_with_commas(
            F.filter("findings", lambda x: x.score >= ANOMALY_THRESHOLD).reason
        ).alias("reasons"),
    )
