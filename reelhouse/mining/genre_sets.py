"""Frequent itemset mining over movie genres."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import join_with_commas
from reelhouse.model import GENRE_BRIDGE
from reelhouse.operators.joins import lookup_join
from reelhouse.sources.warehouse import open_warehouse, read_valid_links
from reelhouse.storage import checkpoint

MIN_SUPPORT = Fraction(2, 1000)
MIN_MOVIES = 2


def frequent_genre_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each genre set with at least 0.2% support among movies that have a genre, along with its lift.

    FP-growth finds itemsets of any size without enumerating each movie's genre subsets.
    """
    links_df = read_valid_links(open_warehouse(spark, folder), GENRE_BRIDGE)
    baskets_df = checkpoint(
        links_df.groupBy("movie_id").agg(F.collect_list("member_id").alias("items"))
    )
    num_movies = max(baskets_df.count(), 1)
    min_count = max(MIN_MOVIES, math.ceil(MIN_SUPPORT * num_movies))
    # Subtract 0.5 from the count so floating-point error cannot shift the support threshold.
    model = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / num_movies)).fit(
        baskets_df
    )
    itemsets_df = checkpoint(model.freqItemsets.filter(F.col("freq") >= min_count))

    support_df = itemsets_df.filter("size(items) = 1").selectExpr(
        "items[0] AS item", f"freq / {num_movies} AS share"
    )
    expected_support_df = (
        lookup_join(
            itemsets_df.withColumn("item", F.explode("items")), support_df, ["item"]
        )
        .groupBy("items", "freq")
        .agg(F.product("share").alias("share"))
    )
    return expected_support_df.select(
        join_with_commas(F.sort_array("items")).alias("genre_ids"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("movies"),
        (F.col("freq") / num_movies / F.col("share")).alias("lift"),
    )
