"""Co-production graph analysis, where companies are partners if they share a movie. Each job takes a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.model import COMPANY, COMPANY_BRIDGE
from reelhouse.operators import graph
from reelhouse.operators.joins import lookup_join
from reelhouse.parallel import run_concurrently
from reelhouse.sources.table_set import TableSetState
from reelhouse.sources.warehouse import open_warehouse, read_valid_links
from reelhouse.storage import checkpoint, releases_staging, stage


def _company_memberships(warehouse: TableSetState) -> DataFrame:
    return read_valid_links(warehouse, COMPANY_BRIDGE).toDF("group", "member")


def company_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each company to its network (connected component), with the network's company and movie counts."""
    warehouse = open_warehouse(spark, folder)
    memberships_df = checkpoint(_company_memberships(warehouse))
    companies_df = warehouse.table(COMPANY.table).selectExpr(f"{COMPANY.key} AS node")
    components_df = checkpoint(
        graph.connected_components(companies_df, graph.spanning_edges(memberships_df))
    )
    # All of a movie's companies are in the same component, so count each movie under just one of them.
    movies_per_node_df = (
        memberships_df.groupBy("group")
        .agg(F.min("member").alias("node"))
        .groupBy("node")
        .count()
    )
    movie_counts_df = (
        movies_per_node_df.join(components_df, "node")
        .groupBy("component")
        .agg(F.sum("count").alias("movies"))
    )
    return lookup_join(
        components_df, movie_counts_df, ["component"], "left"
    ).selectExpr(
        "node AS company_id",
        "component AS network_id",
        "component_size AS network_companies",
        "coalesce(movies, 0) AS network_movies",
    )


@releases_staging
def company_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank centrality, weighted by shared movie count, for each company with at least one partner."""
    memberships_df = stage(
        graph.with_group_sizes(_company_memberships(open_warehouse(spark, folder))),
        "coproductions",
    )
    partner_counts_df, scores_df = run_concurrently(
        spark,
        [
            lambda: checkpoint(graph.partner_counts(memberships_df)),
            lambda: graph.weighted_pagerank(memberships_df),
        ],
    )
    return partner_counts_df.join(scores_df, "member").toDF(
        "company_id", "partners", "total_weight", "influence"
    )
