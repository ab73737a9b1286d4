"""Tests for the co-production network against a brute-force reference implementation."""

from __future__ import annotations

import random

import pytest

from reelhouse.mining.networks import company_influence, company_networks
from tests import brute_force
from tests.helpers import write_extracts, rows

COMPANIES = range(-2, 150)


@pytest.fixture(scope="module")
def producers():
    """Map movies to companies, covering a hub, a long chain, a large co-production and movies with 0 or 1 companies."""
    rng = random.Random(8)
    groups = [{0, *rng.sample(range(1, 40), rng.randrange(3))} for _ in range(60)]
    groups += [{company, company + 1} for company in range(39, 60)]
    groups += [set(range(65, 140)), {65, 66}, {66, 141}, {-2, -1}, {145}, set()]
    return dict(enumerate(groups))


def write_tables(folder, producers):
    bridge_rows = [
        (movie, company)
        for movie, companies in producers.items()
        for company in companies
    ]
    return write_extracts(
        folder,
        fact_movies=[(movie,) for movie in producers],
        dim_production_company=[(company, "Same name") for company in COMPANIES],
        bridge_movie_production_company=[
            *bridge_rows,
            *bridge_rows[:9],
            (999, 0),
            (999, 145),
            (0, 999),
            (85, 999),
        ],
    )


def test_company_networks_match_brute_force(spark, tmp_path, producers):
    expected = [
        (
            company,
            min(network),
            len(network),
            sum(bool(network & companies) for companies in producers.values()),
        )
        for company, network in brute_force.connected_components(
            COMPANIES, producers.values()
        ).items()
    ]
    assert rows(company_networks(spark, write_tables(tmp_path, producers))) == sorted(
        expected
    )


def test_company_influence_matches_exact_pagerank_within_tolerance(
    spark, tmp_path, producers
):
    weights = brute_force.count_shared_groups(producers.values())
    expected = [
        (
            company,
            len(weights[company]),
            weights[company].total(),
            pytest.approx(score, rel=0.005),
        )
        for company, score in sorted(brute_force.weighted_pagerank(weights).items())
    ]
    assert rows(company_influence(spark, write_tables(tmp_path, producers))) == expected


def test_company_influence_is_empty_without_co_productions(spark, tmp_path):
    assert (
        rows(company_influence(spark, write_tables(tmp_path, {1: {1}, 2: {2}}))) == []
    )
