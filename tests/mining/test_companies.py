"""Tests for company entity resolution. All company names and typos are synthetic."""

from __future__ import annotations

from reelhouse.mining.companies import (
    company_entity_resolution,
    company_variant_merge,
    resolve_firms,
)
from reelhouse.sources.warehouse import open_warehouse
from tests.helpers import DAY_1, write_extracts, rows

CANONICAL_COMPANY = "Blue Harbor Pictures"
SPELLINGS = {
    CANONICAL_COMPANY: "canonical",
    "BLUE  HARBOR PICTURES": "variant",
    "Blue Harbor Pictures, Inc.": "variant",
    "Blue-Harbór Pictures S.A.": "variant",
    "'name': 'Blue Harbor Pictures'}]": "variant",
    '["Blue Harbor Pictures"': "variant",
    "Blue Harbr Pictures": "typo",
    "Blue Habror Pictures Ltd": "typo",
    "Blue Harbour Pictures": "typo",
    "Blue Harbor Picturez": "typo",
}
OTHER_COMPANIES = [
    "Blue Harbor Studios",
    "Red Harbor Pictures",
    "Northlight 21",
    "Northlight 22",
    "Northlight 2",
    "Fox",
    "Fix",
]
INVALID_NAMES = ["Inc.", "[]", "[{'id': 7", "[1"]


def test_resolves_spelling_variants_without_merging_distinct_companies(spark, tmp_path):
    *dimension_names, silver_only_name = SPELLINGS
    input_dir = write_extracts(
        tmp_path,
        dim_production_company=enumerate(
            [*dimension_names, *OTHER_COMPANIES, *INVALID_NAMES, CANONICAL_COMPANY]
        ),
        bridge_movie_production_company=[
            *((movie_id, 0) for movie_id in range(30)),
            (0, 0),
            (0, 999),
        ],
        silver_movies=[
            {"id": 1, "snapshot_date": DAY_1, "production_companies": silver_only_name}
        ],
    )
    expected = [
        *(
            (name, CANONICAL_COMPANY, match_kind)
            for name, match_kind in SPELLINGS.items()
        ),
        *((name, name, "canonical") for name in OTHER_COMPANIES),
        *((name, name, "junk") for name in INVALID_NAMES),
    ]
    assert rows(
        company_entity_resolution(spark, input_dir),
        "company_name",
        "firm_name",
        "match_kind",
    ) == sorted(expected)


def test_variant_merge_remaps_bridge_keys_and_is_idempotent(spark, tmp_path):
    input_dir = write_extracts(
        tmp_path / "data",
        dim_production_company=[
            (5, "acme"),
            (2, "A.C.M.E. "),
            (3, "Acmé"),
            (7, "--"),
            (8, "[]"),
        ],
        bridge_movie_production_company=[(1, 5), (1, 2), (2, 5), (2, 3), (2, 99)],
    )
    output_dir = str(tmp_path / "output")
    for _ in range(2):
        company_variant_merge(spark, input_dir, output_dir)
        warehouse = open_warehouse(spark, output_dir)
        assert rows(warehouse.table("dim_production_company")) == [
            (2, "A.C.M.E. "),
            (3, "Acmé"),
            (7, "--"),
            (8, "[]"),
        ]
        assert rows(warehouse.table("bridge_movie_production_company")) == [
            (1, 2),
            (2, 2),
            (2, 3),
            (2, 99),
        ]


def test_detects_typos_in_short_names_and_despite_blocking_key_collisions(spark):
    # Northgate and Onrthgate share the single-deletion variant Nrthgate with the unrelated, more frequent Nrthgatex.
    companies = [
        ("Northgate", 10),
        ("Onrthgate", 1),
        ("Nrthgatex", 500),
        ("Orthgatey", 500),
        ("Pixel", 9),
        ("Pixl", 1),
    ]
    companies_df = spark.createDataFrame(companies, "company_name string, movies long")

    def get_typo_matches(**options):
        return rows(
            resolve_firms(companies_df, **options).filter("match_kind = 'typo'"),
            "company_name",
            "firm_name",
        )

    assert get_typo_matches() == [("Onrthgate", "Northgate"), ("Pixl", "Pixel")]
    assert get_typo_matches(min_similarity=0.85) == [("Onrthgate", "Northgate")]
