"""Data model for the movie catalogue: source fields and warehouse table schemas."""

from __future__ import annotations

from dataclasses import dataclass

from reelhouse.functions.readings import AMOUNT, DATE, BOOLEAN, NUMBER, TEXT, INTEGER

# Source file columns, in their expected order, with their target types.
SOURCE_FIELDS = {
    "id": INTEGER,
    "title": TEXT,
    "vote_average": NUMBER,
    "vote_count": INTEGER,
    "status": TEXT,
    "release_date": DATE,
    "revenue": AMOUNT,
    "runtime": INTEGER,
    "adult": BOOLEAN,
    "budget": AMOUNT,
    "original_language": TEXT,
    "popularity": NUMBER,
    "genres": TEXT,
    "production_companies": TEXT,
    "production_countries": TEXT,
    "original_title": TEXT,
    "overview": TEXT,
    "tagline": TEXT,
    "homepage": TEXT,
    "imdb_id": TEXT,
    "poster_path": TEXT,
    "backdrop_path": TEXT,
}
ATTRIBUTES = tuple(name for name in SOURCE_FIELDS if name != "id")
TEXT_FIELDS = tuple(
    name for name, field_type in SOURCE_FIELDS.items() if field_type is TEXT
)
NUMERIC_FIELDS = tuple(
    name
    for name, field_type in SOURCE_FIELDS.items()
    if field_type in (INTEGER, NUMBER, AMOUNT)
)
LIST_FIELDS = ("genres", "production_companies", "production_countries")

# Free-text, URL and identifier fields, which are excluded from categorical profiling.
FREE_TEXT_FIELDS = (
    "title",
    "original_title",
    "overview",
    "tagline",
    "homepage",
    "imdb_id",
    "poster_path",
    "backdrop_path",
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the fact or bridge table that references it.

    New members are assigned surrogate keys in name order, or in order of first appearance if ``first_seen`` is set.
    """

    table: str
    key: str
    name: str
    source_field: str
    used_by: str
    used_as: str
    first_seen: bool = False


@dataclass(frozen=True)
class Bridge:
    """A bridge table for a many-to-many relationship between movies and a dimension."""

    table: str
    member_key: str
    dimension: Dimension


FACT = "fact_movies"
DIM_MOVIES = "dim_movies"

LANGUAGE = Dimension(
    "dim_language",
    "id",
    "language_code",
    "original_language",
    FACT,
    "dim_language_id",
    True,
)
STATUS = Dimension("dim_status", "id", "status", "status", FACT, "dim_status_id")
GENRE = Dimension(
    "dim_genre", "genre_id", "genre_name", "genres", "bridge_movie_genre", "genre_id"
)
COMPANY = Dimension(
    "dim_production_company",
    "company_id",
    "company_name",
    "production_companies",
    "bridge_movie_production_company",
    "production_company_id",
)
COUNTRY = Dimension(
    "dim_production_country",
    "country_id",
    "country_name",
    "production_countries",
    "bridge_movie_production_country",
    "production_country_id",
)
DIMENSIONS = (LANGUAGE, STATUS, GENRE, COMPANY, COUNTRY)
FACT_DIMENSIONS = (LANGUAGE, STATUS)

GENRE_BRIDGE = Bridge(GENRE.used_by, GENRE.used_as, GENRE)
COMPANY_BRIDGE = Bridge(COMPANY.used_by, COMPANY.used_as, COMPANY)
COUNTRY_BRIDGE = Bridge(COUNTRY.used_by, COUNTRY.used_as, COUNTRY)
LANGUAGE_BRIDGE = Bridge("bridge_movie_language", "language_id", LANGUAGE)
LIST_BRIDGES = (GENRE_BRIDGE, COMPANY_BRIDGE, COUNTRY_BRIDGE)
BRIDGES = (*LIST_BRIDGES, LANGUAGE_BRIDGE)
# Bridge tables keyed by the names used in reports.
BRIDGES_BY_NAME = dict(zip(("genres", "companies", "countries", "languages"), BRIDGES))

MOVIE_COLUMNS = {
    "movie_id": "bigint",
    "title": "string",
    "release_date": "date",
    "revenue": "decimal(20,2)",
    "budget": "decimal(20,2)",
    "profit": "decimal(21,2)",
    "vote_average": "double",
    "vote_count": "bigint",
    "popularity": "double",
}

WAREHOUSE_TABLES = {
    FACT: {
        **MOVIE_COLUMNS,
        "dim_language_id": "bigint",
        "dim_status_id": "bigint",
        "updated_at": "timestamp_ntz",
    },
    DIM_MOVIES: MOVIE_COLUMNS,
    **{
        dimension.table: {dimension.key: "bigint", dimension.name: "string"}
        for dimension in DIMENSIONS
    },
    **{
        bridge.table: {"movie_id": "bigint", bridge.member_key: "bigint"}
        for bridge in BRIDGES
    },
}

# Primary keys: the first column of each table, or both columns of a bridge table.
TABLE_KEYS = {
    **{name: list(columns)[:1] for name, columns in WAREHOUSE_TABLES.items()},
    **{bridge.table: ["movie_id", bridge.member_key] for bridge in BRIDGES},
}

TYPED_COLUMNS = {
    name: field_type.sql_type for name, field_type in SOURCE_FIELDS.items()
}

# Spark does not guarantee row order, so it is stored explicitly: run timestamp, then file, then row within the file.
ARRIVAL_ORDER = ("run_ts", "file_id", "row_id")

SILVER_COLUMNS = {
    **TYPED_COLUMNS,
    "extra_fields": "map<string, string>",
    "run_ts": "timestamp_ntz",
    "file_id": "bigint",
    "row_id": "bigint",
    "snapshot_date": "date",
}

# Schemas for extracts of the layers upstream of the warehouse, with one table per layer.
LAYER_TABLES = {
    "csv_records": {
        "file_id": "bigint",
        "line_no": "bigint",
        "delivered_at": "timestamp_ntz",
        "record_text": "string",
    },
    "raw_movies": {
        "row_id": "bigint",
        "run_ts": "timestamp_ntz",
        **dict.fromkeys(SOURCE_FIELDS, "string"),
    },
    "silver_movies": {
        "row_id": "bigint",
        "snapshot_date": "date",
        **TYPED_COLUMNS,
        "keywords": "array<string>",
        "spoken_languages": "array<struct<code: string, name: string>>",
        "franchise": "struct<code: string, name: string>",
    },
}
NESTED_FIELDS = ("keywords", "spoken_languages", "franchise")
