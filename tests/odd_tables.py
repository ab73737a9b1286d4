"""A small edge-case dataset with many ties, nulls, duplicates, orphans, extreme values and malformed strings.

All values are synthetic, and the corruption is deliberate.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

from reelhouse.model import SOURCE_FIELDS
from tests.helpers import write_extracts

_IDS = [-3, 0, 2**40, *range(1, 60)]
_TITLES = [
    None,
    "",
    " ",
    "Heat",
    "heat ",
    "H eat",
    "None",
    "Amélie",
    "ｚ",
    "🎬",
    'a "b", c',
    "two\nlines",
    "x\\",
]
_LANGUAGES = [
    None,
    "en",
    "en",
    "en",
    "fr",
    "EN",
    "en ",
    "",
    "ｚ",
    "🎬",
    "en\n",
    "xx",
    "de",
]
_STATUSES = [
    None,
    "Released",
    "Released",
    "released",
    "Planned",
    "Rumored",
    " ",
    "Shelved",
]
_NAMES = [
    "Drama",
    "drama",
    "Comedy",
    "Acme",
    "Inc.",
    "[]",
    "ｚ",
    "🎬",
    "A|B",
    "Ré",
    "Re\u0301",
    "A.C.M.E.",
    "--",
]
_LISTS = [
    None,
    "",
    " \t",
    ",",
    "[]",
    "Drama",
    "Drama, Comedy",
    "Comedy ,, Comedy\u00a0",
    "Acme, Inc.",
    "ｚ,🎬,New",
    "drama",
    '["Drama", " Acme "]',
    "[{'id': 1, 'name': 'Comedy'}]",
    '{"name": "Ré"}',
    '{"name": " "}',
    '{"id": 1}',
    "[1, 2]",
    '["Bob\'s", "X"]',
    '["Drama"] x',
    '[{"name": 5}, null, ["Drama"], "A|B"]',
    '[" "]',
    "\x1cOther\u3000",
]
_DATES = [
    None,
    dt.date(1799, 12, 31),
    dt.date(1888, 1, 1),
    dt.date(2010, 1, 1),
    dt.date(2011, 6, 1),
    dt.date(2014, 12, 31),
    dt.date(2031, 1, 1),
    dt.date(9999, 12, 31),
    dt.date(1, 1, 1),
]
_AMOUNTS = [
    None,
    *map(
        Decimal,
        [
            "0",
            "0",
            "-5.01",
            "0.01",
            "100",
            "100",
            "50000",
            "1250000",
            "98765432109876.55",
        ],
    ),
]
_RATINGS = [
    None,
    0.0,
    -1.0,
    5.995,
    7.495,
    1.005,
    6.0,
    10.0,
    10.0,
    11.5,
    float("nan"),
    float("inf"),
]
_SCORES = [None, 0.0, 0.25, 0.35, 99.95, 99.95, -2.0, float("nan"), float("-inf")]
_COUNTS = [None, 0, 0, -1, 1, 7, 7, 90, 2**40]
_NUMBER_TEXTS = [
    None,
    "",
    "NA",
    "nan",
    " ",
    "0",
    "-0",
    "7",
    "007",
    "7.0",
    "7.",
    ".5",
    " 8 ",
    "+9",
    "1e1",
    "12.5",
    "-1",
    "10.005",
    "7,5",
    "1d",
    "inf",
    "0x1A",
    "1e400",
    "９",
    "9223372036854775807",
    "9223372036854775808",
    "\t3",
]
_DATE_TEXTS = [
    None,
    "",
    "None",
    "2010-07-15",
    "2010-02-30",
    "2010-7-5",
    "2010-07-15 x",
    "0000-01-01",
    "0001-01-01",
    "1800-01-01",
    "2050-12-31",
    "2051-01-01",
    "1582-10-10",
]
_FLAG_TEXTS = [None, "", "True", "FALSE", "1", "0.0", "False", "False"]


def _get_text_choices(field: str) -> list:
    if field in ("genres", "production_companies", "production_countries"):
        return _LISTS
    return {"original_language": _LANGUAGES, "status": _STATUSES}.get(field, _TITLES)


def _generate_raw_fields(rng: random.Random) -> dict:
    choices = {"date": _DATE_TEXTS, "flag": _FLAG_TEXTS}
    fields = {
        field: rng.choice(
            _get_text_choices(field)
            if dtype.name == "text"
            else choices.get(dtype.name, _NUMBER_TEXTS)
        )
        for field, dtype in SOURCE_FIELDS.items()
    }
    return {**fields, "id": rng.choice([fields["id"], "7", str(rng.choice(_IDS))])}


def _generate_typed_fields(rng: random.Random) -> dict:
    choices = {
        "date": _DATES,
        "flag": [None, True, False],
        "amount": _AMOUNTS,
        "whole": _COUNTS,
        "number": _SCORES,
    }
    fields = {
        field: rng.choice(choices.get(dtype.name, _get_text_choices(field)))
        for field, dtype in SOURCE_FIELDS.items()
    }
    return {**fields, "vote_average": rng.choice(_RATINGS)}


def _generate_raw_movies(rng: random.Random) -> list[dict]:
    """Generate raw rows in random timestamp order, including a run just before midnight and one in a DST gap."""
    run_timestamps = [
        dt.datetime(2024, 3, 9),
        dt.datetime(2024, 3, 9, 23, 59, 59, 999999),
        dt.datetime(2024, 3, 10, 2, 30),
    ]
    movies = [
        {"run_ts": rng.choice(run_timestamps), **_generate_raw_fields(rng)}
        for _ in range(300)
    ]
    movies.append({"run_ts": dt.datetime(2024, 3, 12, 1), "id": "1", "adult": "yes"})
    return [{**movie, "row_id": 3 * index - 50} for index, movie in enumerate(movies)]


def _generate_silver_movies(rng: random.Random) -> list[dict]:
    """Generate daily snapshots of one, two and many rows. The last is large enough to have categorical columns."""
    name_structs = [
        None,
        {"name": None},
        {"code": "x", "name": "  "},
        {"name": " a, b\x1f"},
        {"name": '["c"]'},
    ]
    ids_by_day = {
        1: _IDS[:40],
        2: [5],
        3: [5, None],
        6: [None, *_IDS[20:]],
        7: [None, *_IDS[::2], *range(100, 300)],
    }
    movies = [
        {
            **_generate_typed_fields(rng),
            "snapshot_date": dt.date(2024, 2, day),
            "id": movie_id,
            "keywords": rng.choice([None, [], [None, " ", "k ", "k"]]),
            "spoken_languages": rng.choice([None, rng.sample(name_structs, 3)]),
            "franchise": rng.choice(name_structs),
        }
        for day, movie_ids in ids_by_day.items()
        for movie_id in movie_ids
    ]
    return rng.sample(movies, len(movies))


def _generate_fact_movies(rng: random.Random) -> list[dict]:
    movies = [
        {**_generate_typed_fields(rng), "movie_id": movie_id}
        for movie_id in [*_IDS[::3], *range(200, 500)]
    ]
    for movie in movies:
        amounts = movie["revenue"], movie["budget"]
        movie["profit"] = rng.choice(
            [None, Decimal(1), None if None in amounts else amounts[0] - amounts[1]]
        )
        movie["dim_language_id"] = rng.choice([None, 4, 4, 4, 4, 2, 9, -1, 11, 40])
        movie["dim_status_id"] = rng.choice([None, 1, 3, 3, 8])
        movie["updated_at"] = rng.choice(
            [None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 23, 59, 59, 999999)]
        )
    return movies


def _generate_csv_records(rng: random.Random) -> list[tuple]:
    def format_field(text: str | None) -> str:
        skip_quoting = (
            text is None
            or not any(char in text for char in '",\n')
            and rng.random() < 0.8
        )
        return text or "" if skip_quoting else '"' + text.replace('"', '""') + '"'

    headers = {
        8: list(SOURCE_FIELDS),
        2: [*reversed(SOURCE_FIELDS), "notes"],
        3: ["title", "ID", "title", "revenue", "a.b, `c`"],
        -4: ["id", "status", "genres"],
    }
    files = {
        file_id: [
            ",".join(map(format_field, columns)),
            *(
                ",".join(map(format_field, map(_generate_raw_fields(rng).get, columns)))
                for _ in range(40)
            ),
            *rng.sample(["", "1", '1,"a"b,c', "1," * 30, '1,5" disk,x'], 5),
        ]
        for file_id, columns in headers.items()
    }
    files |= {
        5: ["\ufeffid,title"],
        6: ['id,"title"x', "1,One"],
        7: ['\ufeff"id"', "1", "", "1.0"],
    }
    return [
        (
            file_id,
            10 + 2 * index,
            dt.datetime(2024, 4, 1 + file_id % 2, 23, 59) + dt.timedelta(minutes=index),
            text,
        )
        for file_id, records in files.items()
        for index, text in enumerate(records)
    ]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all extracts into ``folder``."""
    rng = random.Random(seed)

    def generate_dimension_rows() -> list[tuple]:
        return list(zip(rng.sample(range(-2, 20), 16), [*_NAMES, "Drama", "Acme", "?"]))

    def generate_bridge_rows() -> list[tuple]:
        return [
            (rng.choice([*_IDS, *range(200, 230)]), rng.randrange(-2, 23))
            for _ in range(400)
        ]

    return write_extracts(
        folder,
        csv_records=_generate_csv_records(rng),
        raw_movies=_generate_raw_movies(rng),
        silver_movies=_generate_silver_movies(rng),
        fact_movies=_generate_fact_movies(rng),
        dim_language=[
            (4, "en"),
            (2, "fr"),
            (9, "ｚ"),
            (11, "🎬"),
            (-1, "EN"),
            (7, "unused"),
        ],
        dim_status=[(3, "Released"), (1, "Planned"), (2, "Canceled")],
        dim_genre=generate_dimension_rows(),
        dim_production_company=generate_dimension_rows(),
        dim_production_country=generate_dimension_rows(),
        bridge_movie_genre=generate_bridge_rows(),
        bridge_movie_production_company=generate_bridge_rows(),
        bridge_movie_production_country=generate_bridge_rows(),
    )
