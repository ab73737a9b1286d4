"""Company entity resolution. Loads match names exactly, so each spelling variant is a separate dimension member."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import evaluate_once
from reelhouse.functions.lists import list_names
from reelhouse.model import COMPANY, COMPANY_BRIDGE
from reelhouse.operators.graph import connected_components
from reelhouse.operators.joins import lookup_join, union_all
from reelhouse.parallel import run_concurrently
from reelhouse.sources.lake import open_silver
from reelhouse.sources.warehouse import (
    Warehouse,
    branch_warehouse,
    read_bridge_links,
    read_dimension_members,
    read_named_links,
    open_warehouse,
)
from reelhouse.storage import checkpoint, releases_staging, stage

# Legal suffixes, ignored in matching because they do not distinguish firms.
LEGAL_FORMS = (
    "inc",
    "incorporated",
    "ltd",
    "limited",
    "llc",
    "llp",
    "plc",
    "corp",
    "corporation",
    "co",
    "company",
    "gmbh",
    "ag",
    "sa",
    "sas",
    "sarl",
    "srl",
    "spa",
    "bv",
    "nv",
    "ab",
    "oy",
    "pty",
    "kk",
    "ltda",
)

# Minimum fraction of the longer name that a typo must leave unchanged. Fox and Fix score 0.67 and do not match.
MIN_SIMILARITY = 0.8

# Many distinct names differ by one letter, so a substitution only matches a spelling with this many times the movies.
SUBSTITUTION_ODDS = 5

_ACCENTED = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def merge_company_variants(warehouse: Warehouse) -> DataFrame:
    """Deduplicate companies by name, ignoring case, spacing and punctuation, then remap bridge keys and publish.

    Returns the ``kept_id``, ``kept_name`` and ``group_size`` for each original ``member_id``.
    """
    draft = warehouse.draft()
    match_text = F.regexp_replace(F.lower("member_name"), r"[^\p{L}\p{Nd}]", "")
    companies = (
        read_dimension_members(draft.base, COMPANY)
        .withColumn("match_text", match_text)
        .selectExpr("*", "IF(match_text <> '', NULL, member_id) AS alone")
    )
    groups = companies.groupBy("match_text", "alone").agg(
        F.min("member_id").alias("kept_id"),
        F.min_by("member_name", "member_id").alias("kept_name"),
        F.count("*").alias("group_size"),
    )
    grouped = lookup_join(companies, groups, ["match_text", "alone"])
    id_mapping = stage(
        grouped.select("member_id", "kept_id", "kept_name", "group_size"),
        "company-moves",
    )

    deduplicated = (
        id_mapping.filter("member_id = kept_id")
        .select("kept_id", "kept_name")
        .toDF(COMPANY.key, COMPANY.name)
    )
    remapped_links = lookup_join(
        read_bridge_links(draft.base, COMPANY_BRIDGE), id_mapping, ["member_id"], "left"
    ).selectExpr(
        "movie_id", f"coalesce(kept_id, member_id) AS {COMPANY_BRIDGE.member_key}"
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: draft.replace(COMPANY.table, deduplicated),
            lambda: draft.replace(COMPANY_BRIDGE.table, remapped_links.distinct()),
        ],
    )
    draft.publish()
    return id_mapping


@releases_staging
def company_variant_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge formatting variants of company names in a warehouse branch, and return the old-to-new id mapping."""
    warehouse = branch_warehouse(spark, folder, output)
    id_mapping = merge_company_variants(warehouse)
    movie_counts = (
        read_bridge_links(warehouse.state(), COMPANY_BRIDGE)
        .groupBy(F.col("member_id").alias("kept_id"))
        .count()
    )
    return lookup_join(id_mapping, movie_counts, ["kept_id"], "left").selectExpr(
        "member_id AS company_id",
        "kept_id",
        "kept_name",
        "group_size",
        "coalesce(count, 0) AS group_movies",
    )


def strip_json_fragments(name: Column) -> Column:
    """Extract the name from a fragment of JSON that was split on commas, such as ``'name': 'Acme'}]``.

    Returns an empty string for a fragment containing any other field, such as ``[{'id': 7``.
    """
    value = F.regexp_replace(
        name, r"""\A[\[{ ]*["']name["'] *:|\A[\[{ ]*["']\w+["'] *:.*|["']}?\].*\z""", ""
    )

    def decode_unicode_escapes(text: Column) -> Column:
        decoded = F.get_json_object(F.concat(F.lit('["'), text, F.lit('"]')), "$[0]")
        return F.coalesce(F.when(text.contains("\\u"), decoded), text)

    return evaluate_once(F.btrim(value, F.lit("[]{}\"' ")), decode_unicode_escapes)


def normalise_firm_name(name: Column) -> Column:
    """Lowercase a name and strip accents, punctuation, spaces and legal suffixes. Return null if no letters remain."""
    unaccented = F.translate(
        F.lower(name), "".join(_ACCENTED), "".join(_ACCENTED.values())
    )
    words = F.regexp_replace(
        F.regexp_replace(unaccented, r"[\u0300-\u036f.']", ""),
        r"[^\p{L}\p{M}\p{Nd}]+",
        " ",
    )
    truncated_forms = [form[:-1] for form in LEGAL_FORMS if len(form) > 3] + ["lt"]
    suffix_pattern = (
        rf"(?: (?:and )?(?:{'|'.join([*LEGAL_FORMS, *truncated_forms])}))+ ?\z"
    )
    key = F.replace(
        F.regexp_replace(F.concat(F.lit(" "), words), suffix_pattern, ""),
        F.lit(" "),
        F.lit(""),
    )
    return evaluate_once(key, lambda text: F.when(text.rlike(r"\p{L}"), text))


def _typo_edges(keys: DataFrame, min_similarity: float) -> DataFrame:
    """Link each key to the most frequent key that differs by one deleted, inserted, moved or substituted letter.

    ``offers`` and ``seeks`` are blocking keys, built so that two keys join only if they differ by that kind of edit.
    Each block is reduced to its most frequent key, since no other can be a better match there. This avoids comparing
    all pairs within a block without missing a best match. Keys with different digits are treated as different
    firms.
    """
    spellings = stage(
        keys.selectExpr("key", "struct(movies, node) AS spelling"), "spellings"
    )
    deletions = spellings.selectExpr(
        "*",
        r"regexp_replace(key, '\\D', '') AS digits",
        "explode(sequence(1, length(key))) AS at",
    ).selectExpr(
        "*",
        "left(key, at - 1) || substr(key, at + 1) AS rest",
        "substr(key, at, 1) AS letter",
    )
    blocking_keys = deletions.selectExpr(
        "spelling",
        "at",
        """stack(4,
        'moved',   xxhash64(digits, 1, rest, letter), xxhash64(digits, 1, rest, letter), length(key),
        'changed', xxhash64(digits, 2, rest, at),     xxhash64(digits, 2, rest, at),     length(key),
        'added',   xxhash64(digits, 3, rest),         xxhash64(digits, 4, rest),         length(key),
        'dropped', xxhash64(digits, 4, key),          xxhash64(digits, 3, key),          length(key) + 1
    ) AS (typo, offers, seeks, letters)""",
    ).filter("typo <> 'dropped' OR at = 1")
    blocking_keys = blocking_keys.filter(
        (F.col("letters") - 1) / F.col("letters") >= min_similarity
    )
    best_per_block = blocking_keys.groupBy(F.col("offers").alias("seeks")).agg(
        F.max("spelling").alias("best")
    )
    meets_substitution_odds = (
        f"best.movies + 1 >= {SUBSTITUTION_ODDS} * (spelling.movies + 1)"
    )
    typos = lookup_join(blocking_keys, best_per_block, ["seeks"]).filter(
        f"best > spelling AND (typo <> 'changed' OR {meets_substitution_odds})"
    )
    return checkpoint(
        typos.groupBy(F.col("spelling.node").alias("src")).agg(
            F.max("best")["node"].alias("dst")
        )
    )


def _with_word_frequency(names: DataFrame) -> DataFrame:
    """Add ``familiarity``, the mean log frequency of a name's words. ``Media`` outscores ``Medi`` and ``MEDIA.``."""
    words = names.withColumn("word", F.explode(F.split("company_name", " ")))
    word_counts = words.groupBy("word").agg(
        F.expr("IF(word = '', 1, sum(movies + 1)) AS uses")
    )
    return (
        lookup_join(words, word_counts, ["word"])
        .groupBy(*names.columns)
        .agg(F.expr("round(avg(ln(uses)), 6) AS familiarity"))
    )


def resolve_firms(
    names: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Cluster rows of ``company_name`` and ``movies`` into firms and choose a canonical name for each.

    The canonical name is the clean spelling with the highest word frequency score. Adds ``firm_name``,
    ``firm_spellings`` and ``match_kind``: ``canonical``, ``variant`` (equal after normalisation), ``typo``, or
    ``junk`` for invalid names such as ``Inc.`` or ``[]``, which are left unclustered. A typo is a single-letter
    edit that leaves at least the fraction ``min_similarity`` of the longer name unchanged.
    """
    name = F.col("company_name")
    cleaned = _with_word_frequency(checkpoint(names)).withColumn(
        "clean_name", strip_json_fragments(name)
    )
    normalised = checkpoint(
        cleaned.withColumn("key", normalise_firm_name(F.col("clean_name"))).withColumn(
            "node", F.xxhash64("key")
        )
    )
    keys = (
        normalised.filter("key IS NOT NULL")
        .groupBy("key", "node")
        .agg(F.sum("movies").alias("movies"))
    )
    components = connected_components(
        keys.select("node"), _typo_edges(keys, min_similarity)
    )
    clustered = lookup_join(normalised, components, ["node"], "left").withColumn(
        "alone", F.when(F.isnull("key"), name)
    )

    sort_key = F.struct(
        name != F.col("clean_name"), -F.col("familiarity"), -F.col("movies"), name
    )
    canonical_names = clustered.groupBy("component", "alone").agg(
        F.min_by(F.struct("clean_name", "key"), sort_key).alias("best"),
        F.count("*").alias("firm_spellings"),
    )
    return lookup_join(clustered, canonical_names, ["component", "alone"]).selectExpr(
        *names.columns,
        "coalesce(alone, best.clean_name) AS firm_name",
        "firm_spellings",
        """CASE WHEN key IS NULL THEN 'junk' WHEN company_name = best.clean_name THEN 'canonical'
                WHEN key = best.key THEN 'variant' ELSE 'typo' END AS match_kind""",
    )


@releases_staging
def company_entity_resolution(
    spark: SparkSession, folder: str, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Resolve each company name in the dimension or silver layer to a firm, allowing for typos and legal suffixes.

    ``company_id`` is the name's lowest stored key, or null if it is not loaded yet. ``movies`` counts the distinct
    movies that reference the name. This job is read-only, because fuzzy matches need manual review before merging.
    """
    state = open_warehouse(spark, folder)
    silver_mentions = (
        open_silver(spark, folder)
        .read()
        .select(
            F.col("id").alias("movie_id"),
            F.explode(list_names(F.col(COMPANY.source_field))).alias("member_name"),
        )
    )
    mentions = union_all(
        [
            read_named_links(state, COMPANY_BRIDGE),
            read_dimension_members(state, COMPANY),
            silver_mentions,
        ]
    )
    names = mentions.groupBy(F.col("member_name").alias("company_name")).agg(
        F.min("member_id").alias("company_id"),
        F.count_distinct("movie_id").alias("movies"),
    )
    return resolve_firms(names, min_similarity)
