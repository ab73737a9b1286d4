"""Jobs that run each corpus operator on the full tables in a data folder and return a compact report.

The folder contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels`` (doc_id,
quality) and ``embeddings`` (vec_id, embedding) as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.decontamination import with_leaks
from reelhouse.llm.language import train_language_model, with_language
from reelhouse.llm.mixing import cycled_weights, with_copy_counts
from reelhouse.llm.quality import train_quality_model, with_quality_score
from reelhouse.llm.search import quantise, top_inner_products
from reelhouse.llm.secrets import LITERAL, PATTERNS, with_secrets
from reelhouse.llm.sharding import stored_size, with_shards
from reelhouse.llm.simhash import near_duplicate_groups
from reelhouse.llm.substrings import remove_repeated_passages
from reelhouse.llm.tokens import Vocabulary
from reelhouse.llm.training_order import materialise
from reelhouse.sources.tables import table_path
from reelhouse.storage import output_folder

# Source weights cycle through 5, 2 and 1. The budget is 1.5x the corpus size, capped at two epochs per source.
MIX_CONFIG = {"weighting": cycled_weights([5, 2, 1]), "budget": 1.5, "max_epochs": 2.0}
NUM_SHARDS = 8
QUALITY_THRESHOLD = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Rows with a null id belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, such as ``hex:4:36,hex:50:82``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark text and list the matches as ``item:start:end:edits``."""
    annotated = with_leaks(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return annotated.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        _format_spans(F.col("leaks"), "item_id", "start", "end", "edits").alias(
            "leaks"
        ),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    doc_copies = with_copy_counts(read(spark, folder, "documents"), **MIX_CONFIG)
    return doc_copies.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word passages and report each document's removed word count and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(read(spark, folder, "documents"), window=20)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, keeping identical texts in the same shard.

    ``law`` names the balancing metric. ``grown_shard``, a row's assignment with nine shards, is null because packing
    by bytes gives no guarantees about resharding.
    """
    metrics = {
        "size": stored_size("text"),
        "text_crc32": F.crc32(F.coalesce("text", F.lit(""))),
    }
    sharded = with_shards(
        read(spark, folder, "documents").select("doc_id", "text").withColumns(metrics),
        shards=NUM_SHARDS,
    )
    return sharded.selectExpr(
        "doc_id",
        *metrics,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained without the labels of the 20% ``held_out`` split."""
    docs = read(spark, folder, "documents")
    held_out = in_fold(0, 5)
    model = train_quality_model(docs, read(spark, folder, "labels").filter(~held_out))
    score = F.col("quality_score")
    return with_quality_score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's secrets by kind and list them as ``kind:start:end``, without exposing their values.

    ``base_sha256`` is the digest of that list, excluding literals found only by the lexer.
    """
    secrets = F.col("secrets")
    fields = ("kind", "start", "end")

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter(secrets, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return with_secrets(read(spark, folder, "documents")).select(
        "doc_id",
        *map(count_secrets, PATTERNS),
        F.sha2(
            _format_spans(
                F.filter(secrets, lambda span: span["kind"] != LITERAL), *fields
            ),
            256,
        ).alias("base_sha256"),
        _format_spans(secrets, *fields).alias("spans"),
        count_secrets(LITERAL),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top 20 neighbours of every 20th embedding by inner product, with vectors quantised to steps of 1/64."""
    vectors = read(spark, folder, "embeddings").select(
        "vec_id", quantise("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def training_sequences(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rank_file: str | None = None,
    key: str = "epoch-1",
) -> DataFrame:
    """Write all documents as shuffled, fixed-length token sequences and return the location of each sequence."""
    output_path = f"{output_folder(spark, output)}/training_sequences"
    return materialise(
        read(spark, folder, "documents"), output_path, Vocabulary.read(rank_file), key
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% ``held_out`` split."""
    docs = read(spark, folder, "documents")
    held_out = in_fold(2, 4)
    return with_language(docs, train_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        "rejected",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component at Hamming distance <= 3."""
    groups = near_duplicate_groups(
        read(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


JOBS = {
    job.__name__: job
    for job in (
        benchmark_leaks,
        source_mix,
        repeated_passages,
        shard_assignment,
        quality_scores,
        secret_findings,
        nearest_embeddings,
        training_sequences,
        language_predictions,
        near_duplicates,
    )
}
