"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes a session, the previous stage's output and the data folder. Its result is written to Parquet and
read back, so losing an executor never recomputes more than one stage.

Stages do not modify values, and extra columns pass through regardless of name; only the last stage overwrites an
existing ``shard`` or ``slot`` column. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm.decontamination import decontaminate
from reelhouse.llm.jobs import MIX_CONFIG, NUM_SHARDS, in_fold, read
from reelhouse.llm.language import drop_unidentified, train_language_model
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.sharding import with_shards
from reelhouse.llm.simhash import drop_near_duplicates
from reelhouse.session import build_session
from reelhouse.storage import output_folder, temporary_staging


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language the model cannot confidently identify.

    Rows with a null ``lang`` or id are still classified by their text, and duplicate rows get the same result. If
    no row has a ``lang`` label to train on, all documents are dropped.
    """
    return drop_unidentified(docs, train_language_model(docs.filter(~in_fold(2, 4))))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each SimHash group.

    Null ids sort last, identical rows are reduced to one, and null and blank texts all have fingerprint zero.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the folder's ``benchmark`` table.

    Each row is checked independently, so null and empty texts are kept and duplicate rows get the same result.
    """
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to approximate its target weight. Copies keep their ``doc_id``.

    Null counts as its own source, sources with no words are dropped, and identical rows get the same copy count.
    """
    return mix_sources(docs, **MIX_CONFIG)


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, balancing shards by byte size and keeping copies in the same shard.

    Null texts form one group. Every row gets its own slot, including duplicates and rows with a null id.
    """
    return with_shards(docs, shards=NUM_SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to a new table at ``output/<stage name>``."""
    docs = read(spark, sf_dir, "documents")
    output = output_folder(spark, output)
    for name, stage_fn in STAGES:
        with temporary_staging(spark):
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' tables, which must not exist yet"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data, options.output).groupBy(
        "shard"
    ).count().orderBy("shard").show()
