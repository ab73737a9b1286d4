"""Suggest missing movie genres with a text classifier trained on overviews."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.lists import list_names
from reelhouse.mining.revenue_model import split_name
from reelhouse.model import GENRE
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ranking import add_running_totals
from reelhouse.sources.lake import open_silver
from reelhouse.sources.silver import get_latest_per_movie
from reelhouse.sources.warehouse import open_warehouse
from reelhouse.storage import output_folder, releases_staging, replace_table, stage

log = logging.getLogger(__name__)

# Tokens are hashed into feature buckets. With many labels, the bucket count is reduced to cap the model size.
WORD_BUCKETS = 1 << 18
MODEL_WEIGHTS = 1 << 23
SMOOTHING = 5.0


def classify_texts(train_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Add the most likely ``label`` to each row of ``texts_df``, predicted from the tokens in its full ``text``.

    Uses complement naive Bayes (Rennie et al., 2003), which is robust to class imbalance. Each ``train_df``
    row yields one example per entry in ``labels``. If there are no examples, every predicted label is null.
    """
    tokens = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    )
    examples_df = train_df.select(tokens.alias("words"), "labels").withColumn(
        "label", F.explode("labels")
    )
    # The most frequent label gets index 0, the default prediction for a text with no informative tokens.
    label_counts_df = examples_df.groupBy("label").agg(
        (-F.count("*")).alias("rarity"), F.lit(1).alias("n")
    )
    ranked_df = add_running_totals(label_counts_df, [], ["rarity", "label"], ["n"])
    label_index_df = stage(
        ranked_df.selectExpr("label", "double(n_through - 1) AS number"), "labels"
    )
    num_labels = label_index_df.count()

    predictions_df = texts_df.withColumn("number", F.lit(0.0))
    if num_labels > 1:
        num_features = min(WORD_BUCKETS, MODEL_WEIGHTS // num_labels)
        hashing_tf = HashingTF(
            inputCol="words", outputCol="buckets", numFeatures=num_features
        )
        # Drop zero-variance features (mostly empty buckets): they carry no signal and would dilute the smoothing.
        selector = VarianceThresholdSelector(
            featuresCol="buckets", outputCol="features"
        )
        pipeline = Pipeline(stages=[hashing_tf, selector]).fit(examples_df)
        if pipeline.stages[-1].selectedFeatures:
            classifier = NaiveBayes(
                labelCol="number",
                modelType="complement",
                smoothing=SMOOTHING,
                probabilityCol="",
            )
            model = classifier.fit(
                pipeline.transform(lookup_join(examples_df, label_index_df, ["label"]))
            )
            predictions_df = model.setPredictionCol("number").transform(
                pipeline.transform(texts_df.withColumn("words", tokens))
            )
    return lookup_join(
        predictions_df.select(*texts_df.columns, "number"),
        label_index_df,
        ["number"],
        "left",
    ).drop("number")


@releases_staging
def genre_suggestion(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Suggest one of the warehouse's genres for every movie with an overview.

    Writes the suggestions and the test set hit rate under ``output``, and logs the hit rate.
    """
    output = output_folder(spark, output)
    genres_df = (
        open_warehouse(spark, folder)
        .table(GENRE.table)
        .select(GENRE.name)
        .filter(F.col(GENRE.name) != "[]")
    )
    latest_df = get_latest_per_movie(
        open_silver(spark, folder).read(), ["overview", "genres"]
    ).filter("overview IS NOT NULL")
    genre_names = list_names(latest_df.genres).alias("names")
    texts_df = stage(
        latest_df.select("movie_id", latest_df.overview.alias("text"), genre_names),
        "overviews",
    )
    matched_df = lookup_join(
        texts_df.select("movie_id", F.explode("names").alias(GENRE.name)),
        genres_df,
        [GENRE.name],
        "left_semi",
    )
    labels_df = matched_df.groupBy("movie_id").agg(
        F.sort_array(F.collect_set(GENRE.name)).alias("labels")
    )
    labelled_df = texts_df.drop("names").join(
        stage(labels_df, "labels"), "movie_id", "left"
    )
    movies_df = stage(
        labelled_df.withColumn("split_name", split_name(F.isnotnull("labels"))),
        "labelled",
    )

    predictions_df = classify_texts(movies_df.filter("split_name = 'train'"), movies_df)
    suggestions_df = replace_table(
        predictions_df.drop("text"), output, "genre_suggestions"
    )
    hit_rate_df = suggestions_df.filter("split_name = 'test'").selectExpr(
        "count(*) AS test_movies", "avg(int(array_contains(labels, label))) AS hit_rate"
    )
    log.info(
        "Genre suggestion: %s",
        replace_table(hit_rate_df, output, "genre_hit_rate").first(),
    )
    return suggestions_df.selectExpr(
        "movie_id", "split_name", "label AS suggested_genre"
    )
