"""Customer review reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from granary.functions.columns import first_matching_label
from granary.functions.dates import in_window
from granary.functions.rules import all_not_null, in_range
from granary.functions.text import strip
from granary.jobs import job
from granary.operators.sentiment import with_sentiment
from granary.session import repartition_for_parallelism
from granary.sources.tables import read_table

# Training label thresholds: ratings >= POSITIVE_RATING are positive, and ratings <= NEGATIVE_RATING are negative.
POSITIVE_RATING, NEGATIVE_RATING = 4, 2


@job
def rating_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the rating distribution per category, rounded to whole stars. Ratings outside 1..5 are ignored."""
    counts = (
        read_table(spark, input_dir, "feedback_docs")
        .filter(in_range("rating", 1, 5))
        .groupBy("category", F.round("rating").cast("int").alias("stars"))
        .agg(count("*").alias("reviews"))
    )
    return counts.withColumn(
        "review_share",
        col("reviews") / F.sum("reviews").over(Window.partitionBy("category")),
    )


@job
def feedback_sentiment_score(
    spark: SparkSession, input_dir: str, test_from: date = date(2025, 4, 1)
) -> DataFrame:
    """Score the sentiment of each comment, so reviews without a usable rating can also be assessed.

    The model is trained on labelled reviews written before ``test_from``; later ones are held out for
    evaluation. ``data_split`` identifies each row's split. Blank comments get a null score.
    """
    rating = col("rating")
    has_comment = strip("comment_text") != ""
    is_usable = all_not_null("label") & has_comment
    splits = {
        "train": is_usable & in_window("feedback_date", None, test_from),
        "test": is_usable & in_window("feedback_date", test_from, None),
    }
    documents = read_table(spark, input_dir, "feedback_docs")
    reviews = (
        repartition_for_parallelism(
            documents.select("feedback_id", "rating", "comment_text", "feedback_date")
        )
        .withColumn(
            "label",
            first_matching_label(
                {1: rating >= POSITIVE_RATING, 0: rating <= NEGATIVE_RATING}
            ),
        )
        .withColumn("data_split", first_matching_label(splits, "other"))
    )
    return with_sentiment(
        reviews, "comment_text", "label", col("data_split") == "train"
    ).select(
        "feedback_id",
        "label",
        "data_split",
        when(has_comment, col("sentiment_score")).alias("sentiment_score"),
    )
