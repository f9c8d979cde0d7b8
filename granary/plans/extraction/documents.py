"""Extraction from nested documents: weather responses, payments and reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    col,
    desc_nulls_last,
    get,
    lit,
    size,
    to_date,
)

from granary.functions.columns import is_true
from granary.functions.numbers import safe_divide
from granary.functions.rules import (
    all_not_null,
    contains_all,
    in_range,
    contains_any,
    one_of,
)
from granary.jobs import job
from granary.operators.dedup import last_per_key
from granary.operators.groups import top_rows
from granary.sinks.formats import JSON
from granary.sinks.output import Output
from granary.sources.documents import document_fields, flatten_documents, with_document
from granary.sources.tables import read_payloads, read_table

CURRENT_WEATHER_SCHEMA = """
    name string, main struct<temp:double,humidity:double>, wind struct<speed:double>,
    weather array<struct<description:string>>"""
FORECAST_SCHEMA = "city struct<name:string>, list array<struct<main:struct<temp:double,humidity:double>>>"

# Alert thresholds: a lower bound for temperature and upper bounds for humidity and wind speed.
FROST_BELOW, HUMID_ABOVE, WINDY_ABOVE = 0, 80, 10

# Filter criteria for open packaging complaints.
OPEN_STATUSES = ("new", "in_progress")
PACKAGING_WORDS = ("parcel", "box", "lid", "коробка", "крышка")
POOR_RATING = 2


def _latest_daily_metrics(
    responses: DataFrame, schema: str, city: str, **figures: Column
) -> DataFrame:
    """Return metrics from the latest response per city and day. ``figures`` may reference top-level schema fields."""
    parsed = with_document(responses, "body").select(
        "payload_id",
        to_date("extraction_date").alias("summary_date"),
        document_fields(schema),
    )
    metrics = parsed.withColumns({"city": col(city), **figures}).select(
        "city", "summary_date", *figures, "payload_id"
    )
    return last_per_key(
        metrics.filter(all_not_null("city")), ["city", "summary_date"], ["payload_id"]
    ).drop("payload_id")


@job
def weather_daily_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine each city's current weather and forecast into a daily summary with alerts, saved as JSON."""
    alerts = {
        "frost_alert": is_true(col("main.temp") < FROST_BELOW),
        "humidity_alert": is_true(col("main.humidity") > HUMID_ABOVE),
        "wind_alert": is_true(col("wind.speed") > WINDY_ABOVE),
    }
    current_weather = _latest_daily_metrics(
        read_payloads(spark, input_dir, "weather_current"),
        CURRENT_WEATHER_SCHEMA,
        city="name",
        current_temperature=col("main.temp"),
        description=get("weather.description", 0),
        **alerts,
    )
    humidities = array_compact("list.main.humidity")
    forecasts = _latest_daily_metrics(
        read_payloads(spark, input_dir, "weather_forecast"),
        FORECAST_SCHEMA,
        city="city.name",
        min_temperature=array_min("list.main.temp"),
        max_temperature=array_max("list.main.temp"),
        avg_humidity=safe_divide(
            aggregate(humidities, lit(0.0), lambda acc, x: acc + x), size(humidities)
        ),
    )
    summaries = current_weather.join(
        forecasts, ["city", "summary_date"], "left"
    ).select(
        "city",
        "summary_date",
        "current_temperature",
        "min_temperature",
        "max_temperature",
        "avg_humidity",
        "description",
        *alerts,
    )
    return Output(spark, output_dir).save("weather_daily_summary", summaries, JSON)


@job
def payment_document_flatten(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten payment documents into path/value rows, unwrapping the document store's type wrappers.

    No schema is required, so undeclared fields are included.
    """
    return flatten_documents(
        read_payloads(spark, input_dir, "payments"), "payload_id", "body"
    )


@job
def feedback_document_search(
    spark: SparkSession,
    input_dir: str,
    words: Sequence[str] = PACKAGING_WORDS,
    count: int = 100,
) -> DataFrame:
    """Find the latest open order complaints whose comment contains any of ``words``.

    A complaint is a review tagged both photo and courier, or one tagged refund with a poor rating.
    """
    is_complaint = contains_all("tags", ["photo", "courier"]) | (
        contains_all("tags", ["refund"]) & in_range("rating", high=POOR_RATING)
    )
    is_open = one_of("status", OPEN_STATUSES) & all_not_null("order_id")
    reviews = read_table(spark, input_dir, "feedback_docs")
    complaints = reviews.filter(
        is_open & is_complaint & contains_any("comment_text", words)
    )
    output_columns = ["customer_id", "order_id", "rating", "feedback_date"]
    latest_complaints = top_rows(
        complaints,
        [desc_nulls_last("feedback_date"), "feedback_id"],
        count,
        "result_rank",
    )
    return latest_complaints.select("feedback_id", "result_rank", *output_columns)
