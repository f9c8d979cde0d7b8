"""The calendar and time-of-day dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    floor,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from granary.functions.columns import first_matching_label
from granary.functions.dates import date_key

# First and last hour of each part of the day; the remaining hours are Night.
DAY_PARTS = {"Morning": (6, 11), "Afternoon": (12, 17), "Evening": (18, 22)}
BUSINESS_HOURS = (9, 18)

SUNDAY, SATURDAY = 0, 6


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build one row per day in the inclusive date range. Weeks are ISO weeks; the fiscal year is the calendar year."""
    day = col("full_date")
    weekday = dayofweek(day) - 1
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days.select(
        date_add(lit(start_date), col("id").cast("int")).alias("full_date")
    ).select(
        date_key(day).alias("date_key"),
        day,
        weekday.alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        dayofmonth(day).alias("day_of_month"),
        dayofyear(day).alias("day_of_year"),
        weekofyear(day).alias("week_of_year"),
        month(day).alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        quarter(day).alias("quarter"),
        year(day).alias("year"),
        weekday.isin(SUNDAY, SATURDAY).alias("is_weekend"),
        lit(False).alias("is_holiday"),
        year(day).alias("fiscal_year"),
        quarter(day).alias("fiscal_quarter"),
    )


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per minute of the day, keyed by 100 * hour + minute."""
    hour = floor(col("id") / 60).cast("int")
    minute = (col("id") % 60).cast("int")
    part_of_day = first_matching_label(
        {part: hour.between(*hours) for part, hours in DAY_PARTS.items()}, "Night"
    )
    return spark.range(24 * 60, numPartitions=1).select(
        (hour * 100 + minute).alias("time_key"),
        hour.alias("hour"),
        minute.alias("minute"),
        part_of_day.alias("time_of_day"),
        hour.between(*BUSINESS_HOURS).alias("is_business_hours"),
    )
