"""Standalone cleaning jobs for raw files: deduplication, imputation, outlier removal and text standardization."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from granary.functions.numbers import to_money
from granary.functions.text import standardize, strip
from granary.jobs import job
from granary.operators.dedup import add_dedup_flags
from granary.operators.missing import fill_gaps, handle_missing
from granary.operators.reshape import merge_columns, split_column
from granary.operators.scaling import remove_outliers_iqr, remove_outliers_z_score
from granary.session import repartition_for_parallelism
from granary.sources.tables import read_table

ORDER_NULL_STRATEGIES = {
    "amount": "mean",
    "customer_id": "drop",
    "price": "median",
    "quantity": "mode",
    "status": "constant:unknown",
}

NAME_TRANSFORMS = {
    "name_upper": ("strip", "uppercase"),
    "name_compact": ("lowercase", "remove_whitespace"),
    "name_ascii": ("remove_special",),
}


@job
def dedup_keep_modes(
    spark: SparkSession, input_dir: str, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Flag the raw orders retained by each deduplication mode: keep first, last, none, or full-row distinct."""
    flagged = add_dedup_flags(
        read_table(spark, input_dir, "orders_raw"), keys, "row_id"
    )
    return flagged.select(
        "row_id", *keys, "keep_first", "keep_last", "keep_unique", "keep_distinct"
    )


@job
def impute_missing_values(
    spark: SparkSession,
    input_dir: str,
    strategies: Mapping[str, str] = ORDER_NULL_STRATEGIES,
) -> DataFrame:
    """Impute or drop missing values in the raw orders using per-column strategies.

    Strategy order matters: rows dropped by one strategy are excluded from the statistics of later ones.
    """
    orders = handle_missing(
        read_table(spark, input_dir, "orders_raw"), strategies, order=["row_id"]
    )
    ordered_columns = sorted(
        strategies, key=lambda column: strategies[column] != "drop"
    )
    return orders.select("row_id", *ordered_columns)


@job
def fill_ordered_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing raw order amounts in file order by forward fill, backward fill and linear interpolation."""
    amounts = read_table(spark, input_dir, "orders_raw").select(
        "row_id", to_money("amount").alias("amount")
    )
    return fill_gaps(amounts, "amount", ["row_id"]).drop("amount")


@job
def outliers_iqr(
    spark: SparkSession, input_dir: str, threshold: float = 1.5
) -> DataFrame:
    """Keep the raw orders whose amount lies within ``threshold`` interquartile ranges of the quartiles."""
    inliers = remove_outliers_iqr(
        read_table(spark, input_dir, "orders_raw"), "amount", threshold
    )
    fences = [col(name).cast("double") for name in ("lower_fence", "upper_fence")]
    return inliers.select(
        "row_id", "order_id", to_money("amount").alias("amount"), *fences
    )


@job
def outliers_zscore(
    spark: SparkSession, input_dir: str, threshold: float = 1.5
) -> DataFrame:
    """Keep the raw orders whose amount lies within ``threshold`` standard deviations of the mean."""
    inliers = remove_outliers_z_score(
        read_table(spark, input_dir, "orders_raw"), "amount", threshold
    )
    return inliers.select(
        "row_id", "order_id", to_money("amount").alias("amount"), "z_score"
    )


@job
def standardize_customer_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive customer name variants for search and display: standardized, split, and concatenated with the city."""
    name_variants = {
        name: standardize("full_name", steps) for name, steps in NAME_TRANSFORMS.items()
    }
    name_parts = ["first_part", "second_part"]
    return (
        repartition_for_parallelism(read_table(spark, input_dir, "customers_raw"))
        .withColumns({**name_variants, "stripped_name": strip("full_name")})
        .transform(split_column, "stripped_name", " ", name_parts)
        .transform(merge_columns, ["full_name", "city"], "label", ", ")
        .select("row_id", *name_variants, *name_parts, "label")
    )
