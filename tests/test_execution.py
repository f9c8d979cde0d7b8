"""Tests for job execution: physical plans, session configuration and the CLI."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id, when

from granary import cli
from granary.jobs import get_all_jobs
from granary.operators.groups import top_per_group, with_group_aggregates
from granary.operators.joins import broadcast_if_small, lookup, semi_join_by_id_range
from granary.operators.ordering import with_row_number
from granary.plans.extraction.files import legacy_csv_scan
from granary.plans.reports.orders import kpi_trailing_totals
from granary.plans.reports.sales import revenue_by_city
from granary.session import default_settings, get_shared_dir
from granary.sources.documents import with_document
from granary.sources.tables import read_table
from granary.statements import load_statement
from tests.support import assert_matches_sql, final_plan

# Lower the thresholds so that Spark treats a few megabytes as a large table.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32KB",
}


@pytest.fixture
def hot_rows(spark, data_sets):
    """Return a skewed DataFrame in which a third of the rows share one key. It belongs to a caller-created session
    that has automatic broadcast joins disabled and has already run a job."""
    session = spark.newSession()
    for key, value in LARGE_INPUT_CONF.items():
        session.conf.set(key, value)
    kpi_trailing_totals(session, data_sets["sf0.001"])
    id_col = col("id")
    key = when(id_col % 3 > 0, id_col % 1000).otherwise(-1)
    return session.range(90_000, numPartitions=16).withColumn("key", key)


def test_lookup_against_aggregate_uses_skew_join(hot_rows):
    joined_df = lookup(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    assert "skew=true" in final_plan(joined_df.agg(F.sum("id"), F.sum("count")))


@pytest.mark.parametrize(
    ("max_bytes", "strategy"), [(2**20, "BroadcastHashJoin"), (2**10, "skew=true")]
)
def test_table_is_broadcast_only_if_measured_size_is_within_threshold(
    hot_rows, max_bytes, strategy
):
    joined_df = lookup(
        hot_rows,
        broadcast_if_small(hot_rows.groupBy("key").count(), max_bytes),
        ["key"],
    )
    assert strategy in final_plan(joined_df.agg(F.sum("id"), F.sum("count")))


def test_group_aggregates_distribute_skewed_group_across_partitions(hot_rows):
    counted_df = with_group_aggregates(hot_rows, ["key"], {"size": count("*")}, ["id"])
    by_partition = counted_df.groupBy(spark_partition_id())
    partition_stats = by_partition.agg(
        count("*").alias("rows"), F.max("size").alias("size")
    ).collect()
    assert max(stats.rows for stats in partition_stats) < 90_000 / 6
    assert {stats.size for stats in partition_stats} == {30_000}


def test_top_per_group_applies_partial_limit_before_shuffle(hot_rows):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        final_plan(top_per_group(hot_rows, ["key"], ["id"], 2, "rank")),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_sets):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        orders_plan = final_plan(kpi_trailing_totals(spark, data_sets["sf0.001"]))
        files_plan = final_plan(legacy_csv_scan(spark, data_sets["sf0.001"]))
    assert (
        re.search(r"PushedFilters: .*In\(status", orders_plan)
        and "shipping_address" not in orders_plan
    )
    assert "StringStartsWith(file_path,legacy/)" in files_plan


def test_semi_join_pushes_id_range_down_to_scan(spark, data_sets):
    items = read_table(spark, data_sets["sf0.001"], "order_items")
    orders = spark.range(5, 10).toDF("order_id")
    assert "GreaterThanOrEqual(order_id,5)" in final_plan(
        semi_join_by_id_range(items, orders, "order_id")
    )
    assert semi_join_by_id_range(items, orders.limit(0), "order_id").isEmpty()


def test_star_schema_report_uses_only_equi_joins_and_no_python_udfs(spark, data_sets):
    plan = final_plan(revenue_by_city(spark, data_sets["sf0.001"]))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_json_document_is_parsed_once(spark):
    documents_df = with_document(spark.range(3), col("id").cast("string"), "problem")
    plan = final_plan(documents_df.filter("document IS NOT NULL AND problem IS NULL"))
    assert plan.count("parseJson(concat([, _text") == 1 and not re.search(
        "Python|Arrow", plan
    )


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_stable_after_shuffle_file_loss(spark):
    numbered_df = with_row_number(
        spark.range(5000).repartition(4), [desc("id")], "place"
    )
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert numbered_df.filter("id + place = 5000").count() == 5000


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_preserve_session_config_and_are_unset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.pivotMaxValues": "3"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.pivotMaxValues") == "3"
    assert spark.conf.get("spark.sql.pivotMaxValues", None) is None


def test_cli_runs_job(spark, data_sets, tmp_path, capsys):
    input_dir = data_sets["sf0.001"]
    output_path = str(tmp_path / "result")
    cli.main(["rating_distribution", input_dir, "--save", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path),
        input_dir,
        load_statement("rating_distribution"),
    )
    cli.main(
        [
            "pivot_product_status",
            input_dir,
            "--statuses",
            "pending",
            "shipped",
            "--show",
            "1",
        ]
    )
    assert re.search(r"product_id\|\s*pending\|\s*shipped\|\n", capsys.readouterr().out)


def test_cli_help_shows_docstring_summary_for_every_job(capsys):
    parser = cli.build_parser()
    for name, job in get_all_jobs().items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.partition("\n")[0] in capsys.readouterr().out
