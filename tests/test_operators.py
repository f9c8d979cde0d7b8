"""Test operators against numpy, pandas or plain Python, with input spread over many partitions."""

import math
import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from granary.operators import joins, profiling, quality, reshape, scaling, schema, steps
from granary.operators.combine import union_by_name
from granary.operators.dedup import remove_duplicates
from granary.operators.graph import (
    connected_components,
    build_edges_from_shared_keys,
    walk_chains,
)
from granary.operators.missing import fill_gaps, handle_missing
from granary.operators.ordering import with_next_value, with_row_number
from granary.operators.quantiles import exact_quantiles
from granary.operators.validation import split_by_rules, validation_report
from granary.session import small_table
from tests.support import as_tuples, assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def table(spark):
    return lambda rows, columns: small_table(spark, list(rows), columns)


@pytest.mark.parametrize(
    ("keys", "keep", "survivors"),
    [
        (["key"], "first", [1, 3, 5]),
        (["key"], "last", [2, 4, 5]),
        (["key"], "none", [5]),
    ],
)
def test_remove_duplicates_treats_null_keys_as_equal(table, keys, keep, survivors):
    df = table(
        [(2, "a"), (1, "a"), (3, None), (4, None), (5, "b")], "id int, key string"
    )
    assert (
        sorted(row.id for row in remove_duplicates(df, keys, keep, ["id"]).collect())
        == survivors
    )


def test_full_row_deduplication_does_not_require_ordering(table):
    df = table([(1, None), (1, None), (2, None)], "id int, key string")
    assert_same_rows(remove_duplicates(df), [(1, None), (2, None)])
    assert_same_rows(remove_duplicates(df, keep="none"), [(2, None)])
    with pytest.raises(ValueError, match="needs an order"):
        remove_duplicates(df, ["key"])


@pytest.mark.parametrize(
    ("interpolation", "method"),
    [
        ("linear", "linear"),
        ("lower", "lower"),
        ("higher", "higher"),
        ("discrete", "inverted_cdf"),
    ],
)
def test_exact_quantiles_match_numpy(table, interpolation, method):
    rng = random.Random(1)
    probabilities = [0, 0.25, 0.5, 0.875, 1]
    groups = {
        "hot": [float(rng.randrange(90)) for _ in range(400)],
        None: [5.0],
        "pair": [1.0, 4.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    quantiles = {
        f"q{index}": probability for index, probability in enumerate(probabilities)
    }
    result = exact_quantiles(
        table(rows, "key string, x double"), "x", quantiles, ["key"], interpolation
    )
    expected = [
        (key, *np.quantile(values, probabilities, method=method).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(result, expected)


def test_row_numbers_are_consecutive_across_partitions(table):
    rows = [("hot" if number % 5 else None, number) for number in range(300)]
    df = table(rows, "key string, number int").repartition(5)
    counts = Counter()
    assert_same_rows(
        with_row_number(df, [desc("number")], "place"),
        [(*row, 300 - row[1]) for row in rows],
    )
    expected = [
        (key, number, counts.update([key]) or counts[key]) for key, number in rows
    ]
    assert_same_rows(with_row_number(df, ["number"], "place", ["key"]), expected)


def test_with_next_value_crosses_partitions_and_preserves_nulls(table):
    values = {
        number: None if number % 3 == 0 else number
        for number in [*range(40), 77, 95, 96]
    }
    df = table(
        [(key, *item) for key in ("a", None) for item in values.items()],
        "key string, number int, value int",
    )
    result = with_next_value(df, ["key"], ["number"], "value", "following")
    expected = list(zip(values, [*list(values.values())[1:], None], strict=True))
    assert_same_rows(result.select("number", "following"), expected * 2)


def test_fill_gaps_matches_pandas_when_gaps_span_partitions(table):
    series = pd.Series({20: 1.0, 21: -3.0, 150: 8.0, 170: 2.0}).reindex(range(200))
    expected = pd.concat(
        [series, series.ffill(), series.bfill(), series.interpolate()], axis=1
    )
    rows = [
        (n**2, *(None if math.isnan(x) else x for x in values))
        for n, *values in expected.itertuples()
    ]
    assert_same_rows(
        fill_gaps(table([row[:2] for row in rows], "id int, x double"), "x", ["id"]),
        rows,
    )


def test_handle_missing_applies_per_column_strategies(table):
    rows = [
        (1, math.nan, "a", 7, None, None),
        (2, 2.0, None, 3, None, None),
        (3, 4.0, "c", None, None, 1),
    ]
    df = table(rows, "id int, x double, word string, tied int, unknown int, count int")
    strategies = {
        "x": "mean",
        "word": "bfill",
        "tied": "mode",
        "unknown": "median",
        "count": "constant:0",
    }
    expected = [
        (1, 3.0, "a", 7, None, 0),
        (2, 2.0, "c", 3, None, 0),
        (3, 4.0, "c", 3, None, 1),
    ]
    assert_same_rows(handle_missing(df, strategies, ["id"]), expected)


@pytest.mark.parametrize(
    "strategies", [{"x": "guess"}, {"absent": "mean"}, {"x": "ffill"}]
)
def test_handle_missing_raises_on_invalid_strategy(table, strategies):
    with pytest.raises(ValueError):
        handle_missing(table([(1,)], "x int"), strategies)


def test_constant_column_has_no_outliers_and_scales_to_null(table):
    df = table([(0.1,)] * 30 + [(None,)], "x double").repartition(7)
    assert_same_rows(scaling.remove_outliers_z_score(df, "x"), [(0.1, None)] * 30)
    assert_same_rows(scaling.remove_outliers_iqr(df, "x"), [(0.1, 0.1, 0.1)] * 30)
    assert_same_rows(scaling.scale_min_max(df, "x"), [(None,)] * 31)


def test_lookup_joins_do_not_duplicate_rows_or_match_null_keys(table):
    df = table([(1, "a"), (2, None), (3, "c"), (None, "d")], "key int, value string")
    lookup_df = table([(1, "a"), (2, "b"), (None, "x")], "key int, value string")
    assert_same_rows(
        joins.semi_join(df, lookup_df.union(lookup_df), ["key"]), [(1, "a"), (2, None)]
    )
    assert_same_rows(joins.anti_join(df, lookup_df, ["key"]), [(3, "c"), (None, "d")])
    assert_same_rows(
        joins.find_changed_rows(df, lookup_df, ["key"], ["value"]), [(2, None)]
    )


def test_as_of_join_includes_effective_date(table):
    history_df = table(
        [(1, date(2025, 1, 2), "a"), (1, date(2025, 1, 4), None)],
        "key int, since date, value string",
    )
    df = table(
        [(1, date(2025, 1, day)) for day in range(1, 6)] + [(1, None)],
        "key int, day date",
    )
    joined = joins.as_of_join(df, history_df, "key", "day", "since").select(
        F.day("day"), F.day("since"), "value"
    )
    assert_same_rows(
        joined,
        [
            (None, None, None),
            (1, None, None),
            (2, 2, "a"),
            (3, 2, "a"),
            (4, 4, None),
            (5, 4, None),
        ],
    )


def test_aggregate_skips_null_keys_and_sums_all_null_group_to_zero(table):
    df = table(
        [("a", 1), ("a", 2), ("a", 2), ("a", 9), ("b", None), (None, 5)],
        "key string, x int",
    )
    result = reshape.aggregate(df, ["key"], {"x": ["sum", "median", "nunique"]})
    assert result.columns == ["key", "x_sum", "x_median", "x_nunique"]
    assert_same_rows(result, [("a", 14, 2, 3), ("b", 0, None, 0)])


def test_pivot_table_infers_output_columns(table):
    df = table(
        [(1, "a.b", 2), (1, "a.b", 4), (2, "c", 1), (2, None, 9)],
        "key int, heading string, x int",
    )
    pivoted = reshape.pivot_table(df, ["key"], "heading", "x", "mean")
    assert pivoted.columns == ["key", "a.b", "c"]
    assert_same_rows(pivoted, [(1, 3.0, 0.0), (2, 0.0, 1.0)])


def test_convert_types_sets_invalid_values_to_null(table):
    rows = [
        (" 4.0", 2.0, "1e2", "TRUE", "01.02.2024", "2024-02-01", 5),
        ("x", 2.5, "x", "x", "x", "x", None),
    ]
    df = table(
        rows, "a string, b double, c string, d string, e string, f string, g int"
    )
    target_types = dict(
        zip(
            "abcdefg",
            ["int", "int", "float", "bool", "date", "datetime", "str"],
            strict=True,
        )
    )
    expected = [
        (4, 2, 100.0, True, date(2024, 2, 1), datetime(2024, 2, 1), "5"),
        (None,) * 7,
    ]
    assert_same_rows(schema.convert_types(df, target_types), expected)


def test_check_schema_and_conform_to_schema(table):
    df = table([(1, "x", "y")], "id int, old string, extra string")
    findings = schema.check_schema(df, ["id", "new"], {"id": "bigint", "old": "string"})
    assert [finding[:2] for finding in findings] == [
        ("error", "new"),
        ("warning", "id"),
    ]
    assert_same_rows(
        schema.conform_to_schema(
            df, "new string, id bigint, absent date", {"old": "new"}
        ),
        [("x", 1, None)],
    )


def test_union_by_name_widens_conflicting_types(table):
    left_df = table([(1, 2)], "id int, x int")
    right_df = table([(0.5, "k", "n")], "x double, id string, note string")
    merged = union_by_name([left_df, right_df])
    assert_same_rows(merged, [("1", 2.0, None), ("k", 0.5, "n")])


def test_pandas_steps_compose_in_pipeline(table):
    pipeline = [
        steps.pandas_column_step("twice", lambda x: x * 2, ["x"], "int"),
        steps.pandas_table_step(
            lambda batch: batch.loc[batch.index.repeat(batch["x"])], "x int, twice int"
        ),
        steps.rule_step("is_large", lambda df: when(df["x"] > 1, True)),
    ]
    assert_same_rows(
        steps.run_steps(table([(0,), (1,), (2,)], "x int"), pipeline),
        [(1, 2, False), *[(2, 4, True)] * 2],
    )


def test_null_rule_result_fails_validation(table):
    df = table([(1,), (2,), (-1,), (None,)], "x int")
    rules = {"positive": col("x") > 0, "odd": col("x") % 2 != 0}
    accepted, rejected = split_by_rules(df, rules)
    assert_same_rows(accepted, [(1,)])
    assert_same_rows(rejected, [(2, "odd"), (-1, "positive"), (None, "positive,odd")])
    assert_same_rows(
        validation_report(df, rules),
        [("positive", 2, 2, 0.5), ("odd", 2, 2, 0.5), ("all", 1, 3, 0.25)],
    )


def test_table_level_profiling_and_quality_metrics(table):
    noon = datetime(2025, 1, 1, 12)
    df = table([(1, noon), (1, noon), (3, None), (7, None)], "x int, at timestamp_ntz")
    assert_same_rows(
        profiling.summary_statistics(df, "x"),
        [(4, 4, 12, 3.0, 1, 7, 6, math.sqrt(6), 3)],
    )
    assert_same_rows(
        df.agg(quality.report_score(df.columns, col("x") > 0)),
        [((0.75 + 0.75 + 1) / 3,)],
    )
    assert_same_rows(
        quality.cleaning_summary(df, df.limit(1), ["x"]), [(4, 1, 3, 1, 2)]
    )
    [(*description, size)] = as_tuples(
        profiling.describe_table(df, "at", datetime(2025, 1, 1, 13, 30))
    )
    assert description == [4, 2, noon, 1.5] and size > 0


def test_hot_key_produces_linear_edge_count(spark):
    nodes = spark.range(3000).withColumn("key", lit("placeholder"))
    assert (
        build_edges_from_shared_keys(nodes, "id", ["key"]).filter("a <> b").count()
        == 2999
    )


def test_connected_components_handles_long_chains_and_cycles(spark, table):
    edges = [(n, n + 1) for n in range(299)] + [
        (301, 302),
        (302, 303),
        (303, 301),
        (304, 304),
    ]
    components = connected_components(
        spark.range(305), "id", table(edges, "a bigint, b bigint")
    )
    expected = [(n, 0, 300) for n in range(300)] + [
        (n, 301, 3) for n in (301, 302, 303)
    ]
    assert_same_rows(components, [*expected, (300, 300, 1), (304, 304, 1)])


def test_walk_chains_stops_at_cycles_and_dangling_links(table):
    long_chain = [(n, n + 1 if n < 37 else 5, n == 1, 2) for n in range(1, 38)]
    edge_cases = [(100, 100, True, 1), (200, 999, True, 1), (300, 3, False, 1)]
    links = table(
        long_chain + edge_cases, "id int, next int, is_first boolean, size int"
    )
    result = walk_chains(links, "id", "next", col("is_first"), "size").select(
        "id", "step", "weight_so_far"
    )
    assert_same_rows(
        result, [(n, n, 2 * n) for n in range(1, 38)] + [(100, 1, 1), (200, 1, 1)]
    )
