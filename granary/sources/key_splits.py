"""Partition a database table into key ranges with roughly equal row counts, using only portable SQL.

A single outlier key skews equal-width ranges. Instead, this module queries a histogram of the key, then refines only
the buckets that contain a target quantile. The database returns only aggregates and never sorts the rows.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate, pairwise
from typing import NamedTuple

Key = int | float | Decimal | date | datetime

# Split a bucket this many ways per quantile it contains, until it holds at most this fraction of a range's rows.
_CUT_POINT_COUNT = 16
_TOLERANCE = 1 / 8

_MAX_HISTOGRAMS = 12


class _Bucket(NamedTuple):
    lowest: Key
    highest: Key
    rows: int


def to_sql_literal(value: Key) -> str:
    """Format a key as a SQL literal. Dates and timestamps use the JDBC escape syntax, which every driver supports."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ')}'}}"
    if isinstance(value, date):
        return f"{{d '{value}'}}"
    if isinstance(value, int | float | Decimal):
        return f"{value:f}" if isinstance(value, Decimal) else repr(value)
    raise ValueError(
        f"Rows can be divided by a number, date or time, but not by a {type(value).__name__}"
    )


def _build_bucket_index_sql(
    column: str, cut_points: Sequence[Key], offset: int = 0
) -> str:
    """Build a SQL expression that finds the column's bucket index by binary search over the cut points."""
    if not cut_points:
        return str(offset)
    middle = len(cut_points) // 2
    lower_sql = _build_bucket_index_sql(column, cut_points[:middle], offset)
    upper_sql = _build_bucket_index_sql(
        column, cut_points[middle + 1 :], offset + middle + 1
    )
    return f"CASE WHEN {column} < {to_sql_literal(cut_points[middle])} THEN {lower_sql} ELSE {upper_sql} END"


def _compute_cut_points(bucket: _Bucket, count: int) -> set[Key]:
    width = bucket.highest - bucket.lowest
    offsets = (
        width * i // count if isinstance(width, int) else width / count * i
        for i in range(count)
    )
    return {bucket.highest, *(bucket.lowest + offset for offset in offsets)}


def build_partition_predicates(
    run_query: Callable[[str], Iterable[Sequence]],
    table: str,
    column: str,
    n_partitions: int,
    where: str = "1 = 1",
) -> list[str]:
    """Build at most ``n_partitions`` SQL predicates such that every row matching ``where`` satisfies exactly one.

    ``run_query`` executes a statement in the database and returns its small result set. Rows with the same key stay in
    one partition. Null keys get their own partition if there are many, and otherwise go in the first.
    """
    ((min_key, max_key, n_non_null, n_rows),) = run_query(
        f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest, COUNT({column}) AS n_keys, COUNT(*) AS n_rows "
        f"FROM {table} WHERE {where}"
    )
    if not n_non_null or n_partitions < 2:
        return [where]
    to_sql_literal(min_key)
    has_null_partition = 2 * n_partitions * (n_rows - n_non_null) > n_rows
    buckets, n_ranges = [
        _Bucket(min_key, max_key, int(n_non_null))
    ], n_partitions - has_null_partition
    for histograms_left in range(_MAX_HISTOGRAMS, -1, -1):
        cumulative_rows = list(accumulate(bucket.rows for bucket in buckets))
        ranks = (
            [cumulative_rows[-1] * i / n_ranges for i in range(1, n_ranges)]
            if buckets
            else []
        )
        bucket_indices = [bisect_right(cumulative_rows, rank) for rank in ranks]
        splittable = {
            i for i in bucket_indices if buckets[i].lowest < buckets[i].highest
        }
        oversized = {
            i
            for i in splittable
            if buckets[i].rows * n_ranges > _TOLERANCE * cumulative_rows[-1]
        }
        if not oversized or not histograms_left:
            break
        cut_points = {
            bucket.lowest for i in bucket_indices for bucket in buckets[i : i + 2]
        }
        cut_points = cut_points.union(
            *(
                _compute_cut_points(
                    buckets[i], _CUT_POINT_COUNT * bucket_indices.count(i)
                )
                for i in oversized
            )
        )
        histogram = run_query(
            "SELECT MIN(split_key) AS lowest, MAX(split_key) AS highest, COUNT(*) AS n_rows FROM "
            f"(SELECT {column} AS split_key, {_build_bucket_index_sql(column, sorted(cut_points))} AS cell_no FROM {table} "
            f"WHERE ({where}) AND {column} IS NOT NULL) numbered GROUP BY cell_no"
        )
        buckets = sorted(
            _Bucket(min_key, max_key, int(row_count))
            for min_key, max_key, row_count in histogram
        )

    # Start each range at the bucket boundary nearest to its quantile.
    start_indices = {
        i + (cumulative_rows[i] - rank < buckets[i].rows / 2)
        for i, rank in zip(bucket_indices, ranks, strict=True)
    }
    boundaries = [
        to_sql_literal(buckets[i].lowest)
        for i in sorted(start_indices - {0, len(buckets)})
    ]
    predicates = [
        " AND ".join(
            [
                f"{column} >= {low}" if low else f"{column} IS NOT NULL",
                *[f"{column} < {high}"] * bool(high),
            ]
        )
        for low, high in pairwise([None, *boundaries, None])
    ]
    predicates[:1] = (
        [f"{column} IS NULL", predicates[0]]
        if has_null_partition
        else [f"{column} IS NULL OR {predicates[0]}"]
    )
    return [f"({where}) AND ({predicate})" for predicate in predicates]
