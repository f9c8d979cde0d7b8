"""Rank integer ids within their group using compressed bitmaps instead of sorting the rows.

Each group's ids are stored as a bitmap, split into *containers* of 64 words of 64 bits. A container stores only its
non-zero words, a ``summary`` bitmask marking which words are present, and a directory with the cumulative popcount
before each word. A rank is the container's row offset, plus a directory entry, plus a popcount within the word.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    asc_nulls_last,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count,
    lit,
    map_from_arrays,
    nvl,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from granary.operators.joins import lookup
from granary.session import checkpoint_with_metric

_WORD_BITS = 6

# Each running sum covers at most 2**16 containers. Wider id ranges add levels to the directory.
_DIRECTORY_BITS = 16


def slot_map_to_array(slot_map: Column) -> Column:
    """Convert a map keyed by slots 0, 1, 2, ... to an array of its values in slot order."""
    return transform(sequence(lit(0), size(slot_map) - 1), lambda slot: slot_map[slot])


def _shift_to_bit_position(bits: int, bit_index: Column) -> Column:
    """Shift ``bits`` left by ``bit_index`` modulo 64, treating a null index as 0."""
    return call_function(
        "shiftleft",
        lit(bits).cast("bigint"),
        nvl(bit_index.bitwiseAND(63), lit(0)).cast("int"),
    )


def _has_bit(word: Column, bit_index: Column) -> Column:
    return word.bitwiseAND(_shift_to_bit_position(1, bit_index)) != 0


def _count_bits_below(word: Column, bit_index: Column) -> Column:
    return bit_count(
        word.bitwiseAND(bitwise_not(_shift_to_bit_position(-1, bit_index)))
    )


def _containers(rows: DataFrame) -> DataFrame:
    """Build the bitmap containers. Each task sets the bits for its rows, and partial words are merged by bitwise OR."""
    words_df = rows.groupBy("group", shiftright("id", _WORD_BITS).alias("word")).agg(
        bit_or(_shift_to_bit_position(1, col("id"))).alias("bits"),
        count("*").alias("rows"),
    )
    word_entry = struct(
        "word", "bits", (col("rows") - bit_count("bits")).alias("repeats")
    )
    containers_df = words_df.groupBy(
        "group", shiftright("word", _WORD_BITS).alias("container")
    ).agg(
        bit_or(_shift_to_bit_position(1, col("word"))).alias("summary"),
        collect_list(word_entry).alias("words"),
    )

    def count_rows(word_entries: Column) -> Column:
        zero = lit(0).cast("bigint")
        return aggregate(
            word_entries,
            zero,
            lambda acc, word: acc + bit_count(word["bits"]) + word["repeats"],
        )

    slots = transform(
        "words", lambda word: _count_bits_below(col("summary"), word["word"])
    )
    directory = transform(
        "words", lambda _, slot: count_rows(F.slice("words", 1, slot))
    )
    return (
        containers_df.withColumn("words", map_from_arrays(slots, "words"))
        .withColumn("words", slot_map_to_array(col("words")))
        .withColumns({"directory": directory, "rows": count_rows(col("words"))})
        .select(
            "group",
            "container",
            "summary",
            "words.bits",
            "words.repeats",
            "directory",
            "rows",
        )
    )


def _with_row_offsets(counts_df: DataFrame, container_span: int) -> DataFrame:
    """Add each container's row offset within its group (``before``) and the group's total row count (``size``).

    ``container_span`` is the maximum difference between two container ids.
    """
    is_top_level = container_span >> _DIRECTORY_BITS == 0
    counts_df = counts_df.withColumn(
        "parent", lit(0) if is_top_level else shiftright("container", _DIRECTORY_BITS)
    )
    parent_window = Window.partitionBy("group", "parent")
    row_offset = F.sum("rows").over(
        parent_window.orderBy(asc_nulls_last("container"))
    ) - col("rows")
    if is_top_level:
        return counts_df.withColumns(
            {"before": row_offset, "size": F.sum("rows").over(parent_window)}
        ).drop("parent")
    totals_df = counts_df.groupBy("group", col("parent").alias("container")).agg(
        F.sum("rows").alias("rows")
    )
    parents_df = _with_row_offsets(totals_df, container_span >> _DIRECTORY_BITS).select(
        "group", "container", "before", "size"
    )
    joined_df = lookup(
        counts_df.withColumn("before", row_offset),
        parents_df.toDF("group", "parent", "parent_before", "size"),
        ["group", "parent"],
        match_nulls=True,
    )
    return joined_df.withColumn("before", col("before") + col("parent_before")).drop(
        "parent", "parent_before"
    )


class RankIndex:
    """Bitmap index over rows with a ``group`` and a 64-bit ``id``. Null is a valid group, and null ids rank last.

    ``id_span`` is the maximum difference between two ids. A bitmap cannot represent duplicate ids, so each word
    also stores a duplicate count; ``has_repeats`` indicates whether any duplicates exist.
    """

    def __init__(self, rows: DataFrame, id_span: int) -> None:
        containers_df = _with_row_offsets(_containers(rows), id_span >> 2 * _WORD_BITS)
        self._containers, max_duplicates = checkpoint_with_metric(
            containers_df, F.max(array_max("repeats"))
        )
        self.has_repeats = bool(max_duplicates)

    def ranks(self, rows: DataFrame) -> DataFrame:
        """Add the zero-based ``position`` of each row's id within its group, and the group's ``size``.

        The position is null for ids missing from the index. If a word contains duplicate ids, only the position
        of its first row is known, so all rows in that word get that position and are flagged ``is_crowded``.
        """
        word_index = shiftright("id", _WORD_BITS)
        container = col("held")
        containers_df = self._containers.select(
            "group", "container", struct("*").alias("held")
        )
        probe_df = rows.withColumn("container", shiftright(word_index, _WORD_BITS))
        slot = when(
            _has_bit(container["summary"], word_index),
            _count_bits_below(container["summary"], word_index),
        )
        bits = container["bits"][slot]
        has_duplicates = container["repeats"][slot] > 0
        rank_in_word = when(has_duplicates, 0).otherwise(
            _count_bits_below(bits, col("id"))
        )
        position = when(
            _has_bit(bits, col("id")),
            container["before"] + container["directory"][slot] + rank_in_word,
        )
        return lookup(
            probe_df, containers_df, ["group", "container"], match_nulls=True
        ).select(
            *rows.columns,
            position.alias("position"),
            "held.size",
            has_duplicates.alias("is_crowded")
        )
