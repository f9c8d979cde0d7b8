"""Small synthetic corpora for tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from granary.session import small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "Ünïcode wörds 😀 İK",
    "nul\x00byte \x1f",
    "y" * 70_000,
]

# Column names that the operators use internally.
CLASHING_NAMES = "doc row key set size count node label score spans hits pattern draw views findings row_hash".split()

_TO_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER_CASE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def generate_text(rng: random.Random, words: int, vocab_size: int = 2000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(words))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a three-partition DataFrame from the texts, with sequential IDs from 0 unless ``ids`` is provided."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return small_table(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def smallest_connected(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
