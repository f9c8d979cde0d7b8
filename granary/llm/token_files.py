"""Store token ids in ORC files that training jobs can read in parallel or look up by document.

A token directory holds two ORC tables. ``documents`` has one row per document, sorted by ``doc_id`` within and across
its files (*shards*) by default. Ids and lengths use ORC's integer run-length encoding. Each stripe can be read by a
separate task; its statistics, row index and Bloom filter on ``doc_id`` let a lookup skip all other stripes and row
groups. ``shards`` records each shard's start offset in the global token stream. It is written last, so its presence
marks the directory as complete.
"""

import math
import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from granary.llm.batches import to_list_array, release_memory, split_batches
from granary.llm.corpus import sanitized_text

# Target bytes of text per shuffle bucket. A seeded shuffle spreads the duplicates of a row within one bucket.
_PILE_BYTES = 2**24

_DOCUMENTS_SCHEMA = "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, token_ids array<int>"
_SHARDS_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint, start bigint"

_BATCH_BYTES = 6 * 2**20
_MAX_KNOWN_WORDS = 2**20
_WORDS_PER_CALL = 2048
_WORDS_PER_LINE = 32

# Matches words whose byte length is unchanged by lowercasing and Unicode composition.
_PLAIN_WORD = "^[!-~À-ÿ]+$"

# Synthetic text used to detect tokenizers that preserve whitespace.
_TOKENIZER_PROBE_TEXT = "One two,\tthree\n\n four's  5 é"


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout settings: text bytes per shard, stripe and row group sizes, and Bloom filter false positive rate."""

    shard_bytes: int = 128 * 2**20
    stripe_bytes: int = 16 * 2**20
    row_group_rows: int = 1000
    false_positives: float = 0.01

    def options(self) -> dict[str, str]:
        """Return the options for Spark's ORC writer. Format 0.12 enables version 2 of the run-length encoding."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(min(self.row_group_rows, 10_000)),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.row_group_rows),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.false_positives),
        }


class _TextEncoder:
    """Encode a batch of texts into a flat array of token ids and a token count per text."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(
            map(len, ids), np.int64
        )


class _WordEncoder:
    """Like ``_TextEncoder``, for tokenizers that drop whitespace. Caching ids by word makes it several times faster."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._known = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.int32())}
        ).empty_table()
        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token.removesuffix(suffix)) for token in vocabulary
        ]

    def _encode_apart(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(np.array(encoding.ids, np.int32), lengths)

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words as joined lines, which is twice as fast. Recover word boundaries from token lengths."""
        lines = pa.ListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_LINE), len(words)], words
        )
        encodings = self._tokenizer.encode_batch_fast(
            pc.binary_join(lines, " ").to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        token_ends = np.append(0, np.cumsum(self._token_bytes[ids]))
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        boundaries = np.searchsorted(token_ends, word_ends)
        if (
            token_ends[-1] != word_ends[-1]
            or (token_ends[boundaries] != word_ends).any()
        ):
            return self._encode_apart(words)
        return to_list_array(ids, np.diff(boundaries, prepend=0))

    def _encode(self, words: pa.Array) -> pa.ListArray:
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD))
        parts = [pa.array([], pa.list_(pa.int32()))]
        for mask, encode in (
            (~is_plain, self._encode_apart),
            (is_plain, self._encode_together),
        ):
            group = words.filter(mask)
            parts += [
                encode(group[i : i + _WORDS_PER_CALL])
                for i in range(0, len(group), _WORDS_PER_CALL)
            ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. Cache misses are encoded, and cached until the cache is full."""
        indices = pc.index_in(self._known["word"], words)
        hits = indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
        new_entries = pa.table(
            {"word": words.take(misses), "ids": self._encode(words.take(misses))}
        )
        ids = pa.concat_arrays(
            [
                *self._known["ids"].filter(indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        if len(self._known) < _MAX_KNOWN_WORDS:
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.argsort(np.append(hits, misses)))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = pc.dictionary_encode(words.flatten())
        id_lists = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return id_lists.flatten().to_numpy(), np.diff(
            id_lists.offsets.take(words.offsets).to_numpy()
        ).astype(np.int64)


def _create_task_encoder(
    tokenizer_json: str, by_word: bool
) -> _WordEncoder | _TextEncoder:
    """Create the encoder for one task. Tokenizer parallelism defaults to off because Spark runs one task per core. The
    tokenizer's own word cache is disabled because a Python worker would never release its memory between tasks.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
        resize_cache(0)
    return _WordEncoder(tokenizer) if by_word else _TextEncoder(tokenizer)


def _load_tokenizer(path: str, by_word: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_str(Path(path).read_text("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = pa.array([_TOKENIZER_PROBE_TEXT])
    if by_word and not np.array_equal(
        _WordEncoder(tokenizer)(probe)[0], _TextEncoder(tokenizer)(probe)[0]
    ):
        raise ValueError(
            f"{path} keeps white space, so its texts cannot be encoded word by word"
        )
    return tokenizer


def _shuffle_texts(texts: DataFrame, n_shards: int, size: int, seed: int) -> DataFrame:
    """Hash the texts into buckets and order each bucket randomly, giving every duplicate row its own sort key.

    Duplicates of a row land in the same bucket, so they can be numbered without an extra shuffle.
    """
    digest = xxhash64(lit(seed), "doc_id", "text")
    bucketed = texts.withColumn("draw", digest).withColumn(
        "pile", pmod("draw", lit(math.ceil(size / _PILE_BYTES)))
    )
    copy_number = row_number().over(
        Window.partitionBy("pile", "draw").orderBy("doc_id")
    )
    partitioned = bucketed.repartitionByRange(n_shards, "pile").withColumn(
        "place", xxhash64("draw", copy_number)
    )
    return partitioned.sortWithinPartitions("pile", "place")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    by_word: bool = False,
    layout: OrcLayout = OrcLayout(),
    shuffle_seed: int | None = None,
) -> None:
    """Encode each text in full, append ``eos_token_id``, and write a new token directory. Fail if one already exists.

    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library, needed only on the driver. Set ``by_word`` if no
    token contains or spans whitespace. A null or empty text is encoded as just the EOS token. Every row is written,
    including duplicates; rows with the same id are ordered by a hash of their text, and null ids come first. Empty
    input produces an empty dataset that can be read like any other.

    The token stream is sorted by id. With a ``shuffle_seed`` it is in a random order instead, which separates the
    repeated documents of a training mix and does not depend on the cluster; id lookups then rely on the Bloom filters.
    Either way the texts go through one Spark shuffle, and are encoded between that shuffle and the write.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        _load_tokenizer(tokenizer_file, by_word).to_str()
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _create_task_encoder(tokenizer_broadcast.value, by_word)
        offset = 0
        for batch in split_batches(batches, _BATCH_BYTES):
            ids, lengths = encoder(batch["text"])
            n_tokens = lengths + 1
            ends = offset + np.cumsum(n_tokens)
            token_ids = to_list_array(
                np.insert(ids, np.cumsum(lengths), eos_token_id), n_tokens
            )
            columns = {
                "shard_offset": ends - n_tokens,
                "n_tokens": n_tokens,
                "token_ids": token_ids,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shard": batch["shard"], **columns}
            )
            offset = ends[-1]
            release_memory()
        del encoder
        release_memory()

    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    cores = spark.sparkContext.defaultParallelism
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = cores * math.ceil(n_bytes / cores / layout.shard_bytes)
    sort_keys = ["doc_id", xxhash64("text")]
    if shuffle_seed is None:
        ordered_df = texts.repartitionByRange(
            n_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        ordered_df = _shuffle_texts(texts, n_shards, n_bytes, shuffle_seed)
    shards = ordered_df.select("doc_id", "text", spark_partition_id().alias("shard"))
    shards.mapInArrow(encode_shard, _DOCUMENTS_SCHEMA).write.options(
        **layout.options()
    ).orc(f"{folder}/documents")

    written_df = spark.read.schema(_DOCUMENTS_SCHEMA).orc(f"{folder}/documents")
    shard_stats = written_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("start", start).write.orc(f"{folder}/shards")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids`` for all documents or just ``doc_ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader. The shards table, with one row per file, is broadcast.
    """
    documents = spark.read.schema(_DOCUMENTS_SCHEMA).orc(f"{folder}/documents")
    if doc_ids is not None:
        documents = documents.filter(col("doc_id").isin(list(doc_ids)))
    shard_starts = (
        spark.read.schema(_SHARDS_SCHEMA)
        .orc(f"{folder}/shards")
        .select("shard", "start")
    )
    start = (col("start") + col("shard_offset")).alias("start")
    return documents.join(broadcast(shard_starts), "shard").select(
        "doc_id", start, "n_tokens", "token_ids"
    )


def ids_checksum(token_ids: Column) -> Column:
    """Compute the unsigned CRC-32 of the token ids, encoded as little-endian 32-bit integers."""

    def compute_checksums(batch: pa.Array) -> pa.Array:
        ids = batch.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(batch.offsets.to_pylist())
            ],
            pa.int64(),
        )

    return arrow_udf(compute_checksums, "bigint")(token_ids)
