"""Document scoring with a hierarchical Pitman-Yor bigram language model (Teh, ACL 2006).

The model uses the Chinese restaurant process representation. Each context word has a restaurant whose customers are
the tokens that follow it. Each of its tables adds a customer to the shared root restaurant, whose base distribution is
uniform over the vocabulary plus one unknown word. Gibbs sweeps resample the table counts, and token probabilities are
averaged over the sweeps after burn-in.

Nothing is pruned, and neither the bigrams nor the vocabulary has to fit on one machine:

* Bigrams are partitioned into blocks by context word. Very frequent contexts are salted across multiple blocks.
* Each word has an owner block, which samples its table count in the root restaurant.
* In each sweep, every block resamples its bigrams and sends the table counts to the owner blocks of its words. These
  aggregate the counts, resample the root and reply. Within a sweep, a block treats other blocks and the root as fixed.
* For scoring, tokens are shuffled to the blocks that hold their bigrams, and each block returns only per-document sums.

Random draws are keyed by seed, sweep and words, so scores are independent of the partitioning and the cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    nullif,
    sequence,
)

from granary.llm.batches import split_batches
from granary.llm.blocks import (
    CELL_SCHEMA,
    Block,
    Blocks,
    Records,
    argsort_by_block,
    chunks,
    group_by_key,
    cells_to_rows,
    sum_by_group,
    sum_by_key,
)
from granary.llm.corpus import store, sanitized_text
from granary.llm.keyed_random import KeyedRandom
from granary.llm.seating import Restaurants
from granary.llm.words import HashIndex, Words, run_starts, mix64

# The most frequent words get dense ids from 0, purely to reduce shuffle size. All other words use hash-based ids.
_MAX_INDEXED_WORDS = 2**18
_HASHED = 2**62

_COUNT_CHUNK_SIZE = 2**21

# Hash of the end-of-text token, which is also the context of a text's first word.
_BOUNDARY_TOKEN = 0

# Log probabilities are summed in fixed point with this unit, so results do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-32

_NULL_ID = -(2**63)


@dataclass(frozen=True)
class PitmanYor:
    """Model priors and sampler settings. Each sweep resamples bigram table counts ``reseatings`` times, except that the
    root and contexts salted across multiple blocks are resampled once. Results are averaged over ``samples`` sweeps
    after ``burn_in`` initial sweeps. Each block holds about ``block_tokens`` tokens."""

    contexts: Restaurants = Restaurants(discount=0.8, strength=20.0)
    root: Restaurants = Restaurants(discount=0.6, strength=20.0)
    burn_in: int = 1
    samples: int = 3
    reseatings: int = 2
    block_tokens: int = 1_500_000
    seed: int = 0


class _ModelTotals(NamedTuple):
    """Total and distinct training token counts, and the root restaurant's customer and table counts."""

    tokens: int
    distinct: int
    customers: int
    tables: int


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes, with a boundary token after each text, and the token count of each text."""
    words = Words(texts)
    return (
        np.insert(words.hashes(), words.bounds[1:], _BOUNDARY_TOKEN),
        words.counts + 1,
    )


class _Vocabulary:
    """Index of sorted distinct word ids (``terms``). Dense ids use a lookup array and hashed ids use a hash index."""

    def __init__(self, words: np.ndarray) -> None:
        is_present = np.zeros(_MAX_INDEXED_WORDS + 1, bool)
        is_present[np.minimum(words, _MAX_INDEXED_WORDS)] = True
        dense = np.flatnonzero(is_present[:-1])
        hashed = np.sort(words.compress(words >= _HASHED))
        self._table = np.cumsum(is_present, dtype=np.int32) - 1
        self._hashed = pd.Index(hashed[run_starts(hashed)])
        self.terms = np.append(dense, self._hashed)

    def positions(self, words: np.ndarray) -> np.ndarray:
        indices = self._table.take(words, mode="clip").astype(np.int64)
        hashed = np.flatnonzero(words >= _HASHED)
        indices[hashed] += self._hashed.get_indexer(words[hashed])
        return indices

    def pair_keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Pack each pair of vocabulary positions into one order-preserving integer key."""
        return first << len(self.terms).bit_length() | second

    def pairs_of(self, keys: np.ndarray) -> Records:
        return (
            keys >> len(self.terms).bit_length(),
            keys & 2 ** len(self.terms).bit_length() - 1,
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (hashes,) in chunks(
        (_hash_tokens(batch["text"])[:1] for batch in split_batches(batches)),
        _COUNT_CHUNK_SIZE,
    ):
        yield pa.record_batch(
            list(np.unique(hashes.view(np.int64), return_counts=True)),
            names=["word", "count"],
        )


@dataclass(frozen=True)
class _BlockLayout:
    """Assignment of bigrams to blocks. The broadcast holds the frequent words' sorted hashes, their dense ids, and the
    number of blocks each is salted across as a context. Ids below ``n_spread`` span multiple blocks.
    """

    blocks: Blocks
    frequent: Broadcast
    n_spread: int

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.frequent.value[0])

    def pairs(
        self, batches: Iterator[pa.RecordBatch], column: str
    ) -> Iterator[Records]:
        """Return chunks with one record per token: block, context word, word, and the document's ``column`` value."""
        _, dense_ids, salt_counts = self.frequent.value

        def extract_bigrams(batch: pa.RecordBatch) -> Records:
            hashes, lengths = _hash_tokens(batch["text"])
            matched, slots = self._index.find(hashes)
            words = (hashes >> 2).view(np.int64) | _HASHED
            n_salts = np.ones(len(hashes), np.int64)
            words[matched], n_salts[matched] = dense_ids[slots], salt_counts[slots]
            salt = (hashes & 2**32 - 1).view(np.int64) * np.roll(n_salts, 1) >> 32
            blocks = (np.roll(self.blocks.of(hashes), 1) + salt) % self.blocks.count
            return (
                blocks,
                np.roll(words, 1),
                words,
                np.repeat(np.asarray(batch[column]), lengths),
            )

        return chunks(map(extract_bigrams, split_batches(batches)))

    def pair_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield cells with each chunk's distinct bigrams and their training and total counts."""
        for blocks, _, words, is_training in self.pairs(batches, "is_training"):
            vocabulary = _Vocabulary(words)
            positions = vocabulary.positions(words)
            order, starts, keys = group_by_key(
                vocabulary.pair_keys(np.roll(positions, 1), positions)
            )
            pairs = (vocabulary.terms[indices] for indices in vocabulary.pairs_of(keys))
            counts = np.add.reduceat(
                is_training[order], starts, dtype=np.int64
            ), np.diff(starts, append=len(order))
            yield self.blocks.send("counts", blocks[order[starts]], *pairs, *counts)


def _plan_block_layout(texts: DataFrame, block_tokens: int) -> _BlockLayout:
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word bigint, count bigint"
    )
    counts = store(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    blocks = Blocks.holding(
        texts.sparkSession, counts.agg(F.sum("count")).first()[0] or 0, block_tokens
    )
    top = counts.orderBy(desc("count"), "word").limit(_MAX_INDEXED_WORDS).toArrow()
    hashes = top["word"].to_numpy().view(np.uint64)
    salt_counts = 1 + top["count"].to_numpy() * 8 // block_tokens
    dense_ids = np.argsort(hashes)
    frequent = texts.sparkSession.sparkContext.broadcast(
        (hashes[dense_ids], dense_ids, salt_counts[dense_ids])
    )
    return _BlockLayout(blocks, frequent, int((salt_counts > 1).sum()))


class _WordCounts(NamedTuple):
    """Global counts for each word in a block, as last received from the owner blocks."""

    occurrences: np.ndarray
    root_customers: np.ndarray
    root_tables: np.ndarray
    own_tables: np.ndarray


@dataclass(frozen=True)
class _BlockSampler:
    """Per-block sampling and scoring steps. Sweep 0 initializes the table counts heuristically."""

    model: PitmanYor
    blocks: Blocks
    n_spread: int

    def _report(
        self, block: Block, sweep: int, pairs: Records, tables: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        terms, contexts, words, customers = pairs
        sums = (
            sum_by_group(*args, len(terms))
            for args in ((words, customers), (words, tables), (contexts, tables))
        )
        yield block.keep(f"tables {sweep}", tables)
        yield self.blocks.send(
            "reports",
            self.blocks.of(terms),
            terms,
            np.full(len(terms), block.number),
            *sums,
        )

    def _pairs(self, block: Block) -> Records:
        """Read the block's terms, bigrams and customer counts. Bigrams are stored sorted and delta-encoded."""
        (terms,), (context_deltas, word_deltas, customers) = block.read(
            "terms", 1
        ), block.read("pairs", 3)
        return (
            terms,
            np.cumsum(context_deltas),
            np.cumsum(word_deltas) % len(terms),
            customers,
        )

    def _counts(self, block: Block, sweep: int, terms: np.ndarray) -> _WordCounts:
        """Read the global counts for ``terms``. Owner blocks reply in request order, so replies omit the word ids."""
        owner_blocks, *counts = block.read(f"replies {sweep}", 5)
        order = np.empty(len(terms), np.int64)
        order[argsort_by_block(self.blocks.of(terms))] = argsort_by_block(owner_blocks)
        return _WordCounts(*(column[order] for column in counts))

    def _root_probabilities(
        self, counts: _WordCounts, totals: _ModelTotals
    ) -> np.ndarray:
        uniform = 1 / (totals.distinct + 1)
        return self.model.root.probability(
            counts.root_customers, counts.root_tables, *totals[2:], uniform
        )

    def open_restaurants(self, block: Block) -> Iterator[pa.RecordBatch]:
        """Aggregate bigram counts and initialize table counts. Bigrams unseen in training have no customers."""
        contexts, words, *counts = block.read("counts", 4)
        vocabulary = _Vocabulary(np.append(contexts, words))
        keys = vocabulary.pair_keys(
            vocabulary.positions(contexts), vocabulary.positions(words)
        )
        del contexts, words
        keys, customers, occurrences = sum_by_key(keys, *counts)
        terms, (contexts, words) = vocabulary.terms, vocabulary.pairs_of(keys)
        yield block.keep("terms", terms)
        yield block.keep(
            "pairs",
            np.diff(contexts, prepend=0),
            np.diff(words, prepend=0) % len(terms),
            customers,
        )
        yield block.keep(
            "load", np.array([block.number]), occurrences.sum(keepdims=True)
        )
        tables = np.ceil(customers**self.model.contexts.discount).astype(np.int64)
        yield from self._report(block, 0, (terms, contexts, words, customers), tables)

    def seat_contexts(
        self, block: Block, sweep: int, totals: _ModelTotals
    ) -> Iterator[pa.RecordBatch]:
        """Resample bigram table counts. Only contexts held entirely by this block can be resampled more than once."""
        seed = self.model.seed
        restaurants = self.model.contexts
        terms, contexts, words, customers = pairs = self._pairs(block)
        counts, (tables,) = self._counts(block, sweep - 1, terms), block.read(
            f"tables {sweep - 1}", 1
        )
        p_root = self._root_probabilities(counts, totals)
        context_tables = counts.own_tables
        free = np.flatnonzero(customers > 1)
        for iteration in range(1, self.model.reseatings + 1):
            starts = run_starts(free_contexts := contexts[free])
            distinct = free_contexts[starts]
            rates = restaurants.draw_table_rates(
                context_tables[distinct],
                KeyedRandom(seed, sweep, iteration, terms[distinct]),
            )
            rng = KeyedRandom(
                seed, sweep, iteration, terms[free_contexts], terms[words[free]]
            )
            sampled = restaurants.draw_tables(
                customers[free], rates[np.cumsum(starts) - 1] * p_root[words[free]], rng
            )
            context_tables = context_tables + sum_by_group(
                free_contexts, sampled - tables[free], len(terms)
            )
            tables[free] = sampled
            free = free[terms[free_contexts] >= self.n_spread]
        yield from self._report(block, sweep, pairs, tables)

    def seat_root(
        self, block: Block, sweep: int, rate: float | None
    ) -> Iterator[pa.RecordBatch]:
        """Resample root table counts for the words this block owns, and reply to each sender with the global counts."""
        terms, senders, *partials = block.read("reports", 5)
        vocabulary = _Vocabulary(terms)
        words = vocabulary.terms
        word_idx = vocabulary.positions(terms)
        occurrences, customers, own_tables = (
            sum_by_group(word_idx, column, len(words)) for column in partials
        )
        tables = np.minimum(customers, 1)
        if rate is not None:
            rng = KeyedRandom(self.model.seed, sweep, 0, words)
            tables = self.model.root.draw_tables(
                customers, np.full(len(words), rate), rng
            )
        counts = _WordCounts(occurrences, customers, tables, own_tables)
        owner_block = np.full(len(terms), block.number)
        yield self.blocks.send(
            f"replies {sweep}",
            senders,
            owner_block,
            *(column[word_idx] for column in counts),
        )
        by_word = _ModelTotals(occurrences, occurrences > 0, customers, tables)
        yield block.keep("totals", *(column.sum(keepdims=True) for column in by_word))
        yield block.all_but("reports")

    def score(
        self, block: Block, samples: dict[int, _ModelTotals]
    ) -> Iterator[pa.RecordBatch]:
        """Score the block's tokens and yield partial sums per document."""
        terms, contexts, words, customers = self._pairs(block)
        probabilities = np.zeros(len(words))
        for sweep, totals in samples.items():
            counts, (tables,) = self._counts(block, sweep, terms), block.read(
                f"tables {sweep}", 1
            )
            p_root = self._root_probabilities(counts, totals)[words]
            context_totals = counts.occurrences[contexts], counts.own_tables[contexts]
            probabilities += self.model.contexts.probability(
                customers, tables, *context_totals, p_root
            ) / len(samples)
        add_one = (counts.occurrences + 1) / (totals.tokens + totals.distinct + 1)
        base_scores, scores = (
            np.rint(np.log10(values) / _FIXED_POINT_UNIT).astype(np.int64)
            for values in (add_one, probabilities)
        )

        vocabulary = _Vocabulary(terms)
        pair_index = pd.Index(vocabulary.pair_keys(contexts, words))
        for token_contexts, token_words, doc_ids in block.chunks("tokens"):
            word = vocabulary.positions(token_words)
            pair = pair_index.get_indexer(
                vocabulary.pair_keys(vocabulary.positions(token_contexts), word)
            )
            starts = np.flatnonzero(run_starts(doc_ids))
            metrics = (
                np.ones(len(word), np.int64),
                counts.occurrences[word] > 0,
                base_scores[word],
                scores[pair],
            )
            sums = (
                np.abs(np.add.reduceat(metric, starts, dtype=np.int64))
                for metric in metrics
            )
            yield self.blocks.send(
                "sums", self.blocks.of(doc_ids[starts]), doc_ids[starts], *sums
            )


def _filter_parts(cells: DataFrame, *parts: str) -> DataFrame:
    return cells.filter(col("part").isin(*parts))


def _run_sweeps(
    texts: DataFrame, layout: _BlockLayout, model: PitmanYor
) -> Iterator[tuple[DataFrame, _ModelTotals]]:
    """Yield the materialized cells and model totals of each sweep. The cells of sweep 0 also contain the bigrams."""
    blocks = layout.blocks
    sampler = _BlockSampler(model, layout.blocks, layout.n_spread)

    def resample_root(
        state: DataFrame, sweep: int, rate: float | None
    ) -> tuple[DataFrame, _ModelTotals]:
        cells = store(
            blocks.delivered(
                blocks.apply(partial(sampler.seat_root, sweep=sweep, rate=rate), state)
            )
        )
        totals = (
            cells_to_rows(cells, "totals", *_ModelTotals._fields)
            .groupBy()
            .sum()
            .first()
        )
        return cells, _ModelTotals(*(total or 0 for total in totals))

    pair_counts = texts.mapInArrow(layout.pair_counts, CELL_SCHEMA)
    cells, totals = resample_root(
        blocks.apply(sampler.open_restaurants, pair_counts), 0, None
    )
    yield cells, totals
    pairs = _filter_parts(cells, "terms", "pairs")
    for sweep in range(1, model.burn_in + model.samples + 1):
        previous_state = _filter_parts(
            cells, f"tables {sweep - 1}", f"replies {sweep - 1}"
        )
        state = blocks.apply(
            partial(sampler.seat_contexts, sweep=sweep, totals=totals),
            pairs,
            previous_state,
        )
        (root_rate,) = model.root.draw_table_rates(
            totals.tables, KeyedRandom(model.seed, sweep)
        )
        cells, totals = resample_root(state, sweep, root_rate / (totals.distinct + 1))
        yield cells, totals


def score_documents(
    docs: DataFrame, is_training: Column, model: PitmanYor = PitmanYor()
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, then score the full text of every document.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10 probabilities ``base_score``
    (add-one unigram model) and ``score`` (this model), and this model's ``perplexity``. To train on one corpus and
    score another, pass their union.

    A null or empty text contains only the end token. Rows with the same id, including null, are summed into one row.
    Without training documents, the vocabulary holds only the unknown word and all scores are 0. Empty input returns
    no rows.
    """
    spark = docs.sparkSession
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID))
    texts = docs.select(doc_id, sanitized_text(), is_training.eqNullSafe(True)).toDF(
        "doc_id", "text", "is_training"
    )
    layout = _plan_block_layout(texts, model.block_tokens)
    sweeps = list(_run_sweeps(texts, layout, model))
    initial_cells, totals = sweeps[0]
    sample_sweeps = range(model.burn_in + 1, len(sweeps))

    # Replicate blocks with very frequent bigrams to reduce skew. Each replica scores a subset of the documents.
    loads = cells_to_rows(initial_cells, "load", "block", "tokens").toArrow()
    replicas = np.ones(layout.blocks.count, np.int64)
    replicas[loads["block"].to_numpy()] += loads["tokens"].to_numpy() // (
        2 * model.block_tokens
    )
    scoring_blocks = Blocks(int(replicas.sum()))
    offsets = np.cumsum(replicas) - replicas
    replica_layout = spark.sparkContext.broadcast((offsets, replicas))

    def route_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_replica, n_replicas = replica_layout.value
        for block, contexts, words, doc_ids in layout.pairs(batches, "doc_id"):
            replica = (mix64(doc_ids) >> 32).view(np.int64) * n_replicas[block] >> 32
            yield scoring_blocks.send(
                "tokens", first_replica[block] + replica, contexts, words, doc_ids
            )

    routes = spark.createDataFrame(
        pa.table(
            {"block": np.arange(len(replicas)), "first": offsets, "copies": replicas}
        )
    )
    replica_id = explode(
        sequence("first", col("first") + col("copies") - 1).cast("array<int>")
    ).alias("block")
    states = [
        _filter_parts(sweeps[sweep][0], f"tables {sweep}", f"replies {sweep}")
        for sweep in sample_sweeps
    ]
    replicated_cells = [
        cells.join(broadcast(routes), "block").select(replica_id, "part", "columns")
        for cells in (_filter_parts(initial_cells, "terms", "pairs"), *states)
    ]
    sampler = _BlockSampler(model, layout.blocks, layout.n_spread)
    score_block = partial(
        sampler.score, samples={sweep: sweeps[sweep][1] for sweep in sample_sweeps}
    )
    sums = scoring_blocks.apply(
        score_block, texts.mapInArrow(route_tokens, CELL_SCHEMA), *replicated_cells
    )
    return layout.blocks.summed(
        sums, "sums", "doc_id", "n_tokens", "n_known", "base_loss", "loss"
    ).select(
        nullif("doc_id", lit(_NULL_ID)).alias("doc_id"),
        "n_tokens",
        "n_known",
        lit(totals.tokens).cast("bigint").alias("train_tokens"),
        (-col("base_loss") * _FIXED_POINT_UNIT).alias("base_score"),
        (-col("loss") * _FIXED_POINT_UNIT).alias("score"),
        F.pow(lit(10.0), col("loss") * _FIXED_POINT_UNIT / col("n_tokens")).alias(
            "perplexity"
        ),
    )
