"""Queries that run each operator on a full corpus table and return a compact result that is easy to compare."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    format_string,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from granary.llm.corpus import in_fold, read_corpus_table, read_documents
from granary.llm.decontamination import Decontaminator
from granary.llm.embedding_dedup import deduplicate_embeddings
from granary.llm.jaccard_join import JaccardJoin
from granary.llm.language_model import score_documents
from granary.llm.max_score import quantize_embeddings, top_k_search
from granary.llm.merkle_manifest import MerkleManifest
from granary.llm.mixing import SourceMix, round_robin_weights
from granary.llm.periodic_runs import find_periodic_runs
from granary.llm.personal_data import find_personal_data
from granary.llm.quality import CoTraining
from granary.llm.secret_scan import SecretScan
from granary.llm.spans import listing, filter_spans_by_kind
from granary.llm.token_files import ids_checksum, read_token_files, write_token_files
from granary.llm.toxicity import train_toxicity_model
from granary.session import create_scratch_path

# The tokenizer file in TOKENIZER_DIR used to encode corpora, and the token id appended to each document.
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def _span_report_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build columns with the span count per base kind, a digest of those spans, and all spans as a string."""
    counts = [
        size(filter_spans_by_kind(spans, kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = sha2(listing(filter_spans_by_kind(spans, *base_kinds)), 256)
    return [*counts, digest.alias("base_sha256"), listing(spans).alias("spans")]


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and list the email and IP addresses, card and phone numbers and other PII in each document."""
    pii_df = find_personal_data(read_documents(spark, input_dir))
    return pii_df.select(
        "doc_id", *_span_report_columns(col("spans"), ["email", "ip", "card", "phone"])
    )


def near_duplicate_groups(
    spark: SparkSession, input_dir: str, words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    return JaccardJoin(read_documents(spark, input_dir), words, threshold).groups()


def benchmark_overlap(
    spark: SparkSession, input_dir: str, window: int = 10
) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    benchmark = read_corpus_table(spark, input_dir, "benchmark")
    overlap_df = Decontaminator(benchmark, window).find(
        read_documents(spark, input_dir)
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_report(
    spark: SparkSession,
    input_dir: str,
    repository: str = "doc_id",
    owner: str = "source",
) -> DataFrame:
    """Count and list the credentials in each document, distinguishing live ones from widely copied examples."""
    findings_df = SecretScan(
        read_documents(spark, input_dir), repository, owner
    ).findings()

    def count_distinct_secrets(verdict: str) -> Column:
        matches = F.filter("findings", lambda finding: finding["verdict"] == verdict)
        return (
            size(array_distinct(matches["value_hash"]))
            .cast("bigint")
            .alias(f"n_{verdict}")
        )

    return findings_df.select(
        "doc_id",
        *_span_report_columns(col("findings"), ["assign", "access", "hex"]),
        array_join("findings.verdict", ",").alias("verdicts"),
        count_distinct_secrets("live"),
        count_distinct_secrets("example"),
    )


def encode_documents(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Write token files with the corpus tokenizer, then read them back and summarise each document."""
    token_dir = output_dir or create_scratch_path(docs.sparkSession)
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(
        docs,
        token_dir,
        tokenizer_path,
        EOS_TOKEN_ID,
        by_word=True,
        shuffle_seed=shuffle_seed,
    )
    tokens_df = read_token_files(docs.sparkSession, token_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", ids_checksum(col("token_ids")).alias("ids_crc32")
    )


def token_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as ORC, then read them back and return each document's offset, length and checksum."""
    return encode_documents(
        read_corpus_table(spark, input_dir, "documents"), output_dir, tokenizer_dir
    )


def quality_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document's quality from its content, from its metadata and from both combined."""
    return CoTraining(
        read_documents(spark, input_dir), read_corpus_table(spark, input_dir, "labels")
    ).scores(threshold)


def toxicity_scores(
    spark: SparkSession, input_dir: str, prior: float | None = None
) -> DataFrame:
    """Score how likely each document is to be toxic. A fifth of the documents is held out of training.

    The class ``prior`` defaults to the toxic fraction of the training labels. Negative labels are used only for this.
    """
    docs = read_documents(spark, input_dir)
    held_out = in_fold(5, 0)
    labels = read_corpus_table(spark, input_dir, "labels").filter(
        ~held_out & col("toxic").isin(0, 1)
    )
    prior = (
        labels.agg(coalesce(avg("toxic"), lit(0.0))).first()[0]
        if prior is None
        else prior
    )
    scores = train_toxicity_model(
        docs.filter(~held_out), labels.filter("toxic = 1"), prior
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_groups(
    spark: SparkSession, input_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Count each embedding's near duplicates, and keep the first embedding in each connected component."""
    return deduplicate_embeddings(
        read_corpus_table(spark, input_dir, "embeddings"), threshold
    )


def build_training_mix(docs: DataFrame, seed: int = 0) -> SourceMix:
    """Build a mix with 1.5x the corpus word count, round-robin source weights of 5, 2, 1, and at most two epochs."""
    return SourceMix(
        docs, round_robin_weights(5, 2, 1), budget=1.5, max_epochs=2, seed=seed
    )


def source_mix(spark: SparkSession, input_dir: str, seed: int = 0) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    mix = build_training_mix(read_documents(spark, input_dir), seed)
    choices = mix.choices().join(
        broadcast(mix.targets()), col("sources")[0].eqNullSafe(col("source"))
    )
    n_copies = size("taken_for")
    sampled_words = (col("size") * n_copies).alias("taken")
    return choices.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        n_copies.alias("copies"),
        "source",
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out a seventh of the documents."""
    held_out = in_fold(7, 2)
    scores = score_documents(read_documents(spark, input_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def summarize_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Return each document's periodic run count, its longest run, and digests of all runs and of the collapsed text."""
    runs = col("runs")
    longest = get(
        runs, array_position(runs["length"], array_max(runs["length"])).cast("int") - 1
    )
    lines = transform(
        runs,
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed_text = trim(regexp_replace("collapsed", r"\s{2,}|[\t-\r]", " "))
    return find_periodic_runs(docs, min_length).select(
        "doc_id",
        size(runs).cast("bigint").alias("n_runs"),
        *(longest[name].alias(name) for name in ("start", "length", "period")),
        call_function("div", 1000 * longest["length"], longest["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2(collapsed_text, 256).alias("collapsed_sha256"),
    )


def periodic_run_report(
    spark: SparkSession, input_dir: str, min_length: int = 12
) -> DataFrame:
    """Report the consecutively repeated passages in each document."""
    return summarize_runs(read_documents(spark, input_dir), min_length)


def nearest_embeddings(
    spark: SparkSession, input_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by quantised dot product for each ``vec_id`` divisible by ``query_every``."""
    vectors = quantize_embeddings(read_corpus_table(spark, input_dir, "embeddings"))
    return top_k_search(vectors, vectors.filter(col("vec_id") % query_every == 0), k)


def manifest_proofs(
    spark: SparkSession, input_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Return each document's Merkle proof, or verify the documents in ``copy_dir`` against the corpus."""
    manifest = MerkleManifest(read_documents(spark, input_dir))
    return (
        manifest.verify(read_documents(spark, copy_dir))
        if copy_dir
        else manifest.proofs()
    )


def save_manifest(spark: SparkSession, input_dir: str, manifest_dir: str) -> DataFrame:
    """Save the corpus's Merkle manifest to a new directory. Return each source's subroot and the root to publish."""
    manifest = MerkleManifest(read_documents(spark, input_dir))
    manifest.save(manifest_dir)
    return manifest.subroots().withColumn("root", lit(manifest.root).cast("string"))


def changes_since_manifest(
    spark: SparkSession, input_dir: str, manifest_dir: str, root: str | None = None
) -> DataFrame:
    """List the documents added, removed or modified since a saved manifest, which must match ``root`` if given."""
    docs = read_documents(spark, input_dir)
    return MerkleManifest.load(spark, manifest_dir, root).changes(docs)
