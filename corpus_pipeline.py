"""Training data pipeline: quality filtering, deduplication, decontamination, source mixing and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory, which contains the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.

Every stage processes text without truncation, treats null text as empty, allows extra columns with any names,
and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from granary.llm.corpus import read_corpus_table, store
from granary.llm.decontamination import Decontaminator
from granary.llm.jaccard_join import JaccardJoin
from granary.llm.quality import CoTraining
from granary.llm.queries import encode_documents, build_training_mix
from granary.session import repartition_for_parallelism


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier. Keep all documents if there are no labels.

    Rows are scored independently, including duplicates and rows with null fields. A score of exactly 0.5 passes.
    """
    return CoTraining(
        repartition_for_parallelism(docs), read_corpus_table(spark, sf_dir, "labels")
    ).accepted()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Null IDs sort last. One copy of identical rows is kept, and ties on ID and text are broken by row hash.
    Documents with no words are always kept.
    """
    return JaccardJoin(
        repartition_for_parallelism(docs), words=5, threshold=0.8
    ).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Matching uses only the text, so duplicate rows get the same result. Documents with no words are kept, and
    benchmark items with no words never match.
    """
    return Decontaminator(
        read_corpus_table(spark, sf_dir, "benchmark")
    ).remove_documents(repartition_for_parallelism(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, preserving their IDs. Drop documents with no words.

    Null is treated as a separate source. Duplicate rows are all counted and sampled equally often; a seeded hash
    determines the order.
    """
    return build_training_mix(docs).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row's token IDs as ORC and return its position, length and checksum, read back from the output.

    A seeded shuffle positions every row, including duplicates, in the token stream. A document with no words is
    encoded as just the end-of-document token.
    """
    return encode_documents(docs, output_dir, shuffle_seed=0)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result.

    Intermediate results are checkpointed as Parquet in ``spark.checkpoint.dir``. Token files are written to the new
    directory ``output_dir``; if it is omitted, they are deleted when the application exits.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        docs = store(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, output_dir)
