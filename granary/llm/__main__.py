"""Command-line interface: ``python -m granary.llm QUERY INPUT_DIR [options]``."""

from granary.cli import main
from granary.llm import queries

QUERIES = (
    queries.personal_data_report,
    queries.secret_report,
    queries.near_duplicate_groups,
    queries.embedding_groups,
    queries.benchmark_overlap,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.source_mix,
    queries.token_round_trip,
    queries.periodic_run_report,
    queries.nearest_embeddings,
    queries.manifest_proofs,
    queries.save_manifest,
    queries.changes_since_manifest,
)

if __name__ == "__main__":
    main(jobs={query.__name__: query for query in QUERIES})
