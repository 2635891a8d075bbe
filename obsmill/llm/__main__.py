"""Command-line entry point for the corpus jobs: `python -m obsmill.llm JOB DATA`."""

from obsmill.cli import main
from obsmill.llm import queries

JOBS = (
    queries.bpe_round_trip,
    queries.benchmark_contamination,
    queries.simhash_groups,
    queries.license_labels,
    queries.repeated_lines,
    queries.packed_token_files,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.nearest_embeddings,
    queries.token_totals,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
