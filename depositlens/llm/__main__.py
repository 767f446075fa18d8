"""Command-line interface for the corpus jobs: `python -m depositlens.llm JOB FOLDER`."""

from __future__ import annotations

from collections.abc import Sequence

from depositlens.cli import build_parser, run
from depositlens.llm import jobs

JOBS = (
    jobs.page_articles,
    jobs.toxicity_scores,
    jobs.near_duplicate_documents,
    jobs.texts_without_repeats,
    jobs.near_duplicate_embeddings,
    jobs.benchmark_contamination,
    jobs.document_token_counts,
    jobs.token_round_trip,
    jobs.training_shards,
    jobs.archived_pages,
    jobs.spelling_variants,
    jobs.phrase_collocations,
    jobs.source_mixture,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, and print or write its result."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = build_parser(
        jobs_by_name, "depositlens.llm", "Preparing training text on Spark."
    )
    run(**vars(parser.parse_args(argv)))


if __name__ == "__main__":
    main()
