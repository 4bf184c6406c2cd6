"""Run a corpus job from a shell: `python -m feedgauge.llm <job> --source <location> ...`."""

from feedgauge.cli import main
from feedgauge.llm import queries
from feedgauge.llm.token_counts import count_tokens

JOBS = (
    queries.line_quality,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.document_languages,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.stored_tokens,
    queries.archive_revisits,
    count_tokens,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
