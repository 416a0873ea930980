"""Command-line interface for the text operators: ``python -m reelstream.llm --help``."""

from reelstream.cli import main
from reelstream.llm import queries

_QUERIES = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.pseudonymized_texts,
    queries.license_findings,
    queries.encoded_texts,
    queries.url_verdicts,
    queries.archived_pages,
)

COMMANDS = {query.__name__: query for query in _QUERIES}

if __name__ == "__main__":
    main(commands=COMMANDS)
