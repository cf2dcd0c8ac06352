"""Run a built-in corpus report: ``python -m farelens.llm REPORT WAREHOUSE OUTPUT``."""

import argparse

from farelens.llm import queries
from farelens.session import session_builder

REPORTS = (
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.near_duplicate_groups,
    queries.token_round_trip,
    queries.shard_assignment,
    queries.deduplicated_lines,
    queries.quality_scores,
    queries.page_texts,
    queries.repeated_spans,
    queries.nearest_vectors,
)


def main() -> None:
    """Write the chosen report as Parquet."""
    reports_by_name = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="python -m farelens.llm", description=main.__doc__
    )
    parser.add_argument("report", choices=reports_by_name)
    parser.add_argument("warehouse", help="the folder that holds the Parquet tables")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    with session_builder().getOrCreate() as spark:
        reports_by_name[args.report](spark, args.warehouse).write.parquet(args.output)


if __name__ == "__main__":
    main()
