"""Run a corpus job on a folder of tables."""

import argparse

from statloom.cli import add_job_arguments
from statloom.llm import jobs
from statloom.session import build_session

JOBS = (
    jobs.page_main_texts,
    jobs.quality_verdicts,
    jobs.quality_rule_ablation,
    jobs.repeated_line_removal,
    jobs.near_duplicate_groups,
    jobs.repeated_passage_removal,
    jobs.personal_data_spans,
    jobs.benchmark_contamination,
    jobs.formatted_conversations,
    jobs.packed_pieces,
    jobs.token_file_checksums,
)

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        "statloom.llm",
        description=__doc__,
        epilog="\n".join(f"{job.__name__:26}{job.__doc__}" for job in JOBS),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add_job_arguments(parser, {job.__name__: job for job in JOBS})
    arguments = parser.parse_args()
    arguments.command(build_session(), arguments)
