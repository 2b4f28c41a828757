"""CLI entry point for the corpus jobs: ``python -m holdfast.llm <job> <source> [options]``."""

from holdfast import cli
from holdfast.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.get_module_jobs(jobs))
