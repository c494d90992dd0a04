"""CLI entry point for the corpus jobs: ``python -m tallyhouse.llm JOB --source FOLDER``."""

from tallyhouse.catalog import discover_batch_jobs
from tallyhouse.cli import main

if __name__ == "__main__":
    main(jobs=discover_batch_jobs(["llm"]))
