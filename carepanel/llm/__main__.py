"""Command-line interface: ``python -m carepanel.llm JOB --data-dir DIR --out-dir DIR``."""

from carepanel.cli import discover_jobs, main
from carepanel.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
