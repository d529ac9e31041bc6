"""The corpus jobs as commands: `python -m tallyhouse.llm JOB INPUT [OUTPUT]`."""

from tallyhouse.cli import main
from tallyhouse.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, default_format="parquet")
