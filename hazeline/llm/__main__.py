"""Command-line interface: ``python -m hazeline.llm JOB --source FOLDER [--output FOLDER] [options]``."""

from hazeline.cli import main
from hazeline.llm import jobs

JOBS = {name: getattr(jobs, name) for name in jobs.__all__}

if __name__ == "__main__":
    main(jobs=JOBS, program="hazeline.llm")
