"""Run a corpus job from the command line: ``python -m storeloss.llm JOB DATA_DIR [options]``."""

from collections.abc import Sequence

from storeloss.command_line import run_command
from storeloss.llm import jobs
from storeloss.plans.catalog import discover_jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_command("storeloss.llm", discover_jobs(jobs), argv)


if __name__ == "__main__":
    main()
