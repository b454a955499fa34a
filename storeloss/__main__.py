"""Run a job from the command line: ``python -m storeloss JOB DATA_DIR [options]``."""

from collections.abc import Sequence

from storeloss.command_line import run_command
from storeloss.plans.catalog import get_all_jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_command("storeloss", get_all_jobs(), argv)


if __name__ == "__main__":
    main()
