"""Run a job: ``python -m curarium JOB --help``."""

from curarium.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
