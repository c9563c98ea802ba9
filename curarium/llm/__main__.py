"""Run a corpus report: ``python -m curarium.llm JOB --help``."""

from __future__ import annotations

from collections.abc import Sequence

from curarium import cli
from curarium.llm import queries


def main(argv: Sequence[str] | None = None) -> int:
    """Run a report from :mod:`curarium.llm.queries`, exposing its parameters as command-line options."""
    return cli.main(argv, cli.discover_jobs(queries), "curarium.llm")


if __name__ == "__main__":
    raise SystemExit(main())
