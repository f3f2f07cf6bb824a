"""CLI entry point for ``python -m statloom`` and ``spark-submit``."""

from statloom.cli import main

main()
