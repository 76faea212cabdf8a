"""Entry point for ``python -m lakeferry`` and for ``spark-submit``."""

from lakeferry.cli import main

main()
