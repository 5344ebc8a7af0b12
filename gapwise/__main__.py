"""Entry point for ``python -m gapwise`` and for ``spark-submit``."""

from gapwise.cli import main

main()
