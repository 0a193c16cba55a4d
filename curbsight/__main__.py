"""CLI entry point for ``python -m curbsight`` and ``spark-submit``."""

from curbsight.cli import main

if __name__ == "__main__":
    main()
