"""CLI entry point for ``python -m meterlake`` and ``spark-submit``."""

from meterlake.cli import main

if __name__ == "__main__":
    main()
