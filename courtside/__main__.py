"""CLI entry point for ``python -m courtside`` and ``spark-submit``."""

from courtside.cli import main

if __name__ == "__main__":
    main()
