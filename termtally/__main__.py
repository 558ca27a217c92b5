"""CLI entry point for ``python -m termtally`` and ``spark-submit``."""

from termtally.cli import main

if __name__ == "__main__":
    main()
