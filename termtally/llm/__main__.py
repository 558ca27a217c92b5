"""CLI entry point for ``python -m termtally.llm`` and ``spark-submit``."""

from termtally.llm.cli import main

if __name__ == "__main__":
    main()
