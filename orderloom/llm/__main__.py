"""CLI entry point for ``python -m orderloom.llm`` and ``spark-submit``."""

from orderloom.llm.cli import main

if __name__ == "__main__":
    main()
