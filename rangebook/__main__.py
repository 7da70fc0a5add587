"""CLI entry point for ``python -m rangebook`` and ``spark-submit``."""

from rangebook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
