"""CLI entry point for ``python -m chargetrace`` and ``spark-submit``."""

from chargetrace.cli import main

if __name__ == "__main__":
    main()
