"""CLI entry point for ``python -m driftmill`` and spark-submit."""

from driftmill.cli import main

if __name__ == "__main__":
    main()
