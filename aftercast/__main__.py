"""CLI entry point for ``python -m aftercast`` and spark-submit."""

from aftercast.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
