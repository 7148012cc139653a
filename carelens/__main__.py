"""CLI entry point. Run `python -m carelens`, or pass this file to `spark-submit`."""

from carelens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
