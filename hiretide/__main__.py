"""Entry point for `python -m hiretide` and spark-submit."""

from hiretide.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
