"""CLI entry point for `python -m evenkeel` and `spark-submit evenkeel/__main__.py`."""

from evenkeel.cli import main

if __name__ == "__main__":
    main()
