"""CLI entry point for `python -m emberlog` and `spark-submit emberlog/__main__.py`."""

from emberlog.cli import main

if __name__ == "__main__":
    main()
