"""CLI entry point for `python -m cabgrid` and `spark-submit cabgrid/__main__.py`."""

from cabgrid.cli import main

if __name__ == "__main__":
    main()
