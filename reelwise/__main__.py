"""CLI entry point: run ``python -m reelwise``, or pass this file to spark-submit."""

from reelwise.cli import main

if __name__ == "__main__":
    main()
