"""CLI entry point. Run with `python -m shelfprice`, or pass this file to spark-submit."""

import sys

from shelfprice.cli import main

if __name__ == "__main__":
    sys.exit(main())
