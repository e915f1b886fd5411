"""CLI entry point script for ``spark-submit``."""

import sys

from tillwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
