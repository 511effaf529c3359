"""CLI entry point for ``python -m shoptide`` and ``spark-submit``."""

import sys

from shoptide.cli import main

if __name__ == "__main__":
    sys.exit(main())
