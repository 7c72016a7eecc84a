"""CLI entry point for ``python -m adyield`` and ``spark-submit``."""

import sys

from adyield.cli import main

if __name__ == "__main__":
    sys.exit(main())
