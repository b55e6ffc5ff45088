"""CLI entry point for ``python -m smogmill`` and ``spark-submit``."""

import sys

from smogmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
