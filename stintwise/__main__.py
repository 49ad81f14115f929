"""Entry point for ``python -m stintwise`` and ``spark-submit``."""

import sys

from stintwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
