"""Entry point for ``python -m ledgerlake`` and ``spark-submit``."""

import sys

from ledgerlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
