"""Entry point for ``python -m dwellmap`` and ``spark-submit``."""

import sys

from dwellmap.cli import main

if __name__ == "__main__":
    sys.exit(main())
