"""Entry point for ``python -m reelwise`` and for ``spark-submit``."""

import sys

from reelwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
