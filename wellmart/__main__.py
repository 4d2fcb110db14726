"""Entry point for ``python -m wellmart`` and ``spark-submit``."""

import sys

from wellmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
