"""Entry point for ``python -m stampbook`` and ``spark-submit``."""

import sys

from stampbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
