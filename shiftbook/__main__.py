"""Entry point for ``python -m shiftbook`` and ``spark-submit``."""

import sys

from shiftbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
