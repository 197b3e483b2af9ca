"""Entry point for ``python -m candlelake`` and ``spark-submit``."""

import sys

from candlelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
