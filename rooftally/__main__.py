"""Entry point for ``python -m rooftally`` and ``spark-submit``."""

import sys

from rooftally.cli import main

if __name__ == "__main__":
    sys.exit(main())
