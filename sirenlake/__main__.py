"""Entry point for ``python -m sirenlake`` and ``spark-submit``."""

import sys

from sirenlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
