"""Entry point for ``python -m promolens`` and ``spark-submit``."""

import sys

from promolens.cli import main

if __name__ == "__main__":
    sys.exit(main())
