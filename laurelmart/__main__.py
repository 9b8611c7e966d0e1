"""Entry point for ``python -m laurelmart`` and for spark-submit."""

import sys

from laurelmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
