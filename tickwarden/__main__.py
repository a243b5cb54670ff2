"""Entry point for ``python -m tickwarden`` and for spark-submit."""

import sys

from tickwarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
