"""CLI entry point for ``python -m signyard`` and ``spark-submit``."""

import sys

from signyard.cli import main

if __name__ == "__main__":
    sys.exit(main())
