"""CLI entry point. Run ``python -m offerloom`` or pass this file to ``spark-submit``."""

import sys

from offerloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
