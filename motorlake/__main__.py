"""Entry point for ``python -m motorlake``; can also be passed to spark-submit."""

import sys

from motorlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
