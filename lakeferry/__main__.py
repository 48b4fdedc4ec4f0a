"""Entry point for `python -m lakeferry JOB ...`; can also be passed to spark-submit."""

import sys

from lakeferry.cli import main

if __name__ == "__main__":
    sys.exit(main())
