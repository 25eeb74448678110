"""Entry point for `python -m gridhouse` and `spark-submit`."""

import sys

from gridhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
