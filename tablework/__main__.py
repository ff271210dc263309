"""Entry point for `python -m tablework` and for spark-submit."""

import sys

from tablework.cli import main

if __name__ == "__main__":
    sys.exit(main())
