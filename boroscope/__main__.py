"""Entry point for ``python -m boroscope`` and ``spark-submit``."""

import sys

from boroscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
