"""Entry point for ``python -m flowgauge`` and ``spark-submit``."""

import sys

from flowgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
