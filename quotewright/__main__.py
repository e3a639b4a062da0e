"""CLI entry point for ``python -m quotewright`` and ``spark-submit``."""

import sys

from quotewright.cli.main import main

sys.exit(main())
