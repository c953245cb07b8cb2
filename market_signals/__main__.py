"""CLI entry point for ``python -m market_signals`` and ``spark-submit``."""

import sys

from market_signals.cli import main

sys.exit(main())
