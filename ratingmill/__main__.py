"""CLI entry point for `python -m ratingmill` and `spark-submit ratingmill/__main__.py`."""

import sys

from ratingmill.cli import main

sys.exit(main())
