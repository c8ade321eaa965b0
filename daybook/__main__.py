"""CLI entry point, run as `python -m daybook` or as the spark-submit application file."""

import sys

from daybook.cli import main

sys.exit(main())
