"""CLI entry point for `python -m paysieve` and `spark-submit`."""

import sys

from paysieve.cli import main

sys.exit(main())
