"""Command-line entry point: ``python -m touchloom --help``."""

import sys

from touchloom.cli import main

sys.exit(main())
