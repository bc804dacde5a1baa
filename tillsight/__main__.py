"""Entry point for ``python -m tillsight``."""

import sys

from tillsight.cli import main

sys.exit(main())
