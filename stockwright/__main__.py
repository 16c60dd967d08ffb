"""Entry point for ``python -m stockwright``."""

import sys

from stockwright.cli import main

sys.exit(main())
