"""Entry point of ``python -m orderlens``."""

import sys

from orderlens.cli import main

sys.exit(main())
