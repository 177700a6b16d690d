"""Entry point for ``python -m epiledger`` and ``spark-submit``."""

import sys

from epiledger.cli import main

sys.exit(main())
