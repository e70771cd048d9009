"""Entry point for ``python -m cofre`` and ``spark-submit``."""

import sys

from cofre.cli import main

sys.exit(main())
