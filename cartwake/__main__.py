"""Makes the package runnable with ``python -m cartwake`` or ``spark-submit``."""

import sys

from cartwake.cli import main

if __name__ == "__main__":
    sys.exit(main())
