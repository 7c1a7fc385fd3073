"""Entry point for ``python -m weirhouse``. Also serves as the application file for ``spark-submit``."""

import sys

from weirhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
