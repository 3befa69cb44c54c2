"""CLI entry point for `python -m arrcast`, also usable as the application file for `spark-submit`."""

import sys

from arrcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
