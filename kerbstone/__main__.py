"""CLI entry point for `python -m kerbstone`."""

import sys

from kerbstone.cli import main

if __name__ == "__main__":
    sys.exit(main())
