"""CLI entry point for the corpus queries: `python -m uptake.llm QUERY SOURCE [options]`."""

import sys

from uptake.cli import main
from uptake.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
