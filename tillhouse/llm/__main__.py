"""Command-line interface for corpus jobs: ``python -m tillhouse.llm JOB DATA_DIR [options]``."""

import sys

from tillhouse.cli import main

if __name__ == "__main__":
    sys.exit(main(modules=["llm.jobs"]))
