"""``python -m wickline.llm JOB`` runs one of the corpus jobs."""

import sys

from wickline.cli import main
from wickline.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
