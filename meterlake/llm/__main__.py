"""The command line of the corpus jobs: ``python -m meterlake.llm JOB``."""

from meterlake.cli import main
from meterlake.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
