"""Command-line entry point for text jobs: ``python -m tillhouse.llm <job> <folder>``."""

from tillhouse import llm
from tillhouse.cli import main

if __name__ == "__main__":
    main(packages=[llm])
