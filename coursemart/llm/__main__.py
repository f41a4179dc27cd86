"""CLI entry point: `python -m coursemart.llm QUERY --source ... [--target ...]`."""

from coursemart.cli import main
from coursemart.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
