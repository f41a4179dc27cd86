"""Entry point for `python -m coursemart` and `spark-submit coursemart/__main__.py`."""

from coursemart.cli import main

if __name__ == "__main__":
    main()
