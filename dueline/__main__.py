"""CLI entry point: ``python -m dueline`` or ``spark-submit dueline/__main__.py``."""

from dueline.cli import main

if __name__ == "__main__":
    main()
