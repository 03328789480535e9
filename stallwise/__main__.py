"""CLI entry point for `python -m stallwise` and spark-submit."""

from stallwise.cli import main

if __name__ == "__main__":
    main()
