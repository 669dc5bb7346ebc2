"""CLI entry point. Run with `python -m tunelake` or pass this file to spark-submit."""

from tunelake.cli import main

if __name__ == "__main__":
    main()
