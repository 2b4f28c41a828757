"""CLI entry point, for ``python -m holdfast`` or as the script passed to spark-submit."""

from holdfast.cli import main

if __name__ == "__main__":
    main()
