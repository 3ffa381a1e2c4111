"""Command-line entry point."""

from merloom.cli import main

if __name__ == "__main__":
    main()
