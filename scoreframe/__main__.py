"""Command-line entry point; see ``scoreframe.cli``."""

from scoreframe.cli import main

if __name__ == "__main__":
    main()
