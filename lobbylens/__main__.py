"""Entry point for ``python -m lobbylens``."""

from lobbylens.cli import main

if __name__ == "__main__":
    main()
