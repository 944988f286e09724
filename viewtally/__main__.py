"""Entry point for ``python -m viewtally``."""

from viewtally.cli import main

if __name__ == "__main__":
    main()
