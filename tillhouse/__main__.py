"""Entry point for ``python -m tillhouse``."""

from tillhouse.cli import main

if __name__ == "__main__":
    main()
