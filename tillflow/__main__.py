"""Entry point for ``python -m tillflow``."""

from tillflow.cli import main

if __name__ == "__main__":
    main()
