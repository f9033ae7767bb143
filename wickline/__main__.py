"""CLI entry point for ``python -m wickline`` or ``spark-submit wickline/__main__.py``."""

from wickline.cli import main

if __name__ == "__main__":
    main()
