"""CLI entry point for ``python -m trailsift`` and ``spark-submit``."""

from trailsift.cli import main

if __name__ == "__main__":
    main()
