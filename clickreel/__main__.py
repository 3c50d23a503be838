"""CLI entry point for ``python -m clickreel`` and ``spark-submit``."""

from clickreel.cli import main

if __name__ == "__main__":
    main()
