"""Entry point for ``python -m kindred`` and for ``spark-submit``."""

from kindred.cli import main

if __name__ == "__main__":
    main()
