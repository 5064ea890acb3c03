"""Entry point for ``python -m fundloom`` and ``spark-submit``."""

from fundloom.cli import main

if __name__ == "__main__":
    main()
