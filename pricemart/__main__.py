"""CLI entry point for ``python -m pricemart`` and ``spark-submit``."""

from pricemart.cli import main

if __name__ == "__main__":
    main()
