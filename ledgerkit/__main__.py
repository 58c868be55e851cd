"""Entry point for ``python -m ledgerkit`` and ``spark-submit``."""

from ledgerkit.cli import main

if __name__ == "__main__":
    main()
