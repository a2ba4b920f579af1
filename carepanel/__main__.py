"""Entry point for ``python -m carepanel`` and for ``spark-submit``."""

from carepanel.cli import main

if __name__ == "__main__":
    main()
