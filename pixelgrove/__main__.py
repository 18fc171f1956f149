"""Entry point for ``python -m pixelgrove`` and ``spark-submit``."""

from pixelgrove.cli import main

if __name__ == "__main__":
    main()
