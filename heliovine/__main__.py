"""Entry point for ``python -m heliovine`` and ``spark-submit``."""

from heliovine.cli import main

if __name__ == "__main__":
    main()
