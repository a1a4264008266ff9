"""Entry point for ``python -m liftline`` and ``spark-submit``."""

from liftline.cli import main

if __name__ == "__main__":
    main()
