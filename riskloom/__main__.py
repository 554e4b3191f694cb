"""Entry point for ``python -m riskloom``. This file can also be passed to ``spark-submit``."""

from riskloom.cli import main

if __name__ == "__main__":
    main()
