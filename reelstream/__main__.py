"""Entry point for ``python -m reelstream`` and ``spark-submit``."""

from reelstream.cli import main

if __name__ == "__main__":
    main()
