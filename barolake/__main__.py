"""Entry point for ``python -m barolake`` and the main file for ``spark-submit``."""

from barolake.cli import main

if __name__ == "__main__":
    main()
