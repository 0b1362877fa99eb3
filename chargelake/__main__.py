"""Entry point for ``python -m chargelake`` and ``spark-submit``."""

from chargelake.cli import main

if __name__ == "__main__":
    main()
