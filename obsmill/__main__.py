"""Entry point for `python -m obsmill` and for `spark-submit`."""

from obsmill.cli import main

if __name__ == "__main__":
    main()
