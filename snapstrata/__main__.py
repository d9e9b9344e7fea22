"""Entry point for ``python -m snapstrata`` and ``spark-submit``."""

from snapstrata.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
