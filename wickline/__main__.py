"""Entry point for ``python -m wickline`` and for ``spark-submit``."""

from wickline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
