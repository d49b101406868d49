"""Entry point for ``python -m terracut`` and ``spark-submit``."""

from terracut.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
