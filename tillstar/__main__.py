"""CLI entry point for ``python -m tillstar`` and ``spark-submit``."""

from tillstar.cli import main

raise SystemExit(main())
