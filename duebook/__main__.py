"""CLI entry point for ``python -m duebook`` and ``spark-submit duebook/__main__.py``."""

from duebook.cli import main

raise SystemExit(main())
