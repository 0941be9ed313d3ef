"""Entry point for ``python -m foldsmith``."""

from foldsmith.cli import main

raise SystemExit(main())
