"""Entry point for ``python -m foldsmith.llm``, which exposes the corpus jobs as subcommands."""

from foldsmith.cli import get_module_jobs, main
from foldsmith.llm import queries

raise SystemExit(main(jobs=get_module_jobs(queries)))
