"""Entry point for `python -m boxtally.llm JOB`, which adds the corpus queries to the main CLI."""

import inspect

from boxtally.cli import main
from boxtally.llm import queries
from boxtally.registry import job

if __name__ == "__main__":
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            job(query)
    main()
