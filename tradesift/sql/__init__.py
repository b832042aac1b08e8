"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file computes the same result as the job of that name in
``tradesift.jobs`` over the input tables registered as views; tests compare
the two.  Some start from a table ``classified``: every message with its
disposition, which the tests work out by a plain reading of the rules.
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    """The SQL text of ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def needs_classified(name: str) -> bool:
    return bool(re.search(r"\bclassified\b", load(name)))
