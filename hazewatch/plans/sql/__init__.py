"""Reference SQL (DuckDB dialect) stating what each job returns, used by the tests.

Each ``.sql`` file beside this module is one query over views named after the tables.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
