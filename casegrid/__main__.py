"""Run one query over a folder of landed tables and write its result as Parquet.

    python -m casegrid QUERY TABLES_DIR OUTPUT_DIR

QUERY is the name of a function in ``casegrid.plans`` (for example
``national_summary`` or ``inventory_balance``).
"""

from __future__ import annotations

import sys

from casegrid.plans import cases, crawl, pages, streams, supplies
from casegrid.session import build_session

_MODULES = (cases, supplies, crawl, pages, streams)


def find_query(name: str):
    for module in _MODULES:
        query = getattr(module, name, None)
        if callable(query) and not name.startswith("_") and query.__module__ == module.__name__:
            return query
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__)
        return 2
    name, tables_dir, output = argv
    spark = build_session()
    find_query(name)(spark, tables_dir).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
