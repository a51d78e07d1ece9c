"""DuckDB SQL stating what some of the jobs return.

Each ``sql/<query>.sql`` file is a plain statement over the landed tables,
registered as views under their table names. The tests run it with DuckDB and
compare its rows with the job's.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every statement shipped with the library."""
    folder = resources.files("huckline.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
