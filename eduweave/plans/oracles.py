"""DuckDB statements stating what some jobs return, used to test them.

Each ``sql/<name>.sql`` file is a self-contained query over the delivered
tables registered as views under their own names. Files whose name starts with
an underscore are shared fragments, included with ``--include <name>``.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _load(name: str) -> str:
    with open(os.path.join(SQL_DIR, name + ".sql"), encoding="utf-8") as fh:
        text = fh.read()
    lines = []
    for line in text.splitlines():
        if line.startswith("--include "):
            lines.append(_load(line.split()[1]).rstrip().rstrip(","))
            lines.append(",")
        else:
            lines.append(line)
    return "\n".join(lines)


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL for every statement in the sql folder."""
    out = {}
    for fname in sorted(os.listdir(SQL_DIR)):
        if fname.endswith(".sql") and not fname.startswith("_"):
            name = fname[:-4]
            out[name] = _load(name)
    return out
