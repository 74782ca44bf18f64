"""Reference SQL stating what some jobs return, for testing them against an independent engine.

Each ``NAME.sql`` file sits in a ``sql`` folder beside the module that implements job NAME and is
written for DuckDB over the landed tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent.parent


def _load() -> dict[str, str]:
    out = {}
    for path in sorted(_ROOT.glob("*/sql/*.sql")):
        out[path.stem] = path.read_text()
    return out


ORACLE_SQL: dict[str, str] = _load()
