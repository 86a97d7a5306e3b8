"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<name>.sql`` file computes, over tables registered as views under their own names,
what the job of the same name returns. They serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    """The reference SQL stored as ``sql/<name>.sql``; ``{other}`` in it is the SQL of another job."""
    text = (_SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda other: f"({sql_text(other[1])})", text)


def available() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
