"""Reference SQL for the jobs, written independently for DuckDB.

Each ``<job>.sql`` file sits beside the code of the job it checks and reads
the tables as views named after them. Files that build on the routed
deliveries start right after the shared routing CTEs
(``sources/routed_deliveries.sql.part``), which are prepended here so every
query is one self-contained statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_ROUTING = _ROOT / "sources" / "routed_deliveries.sql.part"


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every ``.sql`` file in the package."""
    routing = _ROUTING.read_text(encoding="utf-8").strip()
    out = {}
    for p in sorted(_ROOT.rglob("*.sql")):
        text = p.read_text(encoding="utf-8")
        if "routed_deliveries" in text or "mapping_deliveries" in text:
            text = routing + "\n" + _body(text)
        out[p.stem] = text
    # A job over another job's result embeds that job's SQL.
    for name, text in out.items():
        out[name] = re.sub(r"\(JOB (\w+)\)", lambda m: "(" + _body(out[m[1]]) + ")", text)
    return out
