"""Reference SQL of the reports, in DuckDB's dialect, used to test the Spark plans.

Each ``<name>.sql`` states what the job ``name`` returns, over views named after the
input tables. Files may start with ``-- with: <prefix>`` lines naming shared common
table expressions (``<prefix>.cte.sql``) that are placed in front of them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _ctes(name: str) -> list[str]:
    text = (HERE / f"{name}.cte.sql").read_text()
    out = []
    for line in text.splitlines():
        if line.startswith("-- with: "):
            out.extend(_ctes(line[len("-- with: "):].strip()))
    out.append("\n".join(line for line in text.splitlines() if not line.startswith("-- with: ")))
    return out


def reference_sql(name: str) -> str:
    """The full SQL of one report, shared expressions expanded."""
    text = (HERE / f"{name}.sql").read_text()
    lines = text.splitlines()
    prefixes, body = [], []
    for line in lines:
        if line.startswith("-- with: "):
            for cte in _ctes(line[len("-- with: "):].strip()):
                if cte not in prefixes:
                    prefixes.append(cte)
        else:
            body.append(line)
    body_text = "\n".join(body).strip()
    if not prefixes:
        return body_text
    ctes = ",\n".join(p.strip().rstrip(",") for p in prefixes)
    if body_text.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body_text[5:]}"
    return f"WITH {ctes}\n{body_text}"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in HERE.glob("*.sql") if not p.name.endswith(".cte.sql"))
