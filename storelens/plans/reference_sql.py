"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<query>.sql`` file answers one query over the landed tables
registered as views under their own names. Files whose first line is
``-- uses: <name>`` continue the CTE chain of ``sql/<name>.sql``. The
statements are kept independent of the Spark code so tests can compare
the two.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "storelens.plans"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files(_PACKAGE).joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return [n for n in names if not _read(n).startswith("-- defines:")]


def reference_sql(name: str) -> str:
    """The full statement for ``name`` with any shared CTEs prepended.

    Header lines ``-- uses: <base>`` and ``-- and: <fragment>`` name the
    CTE chain to continue: the base statement first, then each fragment.
    """
    lines = _read(name).split("\n")
    chain = []
    while lines and (lines[0].startswith("-- uses:") or lines[0].startswith("-- and:")):
        chain.append(lines.pop(0).split(":", 1)[1].strip())
    body = "\n".join(lines)
    if not chain:
        return body
    parts = [reference_sql(chain[0])] + [reference_sql(extra) for extra in chain[1:]]
    return "\n".join(parts + [body])
