"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<name>.sql`` file reads the raw tables as views named after them.
Fleet report files may refer to ``clean_log``, the cleaned log, which is
defined once in ``sql/fleet_clean_log.sql`` and prepended as a CTE.
"""

from __future__ import annotations

from importlib import resources

_CLEAN_CTE_USERS_PREFIX = "-- uses: clean_log"


def _read(name: str) -> str:
    return resources.files("opsframe.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def load_oracle_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    out: dict[str, str] = {}
    folder = resources.files("opsframe.plans").joinpath("sql")
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if not entry.name.endswith(".sql"):
            continue
        name = entry.name[:-4]
        text = entry.read_text("utf-8").strip().rstrip(";")
        if text.startswith(_CLEAN_CTE_USERS_PREFIX):
            clean = _read("fleet_clean_log").strip().rstrip(";")
            body = text.split("\n", 1)[1].lstrip()
            if body[:5].upper() == "WITH ":
                text = f"WITH clean_log AS (\n{clean}\n),\n{body[5:]}"
            else:
                text = f"WITH clean_log AS (\n{clean}\n)\n{body}"
        out[name] = text
    return out
