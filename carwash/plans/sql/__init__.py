"""DuckDB SQL stating what some jobs return, one ``<job>.sql`` file each,
over views named after the registry tables. Tests compare each job with its
SQL on the same tables.

A file whose first line is ``-- @<fragment> ...`` continues the common
table expressions of those fragments, chained in order after one ``WITH``:
``feed_parsed`` (the parsed feed lines), ``registry_rows`` (which rows cleaning
learns from and which it cleans) and ``cleaning_audit`` (repairs of doors and
model years).
"""

from __future__ import annotations

from importlib import resources

INCLUDE = "-- @"
FRAGMENTS = {"feed_parsed", "registry_rows", "cleaning_audit"}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_text(name: str) -> str:
    text = _read(name)
    if text.startswith(INCLUDE):
        first, rest = text.split("\n", 1)
        fragments = first[len(INCLUDE):].split()
        unknown = [f for f in fragments if f not in FRAGMENTS]
        if unknown:
            raise ValueError(f"unknown SQL fragments {unknown} in {name}.sql")
        ctes = ",\n".join(_read(f).strip().rstrip(",") for f in fragments)
        text = "WITH\n" + ctes + "\n" + rest
    return text


def available() -> list[str]:
    names = (p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
    return sorted(n for n in names if n not in FRAGMENTS)
