"""Expected-result SQL for the jobs, one ``<job>.sql`` file each.

Each file states in plain SQL (DuckDB dialect, over views named like the
tables) what the job of the same name returns.  The tests run both and
compare; the SQL is never used by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
