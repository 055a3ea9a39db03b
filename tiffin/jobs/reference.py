"""Reference SQL for the jobs, written for DuckDB over the stored tables.

Each ``sql/<job>.sql`` states, in plain SQL, what the job of the same name
returns; the test suite runs it over the same Parquet tables and compares.
``{master}`` stands for ``name_master.sql`` and
``{replies}`` for ``parse_model_replies.sql``.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("tiffin.jobs").joinpath("sql", f"{name}.sql").read_text("utf-8")


def available() -> list[str]:
    folder = resources.files("tiffin.jobs").joinpath("sql")
    names = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "name_master")


def reference_sql(name: str) -> str:
    """The complete, runnable reference query for job ``name``."""
    text = _read(name)
    if "{master}" in text:
        text = text.replace("{master}", _read("name_master"))
    if "{replies}" in text:
        text = text.replace("{replies}", _read("parse_model_replies"))
    return text
