"""Reference SQL for the jobs, one ``sql/<job>.sql`` file per job.

Each file is a DuckDB query over the platform tables registered as views
under their table names.  It states what the job returns in plain SQL and is
used to check the Spark job's result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    folder = resources.files(__package__).joinpath("sql")
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in sorted(folder.iterdir(), key=lambda e: e.name) if entry.name.endswith(".sql")}
