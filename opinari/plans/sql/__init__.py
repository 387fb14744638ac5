"""DuckDB SQL of the expected results, for the jobs whose result SQL can state exactly.

Each file reads the source tables as views named ``raw_comments``, ``comment_lines``,
``prediction_docs`` and ``predict_requests`` and is named for what it computes. The
tests run them next to the Spark jobs and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
