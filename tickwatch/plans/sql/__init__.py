"""DuckDB SQL stating the exact result of the jobs, over views named after
the input tables.  Used to check the Spark jobs.

A file whose first line is ``-- uses: feature_frame`` reads the shared
feature frame (``feature_frame.sql``) as a table of that name.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)
_USES = "-- uses: feature_frame"


def sql_path(name: str) -> str:
    return os.path.join(_HERE, f"{name}.sql")


def load_sql(name: str) -> str:
    """The SQL of job ``name``, with the feature frame attached when used."""
    with open(sql_path(name)) as f:
        body = f.read()
    if body.startswith(_USES):
        with open(sql_path("feature_frame")) as f:
            frame = f.read()
        return f"WITH feature_frame AS (\n{frame}\n)\nSELECT * FROM (\n{body}\n)"
    return body
