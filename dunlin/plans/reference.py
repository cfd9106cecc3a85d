"""Reference SQL of the jobs whose result can be stated exactly.

Each ``sql/NAME.sql`` states, in plain SQL over the feeds registered as views
under their table names, what job ``NAME`` returns with the default
parameters.  They are written independently of the DataFrame code and serve as
its test: the two must return the same rows.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    text = resources.files("dunlin.plans").joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda m: f"(\n{reference_sql(m[1])}\n)", text)


def reference_names() -> list[str]:
    folder = resources.files("dunlin.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
