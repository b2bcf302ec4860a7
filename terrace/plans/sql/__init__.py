"""DuckDB statements that state what a query returns, for comparison in tests.

Each file is named for the query it checks and reads the raw source tables
under their own names (``quotes``, ``esg_scores``, ``energy_capacity``,
``companies``, ``countries``, ``technologies``). A statement may use another
one as a subquery by writing its name between ``@`` signs, e.g.
``FROM @silver_quotes@ AS s``. Run-clock columns (``processed_timestamp``,
``ingestion_timestamp``) are left out.
"""

from __future__ import annotations

import re
from importlib import resources

_REF = re.compile(r"@([a-z0-9_]+)@")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The statement for ``name`` with every ``@other@`` expanded to a subquery."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")
    return _REF.sub(lambda m: f"(\n{load(m.group(1))}\n)", text)
