"""DuckDB statements of what several jobs return, used to test them.

Each ``<job>.sql`` file here is plain SQL over the input tables registered
as views under their own names (``feed_files``, ``realized_rows``, ...).
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file of this package."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
