"""SQL statements of what the standard jobs return, for checking them against another engine.

Each ``<name>.sql`` beside the job modules states, in plain SQL over the
feed tables registered as views under their own names, what the job of the
same name returns.
"""

from __future__ import annotations

import glob
import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "jobs")


def oracle_queries() -> dict[str, str]:
    out = {}
    for path in sorted(glob.glob(os.path.join(SQL_DIR, "*.sql"))):
        with open(path, encoding="utf-8") as fh:
            out[os.path.splitext(os.path.basename(path))[0]] = fh.read()
    return out
