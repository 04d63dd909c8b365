"""Column-name helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed unchanged in a cleaned column name.
SAFE_NAME_CLASS = "A-Za-z0-9_"


def clean_name(name: str) -> str:
    """Replace each character outside [A-Za-z0-9_] with '_', one for one."""
    return re.sub(f"[^{SAFE_NAME_CLASS}]", "_", name)
