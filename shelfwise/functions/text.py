"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware (the (?U) flag makes \s match
# no-break and other Unicode spaces too).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def fold_name(c: Column | str) -> Column:
    """Name used to spot variants: edge white space removed, then Unicode lower case."""
    x = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(x, _EDGE_SPACE, ""))
