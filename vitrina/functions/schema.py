"""Output schemas: select columns in order and cast them to declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_columns(spec: str) -> list[tuple[str, str]]:
    """'a string, b decimal(18,4)' -> [('a', 'string'), ('b', 'decimal(18,4)')]."""
    out, depth, token = [], 0, ""
    for ch in spec:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(token.strip())
            token = ""
        else:
            token += ch
    if token.strip():
        out.append(token.strip())
    pairs = []
    for item in out:
        name, dtype = item.split(" ", 1)
        pairs.append((name.strip("`"), dtype.strip()))
    return pairs


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Project ``df`` onto the columns of ``spec``, casting each one."""
    return df.select(*[F.col(f"`{name}`").cast(dtype).alias(name) for name, dtype in parse_columns(spec)])
