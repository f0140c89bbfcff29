"""Column roles of assay tables and small Column helpers.

A sample table has an id, three condition columns and numeric feature
blocks.  Block membership is decided once, by an anchored name pattern, so a
derived column such as ``g_0_squared`` never joins block ``g``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID = "sig_id"
GROUP = "drug_id"
CONDITIONS = ("cp_type", "cp_time", "cp_dose")
TREATED = "trt_cp"
CONTROL = "ctl_vehicle"

# Block name -> anchored pattern: the prefix, an underscore and digits only.
BLOCK_PATTERNS = {
    "g": re.compile(r"^g_(\d+)$"),
    "c": re.compile(r"^c_(\d+)$"),
}
BLOCKS = ("g", "c")


def block_columns(columns: Iterable[str], block: str) -> list[str]:
    """Names of one block, ordered by numeric suffix (g_2 before g_10)."""
    pattern = BLOCK_PATTERNS[block]
    found = [(int(m.group(1)), name) for name in columns if (m := pattern.match(name))]
    return [name for _, name in sorted(found)]


def feature_columns(columns: Iterable[str], blocks: Sequence[str] = BLOCKS) -> list[str]:
    """All block columns: block g first, then block c, each in suffix order."""
    cols = list(columns)
    return [name for block in blocks for name in block_columns(cols, block)]


def label_columns(df: DataFrame, key: str = ID) -> list[str]:
    """Label columns of a wide label table in table order (everything but the key)."""
    return [c for c in df.columns if c != key]


def q(name: str) -> Column:
    """Column reference that tolerates hyphens and leading digits in names."""
    return F.col(f"`{name}`")


def clean(col: Column | str) -> Column:
    """NaN becomes NULL so that every statistic skips it like a missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def block_array(names: Sequence[str], nan_as_null: bool = True) -> Column:
    """Pack block columns into one ``array<double>`` in the given order."""
    cols = [clean(q(n)) if nan_as_null else q(n).cast("double") for n in names]
    return F.array(*cols) if cols else F.array().cast("array<double>")


def lit_array(values: Sequence, dtype: str = "double") -> Column:
    """A literal array, folded to one constant by the optimizer.

    Long arrays are passed as one JSON string literal and parsed once during
    constant folding, which keeps the expression tree small.  NULL elements
    stay NULL.
    """
    vals = [None if v is None or (isinstance(v, float) and v != v) else v for v in values]
    if len(vals) <= 64:
        return F.array(*[F.lit(v) for v in vals]).cast(f"array<{dtype}>")
    return F.from_json(F.lit(json.dumps(vals)), f"array<{dtype}>")


def present(x: Column) -> Column:
    """True for a value that is neither NULL nor NaN."""
    return x.isNotNull() & ~F.isnan(x)
