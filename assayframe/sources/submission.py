"""Writing predictions in the layout of a submission template.

The template fixes the row order (its own) and the column order (``sig_id``
then the labels).  Long ``(sig_id, label, p)`` predictions are completed with 0
for every template cell they lack, pivoted on the template's label list (a
label-sized list, so the pivot needs no extra pass to find its values), and
sorted by the template's row position before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.functions.columns import ID, q
from assayframe.operators.ensemble import complete_predictions


def wide_predictions(preds_long: DataFrame, template: DataFrame) -> DataFrame:
    """One row per template id in template order, one column per template label, 0 where missing.

    Predictions for ids or labels the template lacks are left out.
    """
    names = [c for c in template.columns if c != ID]
    order = template.select(ID, F.monotonically_increasing_id().alias("_pos"))
    cells = complete_predictions(template, preds_long)
    wide = cells.groupBy(ID).pivot("label", names).agg(F.first("p"))
    return (order.join(wide, ID, "left").orderBy("_pos")
            .select(ID, *[F.coalesce(q(n), F.lit(0.0)).alias(n) for n in names]))


def write_predictions(preds_long: DataFrame, template: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write :func:`wide_predictions` to ``path`` (CSV with a header by default)."""
    write_wide(wide_predictions(preds_long, template), path, fmt)


def write_wide(wide: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write rows in the template's layout as one file; the writing task passes them on one by one."""
    writer = wide.coalesce(1).write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)
