"""Forward-return targets and the binary up label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.windows import series
from barforge.schema import TARGET_COLUMNS, refuse_overwrite, require_columns


def add_labels(df: DataFrame, horizon: int = 5, threshold: float = 0.02,
               key: str = "code") -> DataFrame:
    """Append ``future_return`` and ``label``; drop each symbol's last ``horizon`` rows.

    ``future_return = close[i+h] / close[i] - 1`` (null on a missing row,
    null close or zero close); ``label`` is 1 when it reaches the threshold,
    else 0, and a null return gives 0. The tail is cut by position: a row
    stays when a row ``horizon`` places later exists, so interior null
    returns are kept. A horizon of 0 or less gives no rows.
    """
    require_columns(df, [key, "date", "close"], "labels")
    refuse_overwrite(df, TARGET_COLUMNS, "labels")
    if horizon <= 0:
        return (df.withColumns({"future_return": F.lit(None).cast("double"),
                                "label": F.lit(0).cast("long")}).limit(0))
    w = series(key)
    fr = F.try_divide(F.lead("close", horizon).over(w), F.col("close")) - 1
    out = df.withColumns({
        "future_return": fr,
        "_has_tail": F.lead(F.lit(1), horizon).over(w).isNotNull(),
    })
    return (out.where("_has_tail").drop("_has_tail")
            .withColumn("label", F.when(F.col("future_return") >= threshold, 1)
                        .otherwise(0).cast("long")))
