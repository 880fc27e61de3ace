"""Back-office lists and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def override_list(overrides: DataFrame, style: str = "export") -> DataFrame:
    """Overrides by start date descending; null reason and author as ``''``.

    ``style='export'`` formats dates as ``dd/MM/yyyy`` and the creation time as ``dd/MM/yyyy HH:mm``
    (UTC); ``style='iso'`` keeps ISO text. A null end date is ``''``.
    """
    day, stamp = ("dd/MM/yyyy", "dd/MM/yyyy HH:mm") if style == "export" else ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")
    blank = F.lit("")
    return overrides.orderBy(F.col("valid_from").desc(), "account_id", "created_at").select(
        "account_id", "advisor", F.date_format("valid_from", day).alias("valid_from"),
        F.coalesce(F.date_format("valid_to", day), blank).alias("valid_to"),
        F.coalesce(F.col("reason"), blank).alias("reason"),
        F.date_format("created_at", stamp).alias("created_at"),
        F.coalesce(F.col("created_by"), blank).alias("created_by"),
    )
