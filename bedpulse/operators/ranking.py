"""Top-N selection without a global sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, with their 1-based rank as `place`.

    Each task keeps its local top `n`, so there is no global sort and the window sees only `n` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(n).select(rank, "*")
