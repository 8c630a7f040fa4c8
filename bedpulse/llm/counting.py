"""Select the most frequent rows of a count table without a global sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedpulse.scratch import Counted

_BINS_PER_DOUBLING = 4


def filter_most_frequent(counts: Counted, column: str, max_rows: int) -> DataFrame:
    """Return all rows whose `column` reaches a cutoff chosen to keep at most `max_rows` rows.

    Values in `column` must be positive. The cutoff comes from a log-scale histogram, which has
    fewer than 256 bins regardless of table size.
    """
    if counts.size <= max_rows:
        return counts.rows
    bin_col = F.floor(F.log2(column) * _BINS_PER_DOUBLING)
    running_total = 0
    for bin_id, row_count in sorted(
        counts.rows.groupBy(bin_col).count().collect(), reverse=True
    ):
        running_total += row_count
        if running_total > max_rows:
            return counts.rows.where(bin_col > bin_id)
    return counts.rows
