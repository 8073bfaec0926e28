"""Named, optionally cached views for SQL users of the log."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

# Daily counts over a view of the parsed log (columns event_type, date).
DAILY_COUNTS_SQL = """
SELECT
  count_if(event_type = 'view')             AS num_views,
  count_if(event_type = 'cart')             AS num_carts,
  count_if(event_type = 'remove_from_cart') AS num_remove_from_carts,
  count_if(event_type = 'purchase')         AS num_purchases,
  count(event_type)                         AS num_events,
  date
FROM {view}
GROUP BY date
"""


def register(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Name ``df`` as a session view for SQL; optionally keep it cached.

    Only the columns that the SQL needs are worth caching, so callers should
    project first.  The cache spills to disk rather than failing.
    """
    if cache:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.createOrReplaceTempView(name)
    return df
