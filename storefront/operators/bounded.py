"""Size-checked broadcast of small join sides."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.session import checkpoint_root

# Largest small side, in rows, that is shipped to every executor.  Per-period
# maxima hold one row per period, so a log spanning a century stays far below.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_bounded(
    small: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    cached: list[DataFrame] | None = None,
) -> DataFrame:
    """Mark ``small`` for broadcast only after checking its row count.

    The size check and the later join share one computation: the side is
    persisted and added to ``cached`` for release later or, without such a
    list, checkpointed, which leaves nothing to release.
    Above ``max_rows`` it is returned unmarked, and Spark plans a shuffle
    join (or adaptive execution re-plans at run time).
    """
    if cached is None:
        checkpoint_root(small.sparkSession)
        small = small.checkpoint()
    else:
        small = small.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(small)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small
