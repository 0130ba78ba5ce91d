"""Size-checked broadcast: replicate a side only when it is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows is replicated to every task; above it the
# join shuffles both sides and adaptive execution splits skewed partitions.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(side: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialize ``side`` once, count it, and broadcast it only under the limit.

    The side is checkpointed to the shared folder first, so the count and
    the join read the same stored rows instead of computing the side twice;
    above the limit the join shuffles and adaptive execution handles skew.
    """
    from gridlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(side.sparkSession)
    stored = side.checkpoint(eager=True)
    n = stored.count()
    return F.broadcast(stored) if n <= row_limit else stored
