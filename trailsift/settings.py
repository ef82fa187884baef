"""Size limits above which operators partition their work.

Each limit is a session setting. Limits affect how work is distributed across tasks, never results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """A positive integer session setting and its default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Maximum rows per group that a single task may sort or collect.
MAX_GROUP_ROWS = IntSetting("spark.trailsift.maxGroupRows", 200_000)

# Target rows per task, across all groups, in a large sort or aggregation.
ROWS_PER_TASK = IntSetting("spark.trailsift.rowsPerTask", 500_000)

# Maximum rows per basket or bucket from which a single task may generate pairs.
MAX_PAIRING_ROWS = IntSetting("spark.trailsift.maxPairingRows", 1_000)

# Maximum items of one set stored in a single array.
MAX_BLOCK_ITEMS = IntSetting("spark.trailsift.maxBlockItems", 8_192)

# Maximum bytes of new files per micro-batch; a larger backlog is split across several.
MAX_BATCH_BYTES = IntSetting("spark.trailsift.maxBatchBytes", 64 << 30)
