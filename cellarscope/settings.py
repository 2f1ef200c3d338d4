"""Defaults and session options that control task sizing."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Jobs take an as-of timestamp so that runs are reproducible. If it is omitted, the job warns and
# falls back to this value, which is where the sample data ends.
DEFAULT_AS_OF = datetime(2025, 4, 7, 5, tzinfo=UTC)


@dataclass(frozen=True)
class Setting:
    """An integer Spark session option. Settings affect query plans, never results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Inputs up to this size fit in a single task, so their key groups are not split into slices.
SLICE_THRESHOLD_BYTES = Setting("spark.cellarscope.sliceAboveBytes", 256 * 1024)

# Above this input size, rows are counted first to find slices that need further splitting.
MEASURE_THRESHOLD_BYTES = Setting(
    "spark.cellarscope.measureAboveBytes", 256 * 1024 * 1024
)

# Target number of rows per key for a single task.
GROUP_ROWS = Setting("spark.cellarscope.groupRows", 500_000)

# Maximum total source file size for the broadcast side of a join.
BROADCAST_BYTES = Setting("spark.cellarscope.broadcastBytes", 10 * 1024 * 1024)

# Maximum number of concurrent language model requests per task.
MODEL_CALLS_PER_TASK = Setting("spark.cellarscope.modelCallsPerTask", 4)
