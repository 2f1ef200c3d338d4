"""Controller tracking error, excluding outliers such as temperature ramps and door openings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellarscope.operators.clipping import ClippingRule, clipped_statistics
from cellarscope.sources.catalog import Catalog, Source

# ``slack`` is a tolerance that stops rounding error from clipping a zero-variance series.
OUTLIER_CLIPPING_RULE = ClippingRule(deviations=3, slack=1e-6, most_passes=10)


def controller_tracking_error(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each controller's bias and spread around its target by iterative 3-sigma clipping."""
    error = col("temperature_c") - col("target_temperature_c")
    errors = Catalog.of(spark, source).controller_readings.withColumn("error_c", error)
    return clipped_statistics(
        errors, "device_id", "error_c", OUTLIER_CLIPPING_RULE
    ).withColumnsRenamed(
        {"mean": "bias_c", "deviation": "spread_c", "passes": "rounds"}
    )
