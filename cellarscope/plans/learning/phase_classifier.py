"""A random forest phase classifier, trained on the language model's verdicts as its surrogate."""

from datetime import datetime

from pyspark.ml.classification import RandomForestClassificationModel as Forest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cellarscope.functions.brewing import PHASES, attenuation_percent, phase_number
from cellarscope.functions.clock import (
    HOUR,
    hours_between,
    timestamp_literal,
    add_micros,
)
from cellarscope.operators.asof import Events, as_of_join
from cellarscope.operators.ordered import Following, Previous
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.batches import BATCH_COLUMNS, is_active
from cellarscope.plans.learning.training import (
    MISSING_VALUE_SENTINEL,
    assemble_features,
    is_held_out,
)
from cellarscope.plans.phases.log import get_verdict_log
from cellarscope.settings import DEFAULT_AS_OF
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import Folder, cached, materialize
from cellarscope.sources.sensors import CONTROLLER, PILL, Sensor
from cellarscope.sources.table import COMMIT_MARKER

# Lag offsets for each sensor's features, in hours before a check.
PILL_LOOKBACKS = (0, 8, 24, 48)
CONTROLLER_LOOKBACKS = (0, 24)

RANDOM_FOREST_PARAMS = {
    "numTrees": 12,
    "maxDepth": 9,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.5",
    "seed": 7,
}


def learned_phase_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Train on the logged verdicts, save the model, and return each verdict with its prediction."""
    catalog = Catalog.of(spark, source)
    examples = _build_examples(catalog)
    return with_predicted_phase(examples, _train_and_save(catalog, examples)).select(
        "log_id",
        "batch_id",
        is_held_out().alias("is_test"),
        col("phase").alias("label"),
        "predicted_phase",
    )


def learned_phase_verdicts(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the saved classifier's predicted phase and confidence for each active batch.

    If the warehouse has no classifier yet, one is trained and saved first.
    """
    catalog = Catalog.of(spark, source)
    model = load_phase_model(catalog) or _train_and_save(
        catalog, _build_examples(catalog)
    )
    active_batches = catalog.batches.filter(is_active())
    checks = active_batches.select(
        "batch_id", timestamp_literal(as_of).alias("checked_at")
    )
    predictions = with_predicted_phase(with_phase_features(catalog, checks), model)
    return predictions.select("batch_id", "checked_at", "predicted_phase", "confidence")


def load_phase_model(catalog: Catalog) -> Forest | None:
    """Load the latest committed model from the warehouse, or return None if there is none."""
    versions_folder = _get_model_versions_folder(catalog)
    committed = [
        version
        for version in versions_folder.names()
        if versions_folder.holds(f"{version}/{COMMIT_MARKER}")
    ]
    return Forest.load(f"{versions_folder.path}/{committed[-1]}") if committed else None


def with_predicted_phase(examples: DataFrame, model: Forest | None) -> DataFrame:
    """Add ``predicted_phase`` and its ``confidence`` to rows with features.

    Without a model, the prediction defaults to the first phase with zero confidence.
    """
    if model is None:
        return examples.withColumns(
            {"predicted_phase": lit(PHASES[0]), "confidence": lit(0.0)}
        )
    scored = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return scored.withColumns(
        {
            "predicted_phase": get(lit(list(PHASES)), col("prediction").cast("int")),
            "confidence": array_max(vector_to_array(col("probability"))),
        }
    )


def with_phase_features(catalog: Catalog, checks: DataFrame) -> DataFrame:
    """Add point-in-time telemetry ``features``, as of ``checked_at``, to rows of known batches."""
    join_keys = ["batch_id", "checked_at"]
    batches = catalog.batches.select(*BATCH_COLUMNS)
    batch_checks = materialize(
        lookup_join(checks.select(*join_keys).distinct(), batches, "batch_id", "inner")
    )
    pill_lags = _get_lagged_readings(
        catalog, batch_checks, PILL, "gravity_sg", PILL_LOOKBACKS
    )
    controller_lags = _get_lagged_readings(
        catalog, batch_checks, CONTROLLER, "target_temperature_c", CONTROLLER_LOOKBACKS
    )

    og = col("pill_first.value")
    latest_pill = col("pill_0")
    latest_controller = col("controller_0")
    features = [
        hours_between("start_date", "checked_at"),
        hours_between(latest_pill["at"], "checked_at"),
        attenuation_percent(og, latest_pill["value"]),
        *(
            try_divide(col(f"pill_{lag}.value") - latest_pill["value"], og - 1)
            for lag in PILL_LOOKBACKS[1:]
        ),
        latest_pill["temperature_c"],
        *(
            latest_pill["temperature_c"] - col(f"pill_{lag}.temperature_c")
            for lag in (24, 48, "first")
        ),
        latest_pill["temperature_c"] - latest_controller["temperature_c"],
        latest_controller["value"],
        *(
            latest_controller["value"] - col(f"controller_{lag}.value")
            for lag in (24, "first")
        ),
    ]
    check_features = pill_lags.join(controller_lags, [*join_keys, "start_date"]).select(
        *join_keys,
        assemble_features(features, missing=MISSING_VALUE_SENTINEL).alias("features"),
    )
    return checks.join(check_features.hint("merge"), join_keys)


def _get_lagged_readings(
    catalog: Catalog,
    checks: DataFrame,
    sensor: Sensor,
    value_column: str,
    lookbacks: tuple[int, ...],
) -> DataFrame:
    """Return the batch's ``<sensor>_first`` and lagged ``<sensor>_<hours>`` readings per check."""
    lookup_times = {
        str(lag): add_micros("checked_at", -lag * HOUR) for lag in lookbacks
    }
    lookup_times["first"] = add_micros("start_date", -1)
    lookups = array(
        *(
            struct(lit(name).alias("look"), timestamp.alias("look_at"))
            for name, timestamp in lookup_times.items()
        )
    )
    reading = struct(
        col("time_utc").alias("at"), col(value_column).alias("value"), "temperature_c"
    )
    group_keys = ["batch_id", "checked_at", "start_date"]
    joined = as_of_join(
        checks.select(*group_keys, sensor.batch_column, inline(lookups)),
        sensor.batch_column,
        "look_at",
        Events(
            catalog.read(sensor.readings).dropna(subset=[value_column, "temperature_c"])
        ),
        before=Previous(reading),
        after=Following(reading),
    )

    def pivot_reading(name: str) -> Column:
        matched = col("after" if name == "first" else "before")
        in_batch = matched["at"].between(col("start_date"), col("checked_at"))
        is_valid_match = (col("look") == name) & in_batch
        fields = (
            F.max(when(is_valid_match, matched[field])).alias(field)
            for field in ("at", "value", "temperature_c")
        )
        return struct(*fields).alias(f"{sensor.name}_{name}")

    return joined.groupBy(*group_keys).agg(*map(pivot_reading, lookup_times))


def _build_examples(catalog: Catalog) -> DataFrame:
    checks = get_verdict_log(catalog).filter(col("phase").isin(*PHASES))
    return materialize(with_phase_features(catalog, checks))


def _train_and_save(catalog: Catalog, examples: DataFrame) -> Forest | None:
    """Train, save and return a new model version, or return None if the training set is empty."""
    label_metadata = {"ml_attr": {"type": "nominal", "vals": PHASES}}
    label = (phase_number("phase") - 1).alias("label", metadata=label_metadata)
    # Bootstrap sampling depends on partitioning and row order, so fix both for reproducibility.
    training = (
        examples.filter(~is_held_out())
        .repartition(
            int(catalog.spark.conf.get("spark.sql.shuffle.partitions")), "log_id"
        )
        .sortWithinPartitions("log_id")
        .select(array_to_vector("features").alias("features"), label)
    )
    with cached(training):
        if training.isEmpty():
            return None
        model = RandomForestClassifier(**RANDOM_FOREST_PARAMS).fit(training)
    versions_folder = _get_model_versions_folder(catalog)
    version = f"{max(map(int, versions_folder.names()), default=0) + 1:010d}"
    model.save(f"{versions_folder.path}/{version}")
    versions_folder.touch(f"{version}/{COMMIT_MARKER}")
    return model


def _get_model_versions_folder(catalog: Catalog) -> Folder:
    return Folder(catalog.spark, f"{catalog.warehouse}/models/phase_classifier")
