"""Send prompts to a language model from the executors and store the raw replies."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct

from cellarscope.operators.keyed import with_surrogate_ids
from cellarscope.session import register_module_by_value
from cellarscope.settings import MODEL_CALLS_PER_TASK
from cellarscope.sources.catalog import Catalog
from cellarscope.sources.files import materialize
from cellarscope.sources.schemas import MODEL_REPLIES, TableSpec

register_module_by_value(__name__)

# Takes a prompt and returns the reply text, or None if there is none. It is called concurrently
# from multiple threads on the executors.
Model = Callable[[str], str | None]

REQUEST_KEY = ["batch_id", "analysis_time"]

# Delay before each attempt for a prompt, including the first.
RETRY_DELAYS_SECONDS = (0, 0.5, 2)

MODEL_FAILURES = TableSpec(
    "model_failures",
    ("caller", *REQUEST_KEY),
    "caller string, batch_id bigint, analysis_time timestamp, error string",
)


def call_model(catalog: Catalog, model: Model, prompts: DataFrame, caller: str) -> None:
    """Send unanswered prompts to the model and append the raw replies to ``model_replies``.

    Calls that raise are retried. A request that exhausts its retries is kept in ``model_failures``
    until a later run succeeds, without affecting other replies. Replies written here get higher
    IDs than any from the feed, so they take precedence over the feed's retries of the same request.
    """
    max_workers = MODEL_CALLS_PER_TASK.get(catalog.spark)

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_workers) as pool:
            for record_batch in record_batches:
                results = list(
                    pool.map(
                        partial(_call_with_retries, model),
                        record_batch["prompt"].to_pylist(),
                    )
                )
                texts = pa.array([text for text, _ in results], pa.string())
                errors = pa.array([error for _, error in results], pa.string())
                output_batch = record_batch.select(REQUEST_KEY).append_column(
                    "text", texts
                )
                yield output_batch.append_column("error", errors)

    pending_prompts = filter_unanswered(
        catalog, prompts.select(*REQUEST_KEY, "prompt"), caller
    )
    schema = "batch_id long, analysis_time timestamp, text string, error string"
    results = materialize(
        pending_prompts.mapInArrow(process_partition, schema)
    ).withColumn("caller", lit(caller))

    table = catalog.table(MODEL_REPLIES)
    content = array(struct(lit("text").alias("type"), "text"))
    replies = results.dropna(subset=["text"]).withColumn("content", content)
    table.append(with_surrogate_ids(replies, "reply_id", table.read(), REQUEST_KEY))
    catalog.table(MODEL_FAILURES).upsert(
        results.dropna(subset=["error"]), replacing=results
    )


def filter_unanswered(catalog: Catalog, requests: DataFrame, caller: str) -> DataFrame:
    """Return the requests whose batch and analysis time have no reply for this caller yet."""
    existing_replies = catalog.model_replies.filter(col("caller") == caller)
    return requests.join(existing_replies, REQUEST_KEY, "left_anti")


def _call_with_retries(model: Model, prompt: str) -> tuple[str | None, str | None]:
    """Return ``(text, None)`` on success, or ``(None, last_error)`` if every attempt fails."""
    for delay in RETRY_DELAYS_SECONDS:
        time.sleep(delay)
        try:
            return model(prompt), None
        except Exception as error:
            last_error = f"{type(error).__name__}: {error}"
    return None, last_error
