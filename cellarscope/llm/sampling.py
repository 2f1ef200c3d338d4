"""Size-limited training samples for classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from cellarscope.llm.columns import text_or_empty
from cellarscope.sources.files import materialize


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` labelled documents, sampled by id hash.

    Null ids and labels other than 0 and 1 are ignored. Rows are deduplicated by id and by text so
    that duplicates carry no extra weight; conflicting labels resolve to 1. The sampled ids are
    broadcast, so the corpus is scanned but not shuffled.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1) & isnotnull("doc_id"))
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sampled_labels = labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
