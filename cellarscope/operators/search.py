"""Multi-pattern substring search, implemented as an equi-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    substring,
    transform,
)

from cellarscope.operators.sizing import lookup_join
from cellarscope.sources.files import materialize

# Longer search terms are joined on a prefix of this length and then checked in full.
MAX_KEY_LENGTH = 24


def with_sort_index(
    df: DataFrame, index_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a unique index that increases in sort order, materialized to keep it stable."""
    return materialize(
        df.orderBy(*order_by).withColumn(index_col, monotonically_increasing_id())
    )


def substring_join(
    terms: DataFrame,
    term_col: str,
    documents: DataFrame,
    text_col: str,
    document_id_col: str,
) -> DataFrame:
    """Join each distinct search term to every document that contains it.

    Documents are indexed by their substrings of the lengths being searched for, and terms are
    joined to that index. Cost scales with the documents and matches, avoiding a cross join.
    """
    keyed_terms = terms.withColumn("_key", substring(term_col, 1, MAX_KEY_LENGTH))
    lengths = keyed_terms.agg(collect_set(F.length("_key"))).scalar()
    text, length = col(text_col), col("_length")
    starts = sequence(lit(1), F.length(text) - length + 1)
    substrings = array_distinct(
        transform(starts, lambda start: text.substr(start, length))
    )
    index = (
        documents.select(document_id_col, text_col, lengths.alias("_lengths"))
        .withColumn("_length", explode("_lengths"))
        .filter(length <= F.length(text))
        .select(document_id_col, explode(substrings).alias("_key"))
    )
    candidates = lookup_join(index, keyed_terms, "_key", "inner").drop("_key")
    return lookup_join(candidates, documents, document_id_col, "inner").filter(
        text.contains(col(term_col))
    )
