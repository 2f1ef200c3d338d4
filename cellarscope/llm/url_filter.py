"""Allow or block pages by URL using explicit rules, falling back to gradient-boosted trees."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    log1p,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from cellarscope.llm.columns import pack_rows, unpack_rows
from cellarscope.sources.files import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query string after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Suffixes that are count- and target-encoded from the training sample: the host's top-level
# domain and the path's file extension.
_SUFFIX_PATTERNS = {
    "host": r"\.([^.:]{1,63})(?::[0-9]*)?\z",
    "path": r"\.([A-Za-z0-9]{1,8})\z",
}

# Pseudo-count that smooths each suffix's block rate towards the overall rate.
_PRIOR_URLS = 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """The training block rate and suffix counts, plus a GBT model if both classes were present."""

    block_rate: float
    suffix_counts: DataFrame
    trees: GBTClassificationModel | None = None


def train_url_model(
    labelled_urls: DataFrame,
    max_rows: int = 50_000,
    n_trees: int = 16,
    max_depth: int = 3,
    seed: int = 0,
) -> UrlModel:
    """Train a GBT classifier on lexical features of rows with a ``url`` and a boolean ``blocked``.

    Up to ``max_rows`` distinct URLs are sampled by hash, which also bounds the size of the
    broadcast suffix counts. Rows with a null URL or label are ignored, and conflicting labels
    resolve to blocked. With only one class, the model always predicts that class; with no
    training rows, it allows every URL.
    """
    valid_urls = labelled_urls.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna()
    distinct_urls = valid_urls.groupBy("url").agg(F.max("label").alias("label"))
    sampled_urls = distinct_urls.orderBy(xxhash64("url", lit(seed)), "url").limit(
        max_rows
    )
    sample = _with_url_parts(materialize(sampled_urls))
    block_rate = sample.agg(avg("label")).first()[0] or 0.0

    suffixes = sample.select(
        "label", explode(array(*map(_suffix, _SUFFIX_PATTERNS))).alias("suffix")
    )
    counts = suffixes.groupBy("suffix").agg(
        count("*").alias("urls"), F.sum("label").alias("bad")
    )
    model = UrlModel(block_rate, materialize(counts))
    if block_rate in (0, 1):
        return model
    gbt = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, maxBins=64, seed=seed
    )
    gbt_model = gbt.fit(
        materialize(_with_features(sample, model).select("features", "label"))
    )
    return UrlModel(block_rate, model.suffix_counts, gbt_model)


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each ``url``.

    The host is parsed after the first ``://``, with ASCII letters lowercased. The longest matching
    rule takes precedence, and block rules win ties. If no rule matches, ``rule`` is null and the
    page is blocked when the model's score is at or above the threshold. No shuffle is required.

    A URL that is null or lacks ``://`` gets an empty host and path and is classified by the model.
    Every row is classified, including duplicates. Existing columns with an output name are
    overwritten; other columns pass through.
    """
    urls = _with_url_parts(
        pack_rows(pages, url=coalesce(col("url").cast("string"), lit("")))
    )
    if model.trees is None:
        score = lit(model.block_rate)
    else:
        urls = model.trees.transform(_with_features(urls, model))
        score = vector_to_array(col("probability"))[1]

    rule_matches = (
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    )
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    verdict = coalesce(best_match[1], when(score >= threshold, BLOCK).otherwise(ALLOW))
    return unpack_rows(
        urls,
        host="host",
        path="path",
        rule=best_match[0],
        verdict=verdict,
        block_score=score,
    )


def _with_url_parts(urls: DataFrame) -> DataFrame:
    host, path, query = (
        regexp_extract("url", _URL_PATTERN, group) for group in (1, 2, 3)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"host": lowercase_host, "path": path, "query": query})


def _suffix(part: str) -> Column:
    return concat(
        lit(f"{part}."), lower(regexp_extract(part, _SUFFIX_PATTERNS[part], 1))
    )


def _with_features(urls: DataFrame, model: UrlModel) -> DataFrame:
    def count_matches(part: str, pattern: str) -> Column:
        return regexp_count(part, lit(pattern))

    def digit_ratio(part: str) -> Column:
        return count_matches(part, "[0-9]") / greatest(length(part), lit(1))

    features = [
        *(length(part) for part in ("url", "host", "path", "query")),
        count_matches("host", "[^.]+"),
        count_matches("path", "[^/]+"),
        count_matches("query", "[^&;]+"),
        count_matches("host", "-"),
        *(
            feature_fn(part)
            for feature_fn in (digit_ratio, _entropy)
            for part in ("host", "url")
        ),
    ]
    for part in _SUFFIX_PATTERNS:
        suffix_counts = model.suffix_counts.toDF(
            f"{part}_suffix", f"{part}_urls", f"{part}_bad"
        )
        urls = urls.join(
            broadcast(suffix_counts), _suffix(part) == col(f"{part}_suffix"), "left"
        )
        n_urls, n_blocked = (
            coalesce(f"{part}_{name}", lit(0)) for name in ("urls", "bad")
        )
        features += [
            log1p(n_urls),
            (n_blocked + _PRIOR_URLS * model.block_rate) / (n_urls + _PRIOR_URLS),
        ]
    return urls.withColumn("features", array_to_vector(array(*features)))


def _entropy(part: str) -> Column:
    """Return the character-level Shannon entropy in bits, treating all non-ASCII as one symbol."""

    def compute_entropy(text: Column) -> Column:
        def add_entropy_term(acc: Column, character: Column) -> Column:
            probability = 1 - length(replace(text, character)) / length(text)
            return acc - probability * log2(probability)

        return aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)

    # Wrap in a single-element array so the replacement is evaluated once, not once per character.
    wrapped_text = array(regexp_replace(part, r"[^\x00-\x7F]", "\x7f"))
    return when(
        length(part) > 0, transform(wrapped_text, compute_entropy)[0]
    ).otherwise(0.0)
