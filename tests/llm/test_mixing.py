"""Tests for data mixing.

Token budgets are checked against hand-computed values, and sampled rows against a sequential scan
of each leaf's epochs.
"""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from cellarscope.llm.mixing import ANY, Mixture, leaf_budgets, mix
from cellarscope.settings import GROUP_ROWS
from tests.conftest import options
from tests.llm.corpus import EDGE_CASE_TEXTS, get_executed_plan, table, split_words

SCHEMA = "doc_id long, text string, lang string, source string"
AVAILABLE_TOKENS = {
    ("web", "en", "a"): 10_000,
    ("web", "en", "b"): 50,
    ("web", "de", "a"): 10_000,
    ("books", "en", "c"): 100,
    ("books", None, "c"): 1_000,
}


def compute_budgets(spark, mixture: Mixture) -> list[int | None]:
    leaves_df = table(
        spark, list(AVAILABLE_TOKENS.items()), "leaf array<string>, tokens long"
    )
    budget_by_leaf = {
        tuple(row.leaf): row.budget
        for row in leaf_budgets(leaves_df, 3, mixture).collect()
    }
    return [budget_by_leaf.get(path) for path in AVAILABLE_TOKENS]


def test_shortfall_is_redistributed_to_siblings_without_changing_ancestor_budgets(
    spark,
):
    mixture = Mixture({("web",): 3, ("web", "en"): 2}, tokens=1200)
    assert compute_budgets(spark, mixture) == [550, 50, 300, 100, 200]


def test_shortfall_propagates_upward_when_siblings_are_exhausted(spark):
    assert compute_budgets(spark, Mixture(tokens=6200, max_epochs=2)) == [
        1900,
        100,
        2000,
        200,
        2000,
    ]


def test_zero_weight_nodes_are_excluded_and_budgets_sum_to_target(spark):
    weights = {(ANY, "en"): 0, ("web", "en"): 1, (ANY, None): 1 / 3}
    budgets = compute_budgets(spark, Mixture(weights, tokens=2101))
    assert budgets[3:] == [None, 1000] and sum(budgets[:3]) == 1101
    assert compute_budgets(spark, Mixture(share=5)) == list(AVAILABLE_TOKENS.values())
    with pytest.raises(ValueError, match="not negative"):
        Mixture({("web",): -1})


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["small", None]
    rows = [
        (n, "w " * rng.randrange(30), rng.choice(["en", "de"]), rng.choice(sources))
        for n in range(3000)
    ]
    return table(spark, rows, SCHEMA)


@pytest.mark.parametrize("group_rows", [500_000, 2])
def test_selects_shortest_prefix_of_epochs_that_meets_each_leaf_budget(
    spark, corpus, group_rows
):
    all_epochs_df = mix(
        corpus, ["lang", "source"], Mixture(share=3, max_epochs=3, seed=4)
    )
    tokens_by_leaf, expected = defaultdict(int), []
    for row in all_epochs_df.orderBy("epoch", "position").collect():
        if tokens_by_leaf[row.lang, row.source] < 3500:
            tokens_by_leaf[row.lang, row.source] += row.n_tokens
            expected.append(row)

    with options(spark, {GROUP_ROWS.key: str(group_rows)}):
        mixture = Mixture(tokens=6 * 3500, max_epochs=3, seed=4)
        mixed_df = mix(corpus.repartition(5), ["lang", "source"], mixture)
    assert mixed_df.orderBy("epoch", "position").collect() == expected
    assert {(row.source == "hot", row.epoch) for row in expected} == {
        (True, 0),
        *((False, epoch) for epoch in range(3)),
    }


def test_sampling_depends_on_seed_and_avoids_text_shuffle_and_python_udfs(corpus):
    seed1_df, seed2_df = (
        mix(corpus, ["lang"], Mixture(share=0.3, seed=seed)) for seed in (1, 2)
    )
    assert set(seed1_df.select("doc_id").collect()) != set(
        seed2_df.select("doc_id").collect()
    )
    plan_before_broadcast = get_executed_plan(seed1_df).partition("BroadcastExchange")[
        0
    ]
    assert (
        "Exchange" not in plan_before_broadcast
        and "Python" not in get_executed_plan(seed1_df)
    )


def test_handles_edge_case_texts_duplicates_and_column_conflicts(spark):
    rows = [(None, text, None, None) for text in EDGE_CASE_TEXTS] * 2
    docs_df = table(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS leaf", "2 AS row", "'x' AS Epoch"
    )
    all_rows = mix(docs_df, ["lang", "source"], Mixture()).collect()
    assert Counter((r.text, r.n_tokens, r.leaf, r.row, r.epoch) for r in all_rows) == {
        (text, len(split_words(text)), 1, 2, 0): 2 for text in EDGE_CASE_TEXTS
    }
    sampled_rows = mix(docs_df, ["lang"], Mixture(tokens=5), tokens=lit(1)).collect()
    assert list(Counter(row.text for row in sampled_rows).values()) == [2, 2, 2]


def test_returns_no_rows_for_empty_input_or_null_token_counts(spark, corpus):
    assert mix(table(spark, [], SCHEMA), ["lang"], Mixture()).collect() == []
    assert mix(corpus, ["lang"], Mixture(), tokens=lit(None)).collect() == []
