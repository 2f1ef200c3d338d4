"""Tests for the quality and toxicity classifiers: exact counts and held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cellarscope.llm.linear import (
    LinearModel,
    SparseRows,
    calibrate,
    fit_logistic,
    sigmoid,
)
from cellarscope.llm.ngrams import code_points, hashed_words, ngram_counts
from cellarscope.llm.quality import judge_quality, train_quality_model
from cellarscope.llm.sampling import labelled_sample
from cellarscope.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    prose,
    table,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
INSULTS = ["grumwit", "zorfhead", "plonkface"]


def make_junk_text(seed: int) -> str:
    words = prose(seed, 80 + seed % 200).split()
    return ["| ".join(words), "$$$ ".join(words), "!! ".join(words).upper()][seed % 3]


def insulting(seed: int, length: int) -> str:
    words = prose(seed, length).split()
    rng = random.Random(seed)
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j for i, t in enumerate(trigrams) if trigram_counts[t] > 1 for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


@pytest.fixture(scope="module")
def nothing(spark):
    return table(spark, [], DOCUMENT_SCHEMA), table(spark, [], LABEL_SCHEMA)


def test_quality_counts_match_reference_implementation(spark, nothing):
    rng = random.Random(3)
    unique_words = [f"w{i}" for i in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "x\n\nx\n x\n \n \nx\r\nx",
        prose(1, 120_000),
    ]
    texts += [
        "".join(rng.choices("ab#é  \n\t", k=rng.randrange(300))) for _ in range(150)
    ]
    # Cover both sides of each threshold: 49 and 50 words, then 50 and 52 of 100 words repeated.
    texts += [" ".join(unique_words[:n]) for n in (49, 50)]
    texts += [" ".join(unique_words[: 100 - n] + unique_words[:n]) for n in (25, 26)]
    rows = sorted(
        judge_quality(
            create_documents_df(spark, texts), train_quality_model(*nothing)
        ).collect()
    )
    assert [row[2:8] for row in rows] == [
        compute_expected_counts(text) for text in texts
    ]
    assert [row.kept for row in rows[-4:]] == [False, True, True, False]
    assert {row.quality_probability for row in rows} == {0.5}


def test_quality_model_keeps_prose_and_rejects_unseen_junk_that_passes_heuristics(
    spark,
):
    texts = [
        make_junk_text(seed) if seed % 5 == 0 else prose(seed, 60 + seed)
        for seed in range(400)
    ]
    docs_df = create_documents_df(spark, [*texts, prose(1, 50_000)])
    labels_df = table(
        spark, [(seed, int(seed % 5 > 0), 0) for seed in range(200)], LABEL_SCHEMA
    )
    quality_df = judge_quality(
        docs_df.filter("doc_id >= 200"), train_quality_model(docs_df, labels_df)
    )
    rows = quality_df.collect()
    assert not any(row.base_failed for row in rows)
    assert {row.doc_id for row in rows if not row.kept} == set(range(200, 400, 5))
    assert np.mean([abs(row.quality_probability - row.kept) for row in rows]) < 0.1
    assert (
        "Exchange" not in get_executed_plan(quality_df)
        and get_executed_plan(quality_df).count("ArrowEvalPython") == 1
    )


def test_detects_two_insults_in_unseen_texts_of_any_length(spark):
    texts = [(prose if seed % 6 else insulting)(seed, 5 + seed) for seed in range(500)]
    long_toxic_text = prose(7, 60_000) + "\nGRUMWIT\tzorfhead"
    docs_df = create_documents_df(
        spark, [*texts, long_toxic_text, prose(7, 60_000), *EDGE_CASE_TEXTS]
    )
    labels_df = table(
        spark, [(seed, 1, int(seed % 6 == 0)) for seed in range(300)], LABEL_SCHEMA
    )
    toxicity_df = score_toxicity(
        docs_df.filter("doc_id >= 300"), train_toxicity_model(docs_df, labels_df)
    )
    rows = toxicity_df.collect()
    assert {row.doc_id for row in rows if row.predicted} == {*range(300, 500, 6), 500}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert "Exchange" not in get_executed_plan(toxicity_df)


def test_detects_single_insult_when_trained_on_multi_insult_texts(spark):
    insults = [
        prefix + suffix
        for prefix in ("grum", "zorf", "plonk")
        for suffix in ("wyt", "hyd", "fyx")
    ]

    def make_multi_insult_text(seed: int) -> str:
        return " ".join([prose(seed, 50), *random.Random(seed).sample(insults, 6)])

    train_texts = [
        prose(seed, 50) if seed % 5 else make_multi_insult_text(seed)
        for seed in range(300)
    ]
    unseen_texts = [
        f"{prose(seed, 20)} {word} {prose(-seed, 9)}"
        for seed, word in enumerate(insults, 300)
    ]
    docs_df = create_documents_df(
        spark,
        [*train_texts, *unseen_texts, *(prose(seed, 30) for seed in range(400, 450))],
    )
    labels_df = table(
        spark, [(seed, 1, int(seed % 5 == 0)) for seed in range(300)], LABEL_SCHEMA
    )
    toxicity_df = score_toxicity(
        docs_df.filter("doc_id >= 300"), train_toxicity_model(docs_df, labels_df)
    )
    assert {row.doc_id for row in toxicity_df.collect() if row.predicted} == set(
        range(300, 309)
    )


def test_handles_empty_tables_single_class_labels_duplicates_and_column_conflicts(
    spark, nothing
):
    schema = (
        f"{DOCUMENT_SCHEMA}, row int, found int, `a.b` int, KEPT string, score string"
    )
    rows = [(1, None), (1, None), (None, "z")]
    docs_df = table(spark, [(*row, 1, 2, 3, "x", "y") for row in rows], schema)
    clean_labels_df = table(
        spark, [(1, 1, 0), (None, 0, 1), (2, None, None)], LABEL_SCHEMA
    )

    quality_df = judge_quality(docs_df, train_quality_model(docs_df, clean_labels_df))
    assert (
        quality_df.select("row", "found", "`a.b`", "kept").collect()
        == [(1, 2, 3, False)] * 3
    )
    toxicity_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, clean_labels_df)
    )
    assert (
        toxicity_df.select("row", col("score") < 0.1, "predicted").collect()
        == [(1, True, 0)] * 3
    )

    untrained_model = train_toxicity_model(*nothing)
    assert {
        row.score for row in score_toxicity(docs_df, untrained_model).collect()
    } == {0.5}
    assert score_toxicity(nothing[0], untrained_model).collect() == []
    assert judge_quality(nothing[0], train_quality_model(*nothing)).collect() == []


def test_labelled_sample_respects_limit_and_deduplicates_by_id_and_text(spark):
    rows = [
        (1, "same"),
        (2, "same"),
        (3, None),
        (4, "odd label"),
        *((5, "hot") for _ in range(99)),
    ]
    docs_df = table(spark, [*rows, (5, "another")], DOCUMENT_SCHEMA)
    label_rows = [(1, 0), (2, 1), (3, 0), (3, None), (4, 7), (5, 0), (5, 1)]
    labels_df = table(spark, label_rows, "doc_id long, bad int")
    assert dict(labelled_sample(docs_df, labels_df, "bad", 9).collect()) == {
        "same": 1,
        "": 0,
        "hot": 1,
    }
    assert labelled_sample(docs_df, labels_df, "bad", 1).count() == 1


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["ab ab ab", "", "é", "ab ab ab"]
    for tokenize in (hashed_words, code_points):
        batch_counts = ngram_counts([(tokenize(pa.array(texts)), 3)], 20)
        per_doc_counts = [
            ngram_counts([(tokenize(pa.array([text])), 3)], 20) for text in texts
        ]
        assert batch_counts.columns.tolist() == [
            column for counts in per_doc_counts for column in counts.columns
        ]
    assert batch_counts.dot(np.ones(2**20)).tolist() == [len(text) for text in texts]


def test_fit_recovers_known_weights_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(5)
    values = rng.normal(size=(20_000, 3))
    labels = (rng.random(20_000) < sigmoid(values @ [2.0, -1.0, 0.0] - 0.5)).astype(int)
    features = SparseRows(
        np.arange(0, 60_001, 3), np.tile([0, 1, 2], 20_000), values.ravel()
    )
    model = fit_logistic([features], labels, width=3, penalty=0.1)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, -0.5], abs=0.08)

    overconfident_model = LinearModel(model.weights * 5, model.bias * 5 + 2)
    calibrated_model = calibrate(
        overconfident_model, overconfident_model.log_odds(features), labels
    )
    assert calibrated_model.probability(features) == pytest.approx(
        model.probability(features), abs=0.01
    )
