"""Integration tests for the corpus jobs on the sample tables and for the corpus pipeline."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from cellarscope.llm import bpe, jobs
from cellarscope.llm.__main__ import main
from cellarscope.sources.files import materialize
from tests.comparing import collect_by_key, rows_of
from tests.llm.corpus import prose, table
from tests.llm.test_classifiers import LABEL_SCHEMA, insulting, make_junk_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="module")
def labels(spark, sample_dir) -> dict[int, dict]:
    return collect_by_key(jobs.read_table(spark, sample_dir, "labels"), "doc_id")


def test_bpe_round_trip_preserves_every_document(spark, sample_dir, texts):
    actual = (
        jobs.bpe_round_trip(spark, sample_dir)
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    assert dict(actual) == {
        i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()
    }


def test_token_files_and_counts_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = tokenizers.Tokenizer.from_file(
        str(jobs.tokenizer_path(jobs.WORD_TOKENIZER))
    )
    expected_records = []
    expected_counts = []
    offset = 0
    for doc_id, text in sorted(texts.items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected_records.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
        offset += len(ids) + 1
    assert (
        sorted(jobs.token_file_round_trip(spark, sample_dir).collect())
        == expected_records
    )
    assert (
        sorted(jobs.document_token_counts(spark, sample_dir).collect())
        == expected_counts
    )


def test_toxicity_accuracy_on_held_out_split(spark, sample_dir, texts, labels):
    scores = collect_by_key(jobs.toxicity_scores(spark, sample_dir), "doc_id")
    held_out_ids = {i for i in texts if zlib.crc32(str(i).encode()) % 3 == 1}
    assert {i for i in texts if scores[i]["held_out"]} == held_out_ids
    eval_ids = held_out_ids & set(labels)
    assert (
        np.mean([scores[i]["predicted"] == labels[i]["toxic"] for i in eval_ids]) > 0.93
    )


def test_quality_predictions_match_labels(spark, sample_dir, labels):
    predictions = collect_by_key(jobs.quality_verdicts(spark, sample_dir), "doc_id")
    eval_ids = [i for i in labels if not predictions[i]["base_failed"]]
    assert (
        np.mean([predictions[i]["kept"] == labels[i]["quality"] for i in eval_ids])
        > 0.98
    )


def test_page_text_after_headline_matches_source_document(spark, sample_dir, texts):
    source_texts = {" ".join(text.split()) for text in texts.values()}
    pages = jobs.page_texts(spark, sample_dir).collect()
    assert pages and all(
        " ".join(p.text.partition("\n")[2].split()) in source_texts for p in pages
    )


def test_every_twentieth_embedding_gets_twenty_neighbours(spark, sample_dir):
    ids = [
        row.vec_id for row in jobs.read_table(spark, sample_dir, "embeddings").collect()
    ]
    actual = Counter(
        row.query_id for row in jobs.embedding_neighbours(spark, sample_dir).collect()
    )
    assert actual == {vec_id: 20 for vec_id in ids if vec_id % 20 == 0}


def test_mixture_approximates_domain_weights(spark, sample_dir):
    mixture_df = jobs.training_mixture(spark, sample_dir)
    token_counts = dict(mixture_df.groupBy("domain").sum("n_tokens").collect())
    shares = {
        (domain,): count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(
        {path: jobs.MIXTURE.weights[path] for path in shares}, abs=0.05
    )


def test_cli_runs_job_and_writes_output(spark, sample_dir, tmp_path):
    labels_path = str(tmp_path / "labelled")
    output_path = str(tmp_path / "verdicts")
    table(
        spark, [("http://a.com/", True)], "url string, blocked boolean"
    ).write.parquet(labels_path)
    main(
        [
            "url_verdicts",
            "--data",
            sample_dir,
            "--labelled-urls",
            labels_path,
            "--output",
            output_path,
        ]
    )
    verdicts = dict(
        spark.read.parquet(output_path).select("rule", "verdict").distinct().collect()
    )
    assert verdicts == {None: "block"} | {
        rule.name: rule.verdict for rule in jobs.URL_RULES
    }


def write_corpus(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, LABEL_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_stages_filter_expected_rows_and_preserve_input_columns(
    spark, tmp_path
):
    clean = {n: prose(n, 100) for n in range(240)} | {240: prose(240, 40_000)}
    low_quality = {n: make_junk_text(n) for n in range(300, 360)} | {
        360: None,
        361: "",
        362: "Too short.",
    }
    toxic = {n: insulting(n, 100) for n in range(400, 480)}
    duplicates = {500 + n: clean[n] + " indeed" * (n % 2) for n in range(20)}
    rows = [
        (n, text, ["en", "de", None][n % 3], ["src0", "src0", "src1", None][n % 4])
        for n, text in (clean | low_quality | toxic | duplicates).items()
    ]
    label_rows = [
        (n, int(n not in low_quality), int(n in toxic))
        for n in clean | low_quality | toxic
        if n % 4
    ]
    data_dir = write_corpus(spark, tmp_path, rows + rows[:5], label_rows)

    conflicting_columns = (
        "kept",
        "score",
        "predicted",
        "row",
        "epoch",
        "key",
        "token_ids",
    )
    docs_df = jobs.read_table(spark, data_dir, "documents")
    docs_df = docs_df.selectExpr("*", *(f"7 AS {name}" for name in conflicting_columns))
    stage_outputs, input_columns = {}, docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.columns == input_columns
            and docs_df.select(*conflicting_columns).distinct().count() == 1
        )
        stage_outputs[name] = docs_df = materialize(stage(spark, docs_df, data_dir))
    ids = {
        name: sorted(row.doc_id for row in df.collect())
        for name, df in stage_outputs.items()
    }

    assert ids["quality"] == sorted([*clean, *toxic, *duplicates, *range(5)])
    assert ids["toxicity"] == sorted([*clean, *duplicates, *range(5)])
    assert ids["near_duplicates"] == sorted(clean)
    assert set() < set(ids["mixing"]) <= set(clean) and ids["mixing"] != sorted(clean)
    assert ids["encoding"] == ids["mixing"]
    vocabulary = bpe.BytePairVocabulary.load(jobs.tokenizer_path(jobs.BYTE_RANKS))
    decoded_rows = bpe.decode(docs_df, vocabulary).collect()
    assert all(row.decoded.decode() == clean[row.doc_id] for row in decoded_rows)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert result_df.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    assert result_df.collect() == []
