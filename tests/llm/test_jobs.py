"""Test the built-in corpus jobs on the sample tables and the pipeline on synthetic cases."""

from hashlib import sha256

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rackwatch.llm import jobs, jobs_sql
from rackwatch.llm.columns import resolve_tokenizer_path
from rackwatch.storage import materialize
from tests.builders import frame
from tests.compare import assert_same_rows, rows_of, run_duckdb_query
from tests.llm import brute_force
from tests.llm.corpus import replace_words, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in run_duckdb_query("FROM documents", data_dir)
    }


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.nearest_embeddings, jobs_sql.TOP_INNER_PRODUCTS_SQL),
        (jobs.passage_dedup_report, jobs_sql.PASSAGE_DEDUP_SQL),
        (jobs.quality_report, jobs_sql.QUALITY_CHECKS_SQL),
    ],
    ids=["search", "passages", "quality"],
)
def test_jobs_match_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), run_duckdb_query(sql, data_dir))


@pytest.mark.parametrize(
    ("job", "plainly"),
    [
        (jobs.secret_report, brute_force.secret_spans),
        (jobs.personal_data_report, brute_force.personal_spans),
    ],
    ids=["secrets", "personal data"],
)
def test_scans_report_regex_spans_and_do_not_flag_plain_prose(
    spark, data_dir, texts, job, plainly
):
    rows = rows_of(job(spark, data_dir))
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        expected = [":".join(map(str, span)) for span in plainly(text)]
        assert row["base_sha256"] == digest(",".join(expected)) and set(
            expected
        ) <= set(row["spans"].split(","))
        assert all(
            row[name] == ",".join(expected).count(name[2:])
            for name in row
            if name.startswith("n_")
        )
        assert not row["spans"] or any(map(str.isdigit, text))


def test_token_reports_do_not_truncate_texts(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_PAIR_VOCABULARY))
    for row in rows_of(jobs.token_round_trip_report(spark, data_dir)):
        ids = tokenizer.encode(texts[row["doc_id"]]).ids
        assert list(row.values())[1:] == [
            len(ids),
            digest(",".join(map(str, ids))),
            digest(texts[row["doc_id"]]),
        ]
    counts = rows_of(jobs.token_count_report(spark, data_dir))
    assert {row["doc_id"]: row["n_bytes"] for row in counts} == {
        doc_id: len(text.encode()) for doc_id, text in texts.items()
    }
    assert {row["over_limit"] for row in counts} == {False, True}


def test_toxicity_recall_and_precision_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in run_duckdb_query("FROM labels", data_dir)
    }
    predictions = rows_of(jobs.toxicity_report(spark, data_dir))
    held_out = [
        row for row in predictions if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives = sum(row["predicted"] and labels[row["doc_id"]] for row in held_out)
    assert true_positives >= 0.85 * sum(labels[row["doc_id"]] for row in held_out)
    assert true_positives >= 0.9 * sum(row["predicted"] for row in held_out)


def test_each_pipeline_stage_produces_expected_output(spark):
    # The email address is synthetic.
    rows = [
        (doc_id, generate_text(doc_id, 100), "en", "wide", 0) for doc_id in range(40)
    ] + [
        (40, generate_text(40, 100) + " me@post.example", None, "scarce", None),
        (41, replace_words(generate_text(40, 100), 99), "en", "scarce", 0),
        (42, "spam " * 100, "en", "scarce", 0),
        (43, None, None, None, None),
        (None, generate_text(44, 100), "en", "scarce", 0),
    ]
    docs_df = frame(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS kept", "2 AS size", "3 AS token_ids"
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    _, filtered, deduplicated, redacted, mixed, tokenized = map(rows_of, stage_dfs)
    assert {row["doc_id"] for row in filtered} == {*range(42), None} and len(
        filtered
    ) == 44
    assert {row["doc_id"] for row in deduplicated} == {*range(41), None} and len(
        deduplicated
    ) == len(redacted) == 42
    expected = generate_text(40, 100) + " [EMAIL]"
    assert [(row["text"], row["n_chars"]) for row in mixed if row["doc_id"] == 40] == [
        (expected, len(expected))
    ] * 3
    assert sum(row["source"] == "wide" for row in mixed) == 36
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_PAIR_VOCABULARY))
    assert sorted(tokenizer.decode(row["token_ids"]) for row in tokenized) == sorted(
        row["text"] for row in mixed
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
