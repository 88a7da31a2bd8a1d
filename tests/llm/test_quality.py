"""Test quality counts against the brute-force reference and quality rules on typical low-quality text."""

from rackwatch.llm.quality import (
    QualityRule,
    evaluate_quality,
    filter_quality_documents,
)
from tests.compare import rows_of
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    collect_ordered_column,
    random_strings,
    documents_from_rows,
    generate_text,
    collect_sorted_tuples,
)


def test_quality_counts_match_brute_force(spark):
    texts = EDGE_CASE_TEXTS + random_strings(
        0, ["a ", "b ", "é😀 ", "\n", "\n", "\r", " ", "#<", "a b a\n"], 500, longest=30
    )
    evaluated_df = evaluate_quality(
        documents_from_texts(spark, texts, "n_words", "kept", "_", "a.b")
    )
    for row in rows_of(evaluated_df):
        assert brute_force.quality_counts(row["text"]).items() <= row.items()


def test_low_quality_texts_fail_expected_rules(spark):
    valid_text = generate_text(1, 100)
    cases = {
        valid_text: [],
        generate_text(1, 50): [],
        generate_text(1, 49): ["too_short"],
        valid_text + " " + "z" * 2000: ["odd_word_lengths"],
        valid_text + " " + "#" * 11: ["many_symbols"],
        valid_text + "!" * 21: ["shouting"],
        valid_text.replace("the", "zzz"): ["few_stop_words"],
        f"{valid_text} {valid_text}": ["repeated_phrases"],
        valid_text + "\nmore" * 4: ["repeated_lines"],
        valid_text.replace(" ", "\n"): ["short_lines"],
    }
    assert collect_ordered_column(
        evaluate_quality(documents_from_texts(spark, list(cases))), "broken_rules"
    ) == list(cases.values())


def test_rules_and_stop_words_are_configurable(spark):
    rules = [
        QualityRule("foreign", "stop_word_share", least=0.5),
        QualityRule("long", "n_words", most=2),
    ]
    docs_df = documents_from_texts(
        spark, ["Het huis", "the house", "het het het", None]
    )
    assert collect_ordered_column(
        evaluate_quality(docs_df, rules, ["het"]), "kept"
    ) == [True, False, False, False]
    assert (
        collect_ordered_column(evaluate_quality(docs_df, [], []), "kept") == [True] * 4
    )


def test_filter_preserves_valid_rows_without_shuffle_or_python_udfs(spark, capsys):
    rows = [
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (None, generate_text(2, 60)),
        (2, None),
        (3, ""),
    ]
    docs_df = documents_from_rows(spark, rows, "kept", "row")
    filtered_df = filter_quality_documents(docs_df)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and collect_sorted_tuples(filtered_df.select("doc_id", "text")) == rows[:3]
    )
    assert filter_quality_documents(documents_from_texts(spark, [])).isEmpty()
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
