"""Predefined jobs that apply each operator to the stored `documents`, `labels` and `embeddings` tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackwatch.llm.byte_pairs import Vocabulary, round_trip_tokens
from rackwatch.llm.columns import TEXT_EXPR, resolve_tokenizer_path
from rackwatch.llm.mixing import plan_mix
from rackwatch.llm.near_duplicates import cluster_duplicates
from rackwatch.llm.personal_data import PII_RULES, find_personal_data, train_tagger
from rackwatch.llm.quality import evaluate_quality
from rackwatch.llm.repeated_passages import remove_repeated_passages
from rackwatch.llm.secret_scan import SECRET_RULES, find_secrets, infer_formats
from rackwatch.llm.spans import PatternRule, format_spans
from rackwatch.llm.starter_examples import (
    generate_credential_examples,
    generate_personal_data_examples,
)
from rackwatch.llm.token_counts import count_tokens
from rackwatch.llm.toxicity import score_toxicity, train_toxicity
from rackwatch.llm.vector_search import build_index, quantize, find_top_k
from rackwatch.scaling.skew import estimate_input_bytes
from rackwatch.sources.tables import StoredTables

BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Selects the 25% of documents whose labels are held out from training.
IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"
# Spark's minimum input split size when reading a stored table.
_MIN_SPLIT_BYTES = 4 << 20


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 inner-product neighbours of every 20th embedding, on vectors quantized to 1/64."""
    embeddings_df = StoredTables(spark, data_dir).read("embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return find_top_k(
        build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), k=20
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its first member."""
    return cluster_duplicates(_read_documents(spark, data_dir))


def passage_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and report word counts and a hash of the remaining text."""
    deduplicated_df = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir),
    )
    n_bytes = f"bigint(octet_length({TEXT_EXPR})) AS n_bytes"
    return counts_df.selectExpr(
        "doc_id", n_bytes, "n_tokens", "n_tokens > 4096 AS over_limit"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and filter results. `base_failed` flags too-short or mostly repetitive documents."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = "arrays_overlap(broken_rules, array('too_short', 'repeated_phrases')) AS base_failed"
    reasons = "array_join(broken_rules, ',') AS reasons"
    return evaluate_quality(_read_documents(spark, data_dir)).selectExpr(
        "doc_id", *count_cols, base_failed, "kept", reasons
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with source weights cycling through 5, 2 and 1."""
    plan_df = plan_mix(_read_documents(spark, data_dir))
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and offending sentences. Held-out labels are excluded from training."""
    tables = StoredTables(spark, data_dir)
    model = train_toxicity(
        tables.read("documents"), tables.read("labels").filter(f"NOT ({IS_HELD_OUT})")
    )
    offending_spans = "array_join(transform(offending, it -> concat_ws(':', it.start, it.end)), ',') AS offending"
    return score_toxicity(_read_documents(spark, data_dir), model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.3) AS predicted",
        offending_spans,
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans detected in each document."""
    formats = infer_formats(generate_credential_examples(spark))
    return _span_report(
        find_secrets(_read_documents(spark, data_dir), formats), SECRET_RULES
    )


def token_round_trip_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and hashes of its token ids and decoded text."""
    vocabulary = Vocabulary.load(
        resolve_tokenizer_path(BYTE_PAIR_VOCABULARY, tokenizer_dir)
    )
    return round_trip_tokens(_read_documents(spark, data_dir), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    tagger = train_tagger(generate_personal_data_examples(spark))
    return _span_report(
        find_personal_data(_read_documents(spark, data_dir), tagger), PII_RULES
    )


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition the documents if the input is too small to produce one task per core."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if estimate_input_bytes(docs) < parallelism * _MIN_SPLIT_BYTES
        else docs
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(StoredTables(spark, data_dir).read("documents"))


def _span_report(spans_df: DataFrame, rules: Sequence[PatternRule]) -> DataFrame:
    """Report match counts per rule, a hash of the pattern-matched spans, and all spans formatted as text."""
    pattern_spans = F.expr("filter(spans, span -> NOT span.learnt)")
    counts = (
        F.size(pattern_spans) - F.size(F.array_remove(pattern_spans["kind"], rule.kind))
        for rule in rules
    )
    return spans_df.select(
        "doc_id",
        *(
            count.cast("long").alias(f"n_{rule.kind}")
            for rule, count in zip(rules, counts)
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
