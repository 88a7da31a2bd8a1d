"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output. Results are materialized as Parquet under
`spark.checkpoint.dir`, so losing an executor recomputes at most a few tasks of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackwatch.llm.byte_pairs import Vocabulary, encode_texts
from rackwatch.llm.columns import resolve_tokenizer_path
from rackwatch.llm.jobs import BYTE_PAIR_VOCABULARY, ensure_parallelism
from rackwatch.llm.mixing import mix_documents
from rackwatch.llm.near_duplicates import drop_near_duplicates
from rackwatch.llm.personal_data import redact_personal_data, train_tagger
from rackwatch.llm.quality import filter_quality_documents
from rackwatch.llm.starter_examples import generate_personal_data_examples
from rackwatch.sources.tables import StoredTables
from rackwatch.storage import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_quality_documents(ensure_parallelism(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group and all rows with a null id."""
    return drop_near_duplicates(ensure_parallelism(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by marks such as `[EMAIL]` and recount `n_chars`. Every row stays, and so does a null."""
    redacted = redact_personal_data(
        ensure_parallelism(docs), train_tagger(generate_personal_data_examples(spark))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights of 5, 2 and 1, assigned in turn. Drops documents with no words."""
    return mix_documents(ensure_parallelism(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `token_ids` and `n_tokens` for each row. Null or empty text yields no tokens."""
    encoded = encode_texts(
        ensure_parallelism(docs),
        Vocabulary.load(resolve_tokenizer_path(BYTE_PAIR_VOCABULARY)),
    )
    return encoded.selectExpr(
        "doc_id", "source", "token_ids", "bigint(size(token_ids)) AS n_tokens"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", mix_sources),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = StoredTables(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
