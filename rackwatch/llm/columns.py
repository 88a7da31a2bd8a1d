"""Helpers for applying vectorized Arrow functions to DataFrame text columns."""

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.arrays import SLICE_BYTES, slice_by_size

# Spark SQL regex for a word: a run of anything but ASCII whitespace (space and tab through carriage return).
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
# Document text, with null mapped to an empty string and invalid UTF-8 to the replacement character.
TEXT_EXPR = "coalesce(make_valid_utf8(CAST(text AS STRING)), '')"


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
    row_bytes: int = 0,
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that returns one result per text.

    To bound memory use, `func` receives whole texts in slices of about `slice_bytes`.
    `row_bytes` is a per-row overhead added to each text's length when sizing slices.
    """

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy() + row_bytes
        return pa.concat_arrays(
            [func(texts[rows]) for rows in slice_by_size(sizes, slice_bytes)]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of about `slice_bytes` of `text` and return its output columns as a DataFrame."""

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), slice_bytes
            ):
                yield pa.record_batch(func(batch[row_slice]))

    return rows.mapInArrow(apply_in_slices, schema)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    tmp_col = unused_column_name(docs)
    df = docs.withColumn(tmp_col, struct_col)
    return df.withColumns(
        {name: df[tmp_col][name] for name in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def unused_column_name(docs: DataFrame) -> str:
    """Return a name that does not collide with any column in `docs`."""
    return "_" * (1 + max(map(len, docs.columns)))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
