"""Encode and decode text with a byte-level byte-pair encoding (BPE) vocabulary."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from rackwatch.llm.arrays import (
    SLICE_BYTES,
    TextBuffer,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from rackwatch.llm.columns import TEXT_EXPR, map_slices, make_text_udf
from rackwatch.llm.merge_automaton import Merge, MergeAutomaton

# Bytes of text per batch. Each distinct word is encoded once per batch.
_BATCH_BYTES = 6 << 20
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def encode_texts(docs: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Add `token_ids`, matching the tokenizers library's encoding of the full text with no special tokens added.

    Null and empty texts produce an empty array. A special token string in the text is encoded as that token.
    Rows are encoded independently, without a shuffle, in time linear in the text length.
    """
    return docs.withColumn(
        "token_ids",
        make_text_udf(_make_encoder(vocabulary), "array<int>", _BATCH_BYTES)(
            F.expr(TEXT_EXPR)
        ),
    )


def decode_tokens(encoded_df: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Add `decoded_text` by concatenating the bytes of the tokens in `token_ids`.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    becomes the replacement character.
    """
    return encoded_df.withColumn(
        "decoded_text", F.arrow_udf(_make_decoder(vocabulary), "string")("token_ids")
    )


def round_trip_tokens(docs: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Encode and decode in a single pass, returning `doc_id`, `token_ids` and `decoded_text`."""
    encode = _make_encoder(vocabulary)
    decode = _make_decoder(vocabulary)

    def round_trip_batch(batch: pa.RecordBatch) -> dict:
        ids = encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "token_ids": ids,
            "decoded_text": decode(ids),
        }

    texts_df = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"{TEXT_EXPR} AS text"
    )
    return map_slices(
        texts_df,
        round_trip_batch,
        "doc_id long, token_ids array<int>, decoded_text string",
        _BATCH_BYTES,
    )


@dataclass(frozen=True)
class Vocabulary:
    """Bytes-to-id mappings for regular and special tokens, plus the merges in rank order."""

    ids: dict[bytes, int]
    special: dict[bytes, int]
    merges: list[Merge]

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a tokenizers JSON file, which must describe plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(
                f"{path} must describe plain byte-level byte-pair encoding"
            )
        # The file stores visible bytes as themselves and maps the rest to code points starting at U+0100.
        remapped_bytes = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ]
        char_to_byte = dict(enumerate(remapped_bytes, start=256))
        token_bytes = {
            token: token.translate(char_to_byte).encode("latin-1")
            for token in model["vocab"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            ids={
                token_bytes[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            special={token["content"].encode(): token["id"] for token in added_tokens},
            merges=[(token_bytes[left], token_bytes[right]) for left, right in pairs],
        )


def _make_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    automaton = MergeAutomaton.compile(vocabulary.ids, vocabulary.merges)
    special_tokens = list(vocabulary.special)
    char_classes = _character_classes()
    special_ids = pa.array(
        [[token_id] for token_id in vocabulary.special.values()], pa.list_(pa.int32())
    )

    def encode(column: pa.Array) -> pa.Array:
        texts, starts = TextBuffer.of(column), []
        for rows in slice_by_size(np.diff(texts.offsets), SLICE_BYTES // 4):
            chunk = TextBuffer.of(column[rows])
            starts.append(
                _find_word_starts(
                    chunk,
                    char_classes,
                    _find_special_token_spans(chunk, special_tokens),
                )
                + texts.offsets[rows.start]
            )
        boundaries = np.concatenate([*starts, texts.offsets[-1:]])
        words = texts.cut(boundaries).dictionary_encode()
        ids, offsets = automaton.encode(TextBuffer.of(words.dictionary))
        ids_by_word = pa.concat_arrays([special_ids, to_list_array(offsets, ids)])
        lookup_idx = pc.index_in(
            words.dictionary, pa.array(special_tokens, pa.binary())
        )
        lookup_idx = lookup_idx.fill_null(
            pa.array(np.arange(len(special_tokens), len(ids_by_word), dtype=np.int32))
        )
        encoded = ids_by_word.take(lookup_idx.take(words.indices))
        return to_list_array(
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
            encoded.values,
        )

    return encode


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {
        token_id: token
        for token, token_id in (vocabulary.ids | vocabulary.special).items()
    }
    unknown_id = max(id_to_token) + 1
    token_bytes = pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(unknown_id + 1)],
        pa.binary(),
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = []
        for rows in slice_by_size(lengths):
            ids = id_lists[rows].flatten().fill_null(unknown_id).to_numpy()
            tokens = TextBuffer.of(
                token_bytes.take(
                    np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
                )
            )
            raw_texts = tokens.cut(
                tokens.offsets[lengths_to_offsets(lengths[rows])]
            ).to_pylist()
            texts.append(
                pa.array(
                    [text.decode(errors="replace") for text in raw_texts], pa.string()
                )
            )
        return pa.concat_arrays(texts)

    return decode


@cache
def _character_classes() -> np.ndarray:
    """Return the character class of every code point, using the tokenizers library's Unicode version."""
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    # Only the first four Unicode planes contain letters, numbers or whitespace.
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        members = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            characters
        )
        char_classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = char_class
    return char_classes


def _find_special_token_spans(
    texts: TextBuffer, special_tokens: list[bytes]
) -> np.ndarray:
    """Return the start and end byte offsets of each special token occurrence."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or b"(?!)"
    )
    matches_by_text = (
        pattern.finditer(texts.data.data, start, end)
        for start, end in pairwise(texts.offsets.tolist())
    )
    return np.array(
        [match.span() for matches in matches_by_text for match in matches], np.int64
    ).reshape(-1, 2)


def _find_word_starts(
    texts: TextBuffer, char_classes: np.ndarray, special_spans: np.ndarray
) -> np.ndarray:
    """Pre-tokenize the texts and return the starting byte offset of each word.

    A word is a special token, a contraction or a run of one character class. The last character of a
    whitespace run is split off if more text follows; if it is a space, it is attached to the next word.
    """
    characters, byte_offsets = texts.code_points()
    class_ids = char_classes.take(characters)
    special_spans = np.searchsorted(byte_offsets, special_spans)
    is_hard_boundary = np.zeros(len(byte_offsets), bool)
    is_hard_boundary[np.searchsorted(byte_offsets, texts.offsets)] = is_hard_boundary[
        special_spans
    ] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= class_ids[1:] != class_ids[:-1]
    is_last_space = (class_ids == _SPACE) & is_boundary[1:] & ~is_hard_boundary[1:]
    is_boundary[:-1] |= is_last_space
    is_boundary[1:] &= ~(is_last_space & (characters == ord(" ")))
    apostrophes = np.flatnonzero(is_boundary[:-1] & (characters == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[characters[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return byte_offsets.take(np.flatnonzero(is_boundary[:-1]))
