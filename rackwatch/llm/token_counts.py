"""Token counting for SentencePiece BPE models without materialising the tokens.

Each merge combines two symbols into one, so the token count is the number of initial symbols minus the number
of merges. Symbols are stored in a linked list, and a min-heap selects the lowest-ranked adjacent pair.
"""

from dataclasses import dataclass
from heapq import heappop, heappush
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rackwatch.llm.arrays import (
    SLICE_BYTES,
    BoundedCache,
    TextBuffer,
    distinct,
    lengths_to_offsets,
)
from rackwatch.llm.columns import TEXT_EXPR, make_text_udf

# SentencePiece's space marker. The model cannot distinguish it from a space, so both are treated as spaces here.
_SPACE_MARKER = "▁"
# Ranks are scaled by this value so that a rank and a text position can be packed into one integer.
_POSITION_RANGE = 1 << 32
_NO_PIECE = 1 << 59


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens`, the SentencePiece token count of the full text, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens. Strings such as `<s>` are treated as plain text. Each row is counted
    independently, with no shuffle. A word of n characters takes O(n log n) time, however long it is.
    """
    vocab = PieceVocabulary.load(model_path)
    count_cache = BoundedCache(vocab.count)

    def count_batch_tokens(column: pa.Array) -> pa.Array:
        texts = _add_leading_space(column)
        boundaries = vocab.borders(texts)
        unique_chunks, inverse_idx = distinct(texts.cut(boundaries).view(pa.string()))
        counts = np.fromiter(
            map(count_cache.__getitem__, unique_chunks), np.int64, len(unique_chunks)
        )
        return pa.array(
            np.diff(
                lengths_to_offsets(counts[inverse_idx])[
                    np.searchsorted(boundaries, texts.offsets)
                ]
            )
        )

    return docs.withColumn(
        "n_tokens",
        make_text_udf(count_batch_tokens, "long", 2 * SLICE_BYTES)(F.expr(TEXT_EXPR)),
    )


@dataclass(frozen=True)
class PieceVocabulary:
    """A BPE vocabulary: piece ranks, single-character pieces and the byte pairs that can be adjacent in a token."""

    ranks: dict[str, int]
    characters: frozenset[str]
    joinable: np.ndarray

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a BPE model, which must use byte fallback and no normalisation."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = [
            piece.replace(_SPACE_MARKER, " ") for piece in model.id_to_piece(normal_ids)
        ]
        probe = " Ａ  b\t "
        preserves_input = (
            model.normalize(probe).replace(_SPACE_MARKER, " ") == " " + probe
        )
        if not (
            preserves_input
            and model.is_byte(model.piece_to_id("<0x00>"))
            and set("".join(pieces)) <= set(pieces)
        ):
            raise ValueError(
                f"{path} must be a byte-pair model with byte fallback and no normalisation"
            )
        _, ranks = np.unique(
            np.negative(model.get_score(normal_ids)), return_inverse=True
        )
        piece_buffer = TextBuffer.of(pa.array(pieces))
        inner_positions = np.setdiff1d(
            np.arange(len(piece_buffer.data)), piece_buffer.offsets
        )
        joinable = np.zeros((256, 256), bool)
        joinable[
            piece_buffer.data[inner_positions - 1], piece_buffer.data[inner_positions]
        ] = True
        joinable[:, 0x80:0xC0] = True
        return cls(
            dict(zip(pieces, (ranks * _POSITION_RANGE).tolist())),
            frozenset("".join(pieces)),
            joinable,
        )

    def borders(self, texts: TextBuffer) -> np.ndarray:
        """Return the byte offsets that no merge can cross. The chunks between them are short and often repeat."""
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def count(self, text: str) -> int:
        """Count the tokens in `text` by merging pairs in rank order, breaking ties from left to right.

        Each symbol is identified by its start position. Its heap key is that position plus the rank of the pair it
        forms with the next symbol. A heap entry is stale if it no longer matches its symbol's current key.
        """
        get_rank, size = self.ranks.get, len(text)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        keys = [
            get_rank(text[pos : pos + 2], _NO_PIECE) + pos for pos in range(size - 1)
        ] + [_NO_PIECE]
        heap, n_merges = sorted(keys), 0
        while (key := heappop(heap)) < _NO_PIECE:
            left = key % _POSITION_RANGE
            if keys[left] != key:
                continue
            right = next_pos[left]
            end = next_pos[left] = next_pos[right]
            prev_pos[end], keys[right], keys[left] = left, _NO_PIECE, _NO_PIECE
            n_merges += 1
            if left > 0:
                prev = prev_pos[left]
                keys[prev] = get_rank(text[prev:end], _NO_PIECE) + prev
                heappush(heap, keys[prev])
            if end < size:
                keys[left] = get_rank(text[left : next_pos[end]], _NO_PIECE) + left
                heappush(heap, keys[left])
        if self.characters.issuperset(text):
            return size - n_merges
        return (
            sum(
                1 if character in self.characters else len(character.encode())
                for character in text
            )
            - n_merges
        )


def _add_leading_space(column: pa.Array) -> TextBuffer:
    texts = TextBuffer.of(pc.replace_substring(column, _SPACE_MARKER, " "))
    lengths = np.diff(texts.offsets)
    return TextBuffer(
        np.insert(texts.data, texts.offsets[:-1][lengths > 0], ord(" ")),
        lengths_to_offsets(lengths + (lengths > 0)),
    )
