"""Test token counts and IDs against the SentencePiece and Hugging Face tokenizers libraries."""

import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rackwatch.llm.arrays import TextBuffer
from rackwatch.llm.byte_pairs import Vocabulary, decode_tokens, encode_texts
from rackwatch.llm.columns import resolve_tokenizer_path
from rackwatch.llm.jobs import BYTE_PAIR_VOCABULARY, PIECE_VOCABULARY
from rackwatch.llm.merge_automaton import MergeAutomaton
from rackwatch.llm.token_counts import count_tokens
from tests.builders import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    collect_ordered_column,
    random_strings,
)

TEXT_FRAGMENTS = [
    *"    \n\t\r''!.-_0189stdmaé東😀▁  \x1c\x85²\x00",
    "re",
    "ve",
    "ll",
    "The",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]
ALL_CHARACTERS = [
    chr(code_point)
    for code_point in range(0x34000)
    if not 0xD800 <= code_point < 0xE000
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *random_strings(0, TEXT_FRAGMENTS, 4000),
    *random_strings(1, ALL_CHARACTERS[:0x3000], 1000),
    "".join(f"{character}'s" for character in ALL_CHARACTERS),
    *(character * length for character in " =a\n" for length in range(1, 70)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path(BYTE_PAIR_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_VOCABULARY))


def test_token_counts_match_sentencepiece(spark):
    path = resolve_tokenizer_path(PIECE_VOCABULARY)
    model = SentencePieceProcessor(model_file=path)
    texts = TEXTS + random_strings(2, model.id_to_piece(list(range(len(model)))), 3000)
    counts_df = count_tokens(documents_from_texts(spark, texts, "n_tokens"), path)
    assert collect_ordered_column(counts_df, "n_tokens") == [
        len(model.encode(text or "")) for text in texts
    ]
    assert count_tokens(documents_from_texts(spark, []), path).isEmpty()


def test_encoding_matches_tokenizers_library_and_round_trips(
    spark, vocabulary, library
):
    texts = TEXTS + random_strings(
        2,
        [library.decode([token_id]) for token_id in range(library.get_vocab_size())],
        6000,
    )
    decoded_df = decode_tokens(
        encode_texts(
            documents_from_texts(spark, texts, "token_ids", "decoded_text"), vocabulary
        ),
        vocabulary,
    )
    actual = decoded_df.toArrow().sort_by("doc_id")
    expected = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert actual["token_ids"].to_pylist() == [encoding.ids for encoding in expected]
    assert actual["decoded_text"].to_pylist() == [text or "" for text in texts]
    assert encode_texts(documents_from_texts(spark, []), vocabulary).isEmpty()


def test_decoding_arbitrary_ids_matches_tokenizers_library(spark, vocabulary, library):
    rng = random.Random(0)
    id_sequences = [
        rng.choices([*range(300), 50256, 70_000], k=rng.randint(0, 9))
        for _ in range(2000)
    ]
    tokens_df = frame(
        spark,
        list(enumerate([*id_sequences, None, [None, -1, 64]])),
        "doc_id long, token_ids array<int>",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    assert collect_ordered_column(
        decode_tokens(tokens_df, vocabulary), "decoded_text"
    ) == [*expected, "", "a"]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_bpe_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    id_by_token = {
        token: i
        for i, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *tokens[2:]]
        )
    }
    words = [*product([b"a", b"b"], repeat=9), rng.choices([b"a", b"b"], k=600)]
    encoded, offsets = MergeAutomaton.compile(id_by_token, merges).encode(
        TextBuffer.of(pa.array(map(b"".join, words)))
    )

    for letters, (start, end) in zip(words, pairwise(offsets)):
        symbols = list(letters)
        for merge in merges:
            while merge in (pairs := list(pairwise(symbols))):
                symbols[pairs.index(merge) : pairs.index(merge) + 2] = [b"".join(merge)]
        assert encoded[start:end].tolist() == [
            id_by_token[symbol] for symbol in symbols
        ]


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(resolve_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="earlier ones"):
        MergeAutomaton.compile({}, [(b"ab", b"c"), (b"a", b"b")])
