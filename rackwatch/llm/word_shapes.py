"""What a tagger of personal data sees of a word: its shape, and whether it is a cue.

The shape has `X` for a capital, `x` for another letter and `9` for a digit. Millions of different words
have only a few hundred shapes, so features are worked out once for each.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rackwatch.llm.arrays import TextBuffer, distinct

# Bias feature, present for every word.
ANY_WORD = "any"
# Leading and trailing punctuation that is not part of a word.
EDGE_PUNCTUATION = "\"'()[]{}<>,.;:!?*#$%&|«»“”‘’¿¡…"
# Words that introduce or form part of PII, grouped by role, in English, German, French and Spanish.
_CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme monsieur madame sr sra señor señora",
    "naming": "name named dear signed regards sincerely author patient customer nom nombre",
    "being": "is ist est es",
    "street": "street avenue ave road rd lane drive boulevard blvd straße strasse platz rue calle avenida",
    "calling": "phone tel telephone mobile cell call fax telefon téléphone teléfono",
    "paying": "card visa mastercard amex karte carte tarjeta",
    "birth": "born birth birthday dob geboren née nacido nacida",
    "identity": "ssn passport iban license licence ausweis dni",
    "counting": "version release order invoice page chapter section isbn total price ref",
}
_CUE_ROLES = {
    word: role for role, words in _CUE_WORDS.items() for word in words.split()
}


def encode_word_forms(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct forms and each word's form index. Cue words are kept as is; other words map to their shape."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    is_cue = pc.is_in(
        pc.utf8_lower(pc.utf8_trim(vocabulary, EDGE_PUNCTUATION)),
        pa.array(list(_CUE_ROLES)),
    )
    forms, form_idx = distinct(
        pc.if_else(is_cue, vocabulary, _compute_shapes(vocabulary))
    )
    return forms, form_idx[encoded.indices.to_numpy()]


def features_of(form: str) -> list[str]:
    stripped = form.strip(EDGE_PUNCTUATION)
    cue_role = _CUE_ROLES.get(stripped.lower())
    shape = "".join(map(_shape_symbol, stripped))
    short_shape = re.sub(r"(.)\1+", r"\1", shape)
    leading_punct = form[: len(form) - len(form.lstrip(EDGE_PUNCTUATION))][-1:]
    trailing_punct = form[len(form.rstrip(EDGE_PUNCTUATION)) :][:1]
    features = [
        ANY_WORD,
        f"outline={short_shape[:12]}",
        f"opens={leading_punct}",
        f"closes={trailing_punct}",
        f"{short_shape[:4]} {trailing_punct}",
    ]
    for symbol in set(shape) & set("@.:/+-_="):
        features += [f"holds={symbol}", f"holds={symbol * min(shape.count(symbol), 4)}"]
    if "9" in shape:
        features += [
            f"shape={shape[:24]}",
            f"digits={min(shape.count('9'), 24)}",
            f"length={min(len(shape), 24)}",
        ]
    if re.search(r"\w@[\w-]+\.\w", short_shape):
        features.append("address")
    return (
        [*features, f"cue={cue_role}", f"cue={cue_role}/{short_shape}"]
        if cue_role
        else features
    )


def _compute_shapes(words: pa.Array) -> pa.Array:
    buffer = TextBuffer.of(words)
    code_points, byte_offsets = buffer.code_points()
    symbol_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        symbol_lookup[code_point] = ord(_shape_symbol(chr(code_point)))
    return (
        TextBuffer(
            symbol_lookup.take(code_points),
            np.searchsorted(byte_offsets, buffer.offsets),
        )
        .column()
        .view(pa.string())
    )


def _shape_symbol(character: str) -> str:
    if character.isalpha():
        return "X" if character.isupper() else "x"
    if character.isdigit():
        return "9"
    return (
        character
        if character.isascii()
        else '"' if character in EDGE_PUNCTUATION else "~"
    )
