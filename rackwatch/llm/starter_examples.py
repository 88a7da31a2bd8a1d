"""Labelled examples for bootstrapping the scanners until you have your own training data.

All data is synthetic: values are randomly generated from templates that mimic real-world formats.
"""

import random
import re
import string
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Template syntax: `<d4>` is four digits, `<h8-12>` is 8 to 12 hex digits, and `<a|b>` picks one alternative.
_ALPHABETS = {
    "d": string.digits,
    "h": string.digits + "abcdef",
    "H": string.digits + "ABCDEF",
    "U": string.ascii_uppercase,
    "K": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "u": string.ascii_letters + string.digits + "-_",
}
# `<w2>` is a lowercase two-syllable word, `<W2>` a capitalised one, and `<V2>` an uppercase one.
_CASES = {"w": str.lower, "W": str.capitalize, "V": str.upper}
_ONSETS = [
    "",
    "",
    "",
    *"b c d f g h j k l l m n p qu r r s s t t v w x y z br ch sch sh st th th tr wh".split(),
]
_VOWELS = "a a e e e i i o o u ai au ea ei eu ie io ou".split()
_CODAS = ["", "", "", "", *"d l m n n r r s t ch nd ng nt".split()]

# The published formats of common credentials.
SECRET_TEMPLATES = {
    "cloud_key_id": ["<AKIA|ASIA><K16>"],
    "cloud_secret": ["<b40>"],
    "repository_token": ["gh<p|o|s|u>_<a36>", "glpat-<a20>"],
    "payment_key": ["<s|r>k_<live|test>_<a24>"],
    "chat_token": ["xox<b|p>-<d11-13>-<d12-13>-<a24>"],
    "browser_key": ["AIza<u35>"],
    "web_token": ["eyJ<a17-33>.eyJ<a20-60>.<u43>"],
    "random_key": ["<a32>", "<a40>", "<a48>", "sk-<a48>"],
    "hex_key": ["<h32>", "<h40>", "<h64>"],
    "capital_hex_key": ["<H32>", "<H40>", "<H64>"],
}
# Negative examples: long non-secret strings that use the same characters as credentials.
NON_SECRET_TEMPLATES = {
    "word": ["<w4-12>", "<W4-12>"],
    "capitals": ["<V4-12>", "<V2-3>_<V1-3>_<V1-3>"],
    "camel_case": ["<w1-2><W1-3><W1-3><W1-3>", "<W1-3><W1-3><W1-3><W1-3><W1-2><d0-2>"],
    "joined_words": [
        "<w1-3>_<w1-3>_<w1-3><d0-4>",
        "<w1-3>-<w1-3>-<w1-3>-<d1-4>",
        "<w1-3>.<w1-3>.<W1-3><W1-3>",
    ],
    "path": [
        "/<w1-2>/<w1-3>/<W1-3><d0-3>/<w1-3>.<w1>",
        "//<w1-3>.<com|org>/<w1-3>/<d2-4>/<w1-3>-<w1-3>",
    ],
    "number": ["<d16-48>", "<d4>-<d2>-<d2>T<d2>.<d3-6>", "<d1-6>.<d12-30>"],
    "uuid": ["<h8>-<h4>-<h4>-<h4>-<h12>"],
}

_DATE_TEMPLATES = [
    "<19|20><d2>-<d2>-<d2>",
    "<d1-2>/<d1-2>/<19|20><d2>",
    "<d2>.<d2>.<19|20><d2>",
]
# Maps each PII kind to (context prefix template, value templates).
PII_TEMPLATES = {
    "name": (
        "<Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Herr|Frau|Madame|Señor|Dear|Dear Dr.|Name:|my name is|signed by|Regards,|Patient:>",
        [
            "<W1-3> <W1-3>",
            "<W1-3> <W1-3>",
            "<W1-3>",
            "<W1-2> <U1>. <W1-3>",
            "<W1-2> <W1-2>-<W1-2>",
        ],
    ),
    "address": (
        "<||lives at|ship to|Address:>",
        [
            "<d1-4> <W1-3> <Street|Avenue|Road|Lane|Drive|Blvd>",
            "<W2-3> <Straße|Platz> <d1-3>",
            "<d1-3> rue <W1-3>",
            "Calle <W1-3> <d1-3>",
        ],
    ),
    "birth_date": (
        "<born|born on|DOB:|date of birth:|geboren am|née le|nacido el>",
        _DATE_TEMPLATES,
    ),
    "identity": (
        "<||SSN|SSN:|IBAN|passport>",
        ["<d3>-<d2>-<d4>", "<U2><d20>", "<U2><d2><U4><d14>"],
    ),
    "email": (
        "<|||write to|Email:>",
        [
            "<w1-3>@<w1-2>.example",
            "<w1-2>.<d2>@<w1><d1>.example.com",
            "<V1-2>.<d2>@<V1><d1>.EXAMPLE.COM",
            "<W1-2>_<w1>@example.org",
        ],
    ),
    "ip": (
        "<||from|host>",
        [
            "<1|2|><d1-2>.<1|><d1-2>.<1|><d1-2>.<1|><d1-2>",
            "2001:db8:<h4>:<h2-4>:<h4>:<h1-4>:<h4>:<h4>",
        ],
    ),
    "card": (
        "<|||card|Visa|card number:>",
        [
            "<d16>",
            "<d16>",
            "<d4> <d4> <d4> <d4>",
            "<d4>-<d4>-<d4>-<d4>",
            "<d4> <d6> <d5>",
        ],
    ),
    "phone": (
        "<|||call|Phone:|Tel.|mobile|call me at>",
        [
            "+1 (<d3>) 555-<d4>",
            "(<d3>) 555-<d4>",
            "<d3>-555-<d4>",
            "<d3>.555.<d4>",
            "+<d2> <d2-3> <d3-4> <d4>",
            "+<d11-12>",
        ],
    ),
}
# Filler text around PII: mostly ordinary words, plus hard negatives that resemble PII.
_WORD_TEMPLATES = [
    *["<w1-4>"] * 6,
    "<is|Is|ist|est|es|Es><|.|,> <W1-3>",
    *(
        "<w1-4>,",
        "<w1-4>. <W1-4>",
        "<W1-4>",
        "<W1-4>,",
        "<W1-4>.",
        "<W1-4>. <W1-4>.",
        "<U1>",
        "<U1>.",
        "<U1>. <W1-3>",
    ),
    *(
        "<W1-3> <W1-3>",
        "<W1-3> <W1-3> <W1-3>",
        "<W1-3>. <U1>. <W1-3>",
        "<w1-3>*** <w1-3>.%%% <W1-3>*** <w1-3>,###",
    ),
]
_HARD_NEGATIVE_TEMPLATES = [
    *_DATE_TEMPLATES,
    *(
        "<d1-4>",
        "<d1-7>",
        "<19|20><d2> <19|20><d2>",
        "<d1-3>.<d1-2>",
        "$<d1-3>,<d3>",
        "<d1-2>%",
        "<d2>:<d2>",
        "(<d4>)",
    ),
    *(
        "<d1-4>-<d1-4>",
        "<h32-40>",
        '= "<H40>"',
        "<V1-3>",
        "<V1-3>!! <V1-3>!!",
        "<U2>-<U2> <d1>.<d1>",
    ),
    *("@<w2>", "<-|&|/>"),
    "<version|Version|release> <d1>.<d1-2><|.0|.1.2>",
    "<order|invoice|ref|ISBN|page|total> <d2-13>",
    "https://<w2>.example/<w2>",
    "<name|street|road|drive|rue|calle|call|card|carte|tel|born|dear|miss|patient|author|license> <w1-3>",
    "<W1-2> <W1-2> License,",
    *(
        "<Street|Drive|Rue|Call|Card|Dear|Name|Patient|Author> <w1-3> <w1-3>",
        "<w1-3><d1-4>",
    ),
]


def generate_credential_examples(
    spark: SparkSession, per_kind: int = 400, seed: int = 0
) -> DataFrame:
    """Generate training rows with `kind`, `secret` and `value` columns for `secret_scan.infer_formats`."""
    render = partial(_render_random_template, random.Random(seed))
    templates = SECRET_TEMPLATES | NON_SECRET_TEMPLATES
    rows = [
        (kind, kind in SECRET_TEMPLATES, render(templates[kind]))
        for kind in templates
        for _ in range(per_kind)
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=["kind", "secret", "value"])
    )


def generate_personal_data_examples(
    spark: SparkSession, lines: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate training rows with `text` and `spans` columns for `personal_data.train_tagger`."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_labelled_line(rng) for _ in range(lines)])
    )


def _generate_labelled_line(chance: random.Random) -> dict:
    text = ""
    spans = []
    pii_probability = chance.choice([0, 0.3])
    for pos in range(chance.choice([1, 1, 2, 3, 4, 6])):
        sample = chance.random()
        if sample < pii_probability:
            kind = chance.choice(list(PII_TEMPLATES))
            prefix_template, value_templates = PII_TEMPLATES[kind]
            text += f"{_render_random_template(chance, [prefix_template])} ".lstrip()
            value = _render_random_template(chance, value_templates)
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
            text += value + _render_random_template(
                chance, ["<||,|;|!!|***> <w1-3>", " <w1-3>", "<.|,>"]
            )
        else:
            filler = _render_random_template(
                chance, _HARD_NEGATIVE_TEMPLATES if sample > 0.75 else _WORD_TEMPLATES
            )
            text += (
                filler[0].upper() + filler[1:]
                if pos == 0 and chance.random() < 0.7
                else filler
            )
            text += chance.choice([""] * 16 + [".", " |", "###", "!"])
        text += " "
    return {"text": text.rstrip(), "spans": spans}


def _render_random_template(chance: random.Random, spellings: list[str]) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if "|" in match[1]:
            return chance.choice(match[1].split("|"))
        type_code = match[1][0]
        length_bounds = match[1][1:].split("-")
        length = chance.randint(int(length_bounds[0]), int(length_bounds[-1]))
        if type_code in _CASES:
            return _CASES[type_code](
                "".join(map(chance.choice, [_ONSETS, _VOWELS, _CODAS] * length))
            )
        return "".join(chance.choices(_ALPHABETS[type_code], k=length))

    return re.sub("<(.*?)>", expand_placeholder, chance.choice(spellings))
