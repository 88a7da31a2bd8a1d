"""Rule-based text quality filtering with thresholds on length, symbols, stop words and repetition.

The rules compile to a single projection of built-in functions, so no shuffle or Python UDF is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.columns import TEXT_EXPR, WORD_PATTERN, unused_column_name

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as by be this are at from have not or but
    der die und in den von zu das mit sich des auf für nicht ist im dem ein eine als
    de la le et les des en un du que une pour est dans qui pas par sur au avec
    de la que el en y los se las del con un por no una su para es al lo
    """.split())

# Ratio metrics that rules can use in addition to the raw counts, as (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Optional inclusive bounds (`least`, `most`) on `measure`, which names a count or one of `RATIOS`."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def broken(self, stats: Column) -> Column:
        if self.measure in RATIOS:
            numerator, denominator = RATIOS[self.measure]
            value = stats[numerator] / F.greatest(stats[denominator], F.lit(1))
        else:
            value = stats[self.measure]
        return (value < F.lit(self.least)) | (value > F.lit(self.most))


DEFAULT_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("odd_word_lengths", "mean_word_length", least=2, most=12),
    QualityRule("many_symbols", "symbols_per_word", most=0.1),
    QualityRule("shouting", "exclamations_per_word", most=0.2),
    QualityRule("few_stop_words", "stop_word_share", least=0.04),
    QualityRule("repeated_phrases", "repeated_word_share", most=0.5),
    QualityRule("repeated_lines", "duplicate_line_share", most=0.5),
    QualityRule("short_lines", "words_per_line", least=2),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add text statistics, `broken_rules` (the names of failed rules) and `kept` (true if no rule failed).

    - `n_words`, `word_chars`: number of words and their total length in code points.
    - `n_symbols`, `n_exclamations`: number of `#*$%&|<>` characters and of exclamation marks.
    - `n_stop_words`: words that match a stop word, either as given or capitalised.
    - `n_lines`, `n_dup_lines`: lines containing a word, and how many of those duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.

    All counts and ratios are zero for null or empty text. Each row is evaluated independently.
    """
    stats_col = unused_column_name(docs)
    # Using a generator (explode) ensures the stats are computed once, regardless of later filters and projections.
    stats_df = docs.withColumn(stats_col, F.explode(_compute_text_stats(stop_words)))
    stats = stats_df[stats_col]
    failed_rules = F.array(
        *(F.when(rule.broken(stats), rule.name) for rule in rules)
    ).cast("array<string>")
    columns = {name: stats[name] for name in stats_df.schema[stats_col].dataType.names}
    columns |= {
        "broken_rules": F.array_compact(failed_rules),
        "kept": F.size(F.array_compact(failed_rules)) == 0,
    }
    return stats_df.withColumns(columns).drop(stats_col)


def filter_quality_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged."""
    packed_df = docs.select("text", F.struct("*").alias("row"))
    return evaluate_quality(packed_df, rules, stop_words).filter("kept").select("row.*")


def _compute_text_stats(stop_words: Sequence[str]) -> Column:
    """Return a single-element array containing a struct of text statistics.

    Transforming a single-element array binds its value to a lambda variable, so it is evaluated only once.
    """
    text = F.expr(TEXT_EXPR)
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    words_and_lines = F.struct(
        F.regexp_extract_all(text, F.expr(WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: F.regexp_like(line, F.expr(WORD_PATTERN))
        ).alias("lines"),
    )

    def build_stats(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    return F.transform(F.array(words_and_lines), build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    A numeric sort finds trigrams with duplicate hashes. Only those candidates are sorted and compared as strings.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [F.get(words, pos), F.get(words, pos + 1), F.get(words, pos + 2)]

    def decode_key(key: Column) -> Column:
        pos = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("run"), pos.alias("place")
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    keys = F.transform(
        first_words,
        lambda _, pos: F.shiftleft(F.xxhash64(*get_trigram(pos)), 31).bitwiseOR(pos),
    )
    candidates = F.transform(
        _find_duplicates_by_key(keys, lambda key: F.shiftright(key, 31)), decode_key
    )
    positions = _find_duplicates_by_key(candidates, lambda candidate: candidate["run"])[
        "place"
    ]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(positions, lambda pos: F.array(pos, pos + 1, pos + 2))
            )
        )
    )


def _find_duplicates_by_key(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, pos: Column) -> Column:
            key = key_fn(item)
            return (key == key_fn(F.get(sorted_items, pos - 1))) | (
                key == key_fn(F.get(sorted_items, pos + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return F.transform(F.array(F.sort_array(items)), filter_adjacent_duplicates)[0]
