"""DuckDB equivalents of the corpus jobs that can be expressed in SQL."""

from rackwatch.llm.quality import STOP_WORDS

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_STOP_WORDS = ", ".join(f"'{word}', '{word.capitalize()}'" for word in STOP_WORDS)

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

PASSAGE_DEDUP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM docs),
windows AS (
    SELECT *, if(place + 50 <= n_words, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), repeats AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM repeats
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

QUALITY_CHECKS_SQL = rf"""
WITH docs AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        {_WORDS} AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
runs AS (
    SELECT *, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS run
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), recurring AS (SELECT *, count(run) OVER (PARTITION BY doc_id, run) > 1 AS recurs FROM runs),
covered AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS is_repeat FROM recurring
), word_counts AS (
    SELECT
        doc_id,
        count(word) AS n_words,
        coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(word) FILTER (word IN ({_STOP_WORDS})) AS n_stop_words,
        count(word) FILTER (is_repeat) AS n_repeat_words
    FROM docs LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
), judged AS (
    SELECT
        *,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        concat_ws(
            ',',
            if(n_words < 50, 'too_short', NULL),
            if(word_chars / greatest(n_words, 1) NOT BETWEEN 2 AND 12, 'odd_word_lengths', NULL),
            if(10 * n_symbols > n_words, 'many_symbols', NULL),
            if(5 * len(regexp_extract_all(body, '!')) > n_words, 'shouting', NULL),
            if(25 * n_stop_words < greatest(n_words, 1), 'few_stop_words', NULL),
            if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
            if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
            if(n_words < 2 * greatest(len(lines), 1), 'short_lines', NULL)
        ) AS reasons
    FROM docs JOIN word_counts USING (doc_id)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    reasons = '' AS kept,
    reasons
FROM judged
"""
