"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, cycle


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_ngrams(tokens, size):
    return [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]


def top_k_matches(vectors, queries, k):
    matches = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(matches)


def shingle_counts(text):
    tokens = words((text or "").lower())
    return Counter(make_ngrams(tokens, 5) or [tuple(tokens)])


def jaccard_similarity(left, right):
    return Fraction((left & right).total(), (left | right).total())


def duplicate_clusters(texts):
    shingles_by_doc = {doc_id: shingle_counts(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if clusters[a] is not clusters[b] and jaccard_similarity(
            shingles_by_doc[a], shingles_by_doc[b]
        ) >= Fraction(4, 5):
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def without_repeats(docs, window_size):
    """Deduplicate passages across (id, text) rows, yielding (id, word count, removed word count, remaining text)."""
    first_doc_by_window = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in docs if doc_id is not None
    ):
        for window in make_ngrams(words(text), window_size):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in docs:
        tokens = words(text)
        starts = [
            i
            for i, window in enumerate(make_ngrams(tokens, window_size))
            if doc_id is not None and first_doc_by_window[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        yield doc_id, len(tokens), len(removed_indices), " ".join(
            word for i, word in enumerate(tokens) if i not in removed_indices
        )


def quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(make_ngrams(tokens, 3))
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + i
                for start, ngram in enumerate(make_ngrams(tokens, 3))
                if ngram_counts[ngram] > 1
                for i in range(3)
            }
        ),
    }


def mix_targets(sizes, weights=(5, 2, 1), max_copies=3):
    uncapped_weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle(weights),
        )
    )
    targets = {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(uncapped_weights.values())
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if weight * scale > max_copies * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: float(weight * scale)
                for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = max_copies * sizes[source]
            del uncapped_weights[source]


def secret_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return _find_spans(
        text,
        assign=(assignment_pattern, lambda match: len(match[2]) >= 6),
        access=("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        hex=("[0-9a-f]+", lambda match: len(match[0]) >= 24),
    )


def personal_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match[0])

    def passes_luhn(number):
        return (
            sum(
                map(
                    int,
                    "".join(
                        str(int(digit) * (1 + i % 2))
                        for i, digit in enumerate(number[::-1])
                    ),
                )
            )
            % 10
            == 0
        )

    return _find_spans(
        text,
        email=(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ip=(
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
        ),
        card=(
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        phone=(
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    )


def _find_spans(text, **rules):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
