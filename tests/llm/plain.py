"""Naive reference implementations of the corpus operators, used as test oracles."""

import math
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

import xxhash


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingles(text: str | None, length: int) -> list[bytes]:
    tokens = words(text)
    starts = range(max(len(tokens) - length + 1, 1)) if tokens else ()
    return [b" ".join(tokens[start : start + length]) for start in starts]


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def simhash(text: str | None) -> int:
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles(text, 3)]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(
    values: Mapping[int, object], has_edge: Callable[..., bool]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    labels = {key: key for key in values}
    for a, b in combinations(values, 2):
        if labels[a] != labels[b] and has_edge(values[a], values[b]):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                key: min_label if label == max_label else label
                for key, label in labels.items()
            }
    return labels


def without_repeats(
    texts: Sequence[str | None], window_size: int
) -> list[tuple[bytes, list]]:
    """Remove duplicated byte windows and return each text's remaining bytes and removed spans."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        doc[start : start + window_size]
        for doc in encoded
        for start in range(len(doc) - window_size + 1)
    )
    results = []
    for text in encoded:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                deduplicated,
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            )
        )
    return results


def unigram_scores(
    texts: Sequence[str | None], train_mask: Sequence[bool]
) -> list[tuple]:
    """Return (token count, in-vocabulary count, total training tokens, log10 probability) per text."""
    tokenized = [[*words(text), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized, train_mask)
        if is_train
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for tokens in tokenized
    ]


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    keyword_pattern = "(?ia)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def target_source_sizes(sizes: Mapping[str | None, int]) -> dict[str | None, float]:
    """Allocate 150% of the corpus size by cyclic weights 5, 2, 1, capping each source at twice its size."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_sizes = {}
    budget = 1.5 * sum(sizes.values())
    while True:
        remaining = budget - sum(capped_sizes.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        over_cap = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_sizes | shares
        for source in over_cap:
            capped_sizes[source] = 2 * sizes[source]
            del weights[source]


def nearest_neighbours(
    queries: Mapping[int, list], vectors: Mapping[int, list], k: int
) -> list[tuple]:
    """Return (query ID, rank, neighbour ID, inner product) for each query's top `k` neighbours."""
    rows = []
    for query_id, query_vector in queries.items():
        distances = [
            (-sum(a * b for a, b in zip(query_vector, vector)), key)
            for key, vector in vectors.items()
        ]
        top_k = sorted(
            candidate for candidate in distances if candidate[1] != query_id
        )[:k]
        rows += [
            (query_id, rank, key, -distance)
            for rank, (distance, key) in enumerate(top_k, 1)
        ]
    return sorted(rows)
