"""Pure-Python reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations, groupby

Corpus = dict[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(positions: set[int]) -> list[tuple[int, int]]:
    groups = [
        list(group)
        for _, group in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [(group[0][1], group[-1][1] + 1) for group in groups]


def remove_duplicate_passages(texts: Corpus, window_size: int) -> dict[int, tuple]:
    """Return each document's word count, removed word count, removed spans and deduplicated text."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            " ".join(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        removed = {
            j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(i, i + window_size)
        }
        seen.update(ngrams)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        result[doc_id] = (len(words), len(removed), runs(removed), deduped_text)
    return result


def remove_duplicate_substrings(texts: Corpus, min_length: int) -> dict[int, tuple]:
    """Return each document's byte count, removed byte count, removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + min_length]
        for data in encoded.values()
        for i in range(len(data) - min_length + 1)
    )
    result = {}
    for doc_id, data in encoded.items():
        starts = {
            i
            for i in range(len(data) - min_length + 1)
            if counts[data[i : i + min_length]] > 1
        }
        removed = {
            i
            for start, stop in runs(starts)
            for i in range(start, stop + min_length - 1)
        }
        deduped_bytes = bytes(byte for i, byte in enumerate(data) if i not in removed)
        result[doc_id] = (len(data), len(removed), runs(removed), deduped_bytes)
    return result


def remove_duplicate_lines(texts: Corpus) -> dict[int, tuple]:
    """Return each document's line count, removed line count and deduplicated text."""
    first_doc_ids, result = {}, {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        deduped_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        result[doc_id] = (
            len(lines),
            len(lines) - len(deduped_lines),
            "\n".join(deduped_lines),
        )
    return result


def measure_contamination(
    texts: Corpus, benchmark_items: list[tuple]
) -> dict[int, tuple]:
    """Return each document's word count, matched word count, matched item IDs and contamination flag."""

    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index: dict[tuple, set] = {}
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in benchmark_items
    ):
        for i in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[i : i + 13], set()).add(item_id)
    result, lengths = {}, set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words, hits, matched_ids = tokenize(text), set(), set()
        for i, length in (
            (i, length) for length in lengths for i in range(len(words) - length + 1)
        ):
            if words[i : i + length] in ngram_index:
                hits.update(range(i, i + length))
                matched_ids |= ngram_index[words[i : i + length]] - {None}
        result[doc_id] = (
            len(words),
            len(hits),
            sorted(map(str, matched_ids)),
            bool(hits) and 20 * len(hits) >= len(words),
        )
    return result


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_similar_pairs(
    texts: Corpus, shingle_size: int = 5, threshold: float = 0.8
) -> list[tuple[int, int]]:
    """Return all document pairs whose word shingles have a Jaccard similarity of at least ``threshold``."""
    shingles = {
        doc_id: {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        for doc_id, text in texts.items()
        if (words := split_words(text))
    }
    return [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right)) / (len(left) + len(right) - overlap)
        >= threshold
    ]


def summarize_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int, bool]]:
    """Return each node's degree, the minimum ID in its connected component, and whether that ID is its own."""
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return {
        node: (degrees[node], component_ids[node], component_ids[node] == node)
        for node in nodes
    }


def collect_by_id(df, *columns: str) -> dict[int, tuple]:
    """Collect ``columns`` into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: tuple(row[name] for name in columns) for row in rows}
