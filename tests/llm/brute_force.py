"""Brute-force reference implementations that compute each operator's expected output."""

import re
from collections import Counter
from itertools import combinations

import numpy as np

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def find_component_ids(n_nodes: int, edges: list) -> list[int]:
    component_ids = list(range(n_nodes))
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def near_duplicates(texts: list) -> list[tuple]:
    """Return each text's shingle count and the lowest index in its near-duplicate group."""
    tokenized = [
        re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER)) for text in texts
    ]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if not shingles[a].isdisjoint(shingles[b])
        and 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    return list(zip(map(len, shingles), find_component_ids(len(shingles), edges)))


def similar_vectors(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    """Return each vector's degree in the similarity graph and the lowest index in its connected component."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    return list(
        zip(
            adjacency.sum(axis=1).tolist(),
            find_component_ids(len(labels), np.argwhere(adjacency).tolist()),
        )
    )


def repeated_passages(texts: list, min_length: int) -> list[tuple]:
    """Return each text's removed spans and remaining bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        encoded[i : i + min_length]
        for encoded in encoded_texts
        for i in range(len(encoded) - min_length + 1)
    )
    results = []
    for encoded in encoded_texts:
        removal_mask = bytearray(len(encoded))
        for i in range(len(encoded) - min_length + 1):
            if counts[encoded[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(encoded, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removal_mask)], kept_bytes)
        )
    return results


def repeated_lines(
    texts: list, min_documents: int, keep_first: bool = False
) -> list[tuple]:
    """Return each text's line count, dropped line count and remaining text."""

    def normalize(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    lines_per_text = [(text or "").split("\n") for text in texts]
    doc_counts = Counter(
        line for lines in lines_per_text for line in set(map(normalize, lines)) if line
    )
    seen, results = set(), []
    for lines in lines_per_text:
        kept_lines = []
        for line in lines:
            if doc_counts[normalize(line)] < min_documents or (
                keep_first and normalize(line) not in seen
            ):
                kept_lines.append(line)
            seen.add(normalize(line))
        results.append(
            (len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def find_pii_spans(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for each PII regex match that passes validation."""

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
