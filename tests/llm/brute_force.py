"""Brute-force reference implementations of the corpus operators, shared across test modules."""

import re

import numpy as np
from tokenizers import Tokenizer

from wickline.llm.tokenizing import get_tokenizer_path


def make_reference_encoder(name: str):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


PII_FORMATS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda candidate, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate, digits: max(map(float, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 13 < len(digits) < 20 and is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate, digits: 10 <= len(digits) <= 15,
    ),
}


def find_rule_based_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_repeated_spans(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return (doc ID, byte length, removed spans, remaining bytes) per row, in input order."""
    seen, results = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = True
            seen.add(data[start : start + window_size])
        deduplicated = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        spans = tuple(
            match.span() for match in re.finditer(b"\x01+", duplicate_mask.tobytes())
        )
        results.append((doc_id, len(data), spans, deduplicated))
    return results


def brute_force_top_k(
    vectors: np.ndarray, query_stride: int, k: int, by_distance: bool
) -> list[tuple]:
    rows = []
    for query in range(0, len(vectors), query_stride):
        distances = np.sqrt(np.square(vectors - vectors[query]).sum(1))
        scores = distances if by_distance else vectors @ vectors[query]
        order = np.argsort(scores if by_distance else -scores, kind="stable")
        top_k = order[order != query][:k].tolist()
        rows += [
            (query, rank, neighbour, scores[neighbour])
            for rank, neighbour in enumerate(top_k, 1)
        ]
    return rows
