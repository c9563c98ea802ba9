"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections.abc import Iterable
from functools import cache
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from tokenizers import Tokenizer

from curarium.llm.tokens import get_tokenizer_path

ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)
Span = tuple[str, int, int]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def near_duplicates(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(filter(shingle_sets.get, shingle_sets), 2):
        min_size, max_size = sorted(
            [len(shingle_sets[left_id]), len(shingle_sets[right_id])]
        )
        if (
            clusters[left_id] is not clusters[right_id]
            and 100 * min_size >= 80 * max_size
        ):
            intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
            if 100 * intersection_size >= 80 * (
                min_size + max_size - intersection_size
            ):
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


def benchmark_overlap(
    texts: dict[int, str | None], items: Iterable[tuple], width: int = 10
) -> list[tuple]:
    def split_words(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_MAP),
        )

    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - width, 0) + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + width]), set()).add(
                str(item_id)
            )
    report, lengths = [], set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = split_words(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_items |= item_ids
        report.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_items))
        )
    return report


def find_secrets(text: str | None) -> list[Span]:
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def personal_data(text: str | None) -> list[Span]:
    def reversed_digits(value: str) -> list[int]:
        return [int(char) for char in reversed(value) if char.isdigit()]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed_digits(value))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(reversed_digits(value)) <= 19
            and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(reversed_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, is_valid, m)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, is_valid, match in matches if is_valid(match[0])
    ]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def token_ids(text: str | None, name: str, eos_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def pack_sequences(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Pair up chunks longer than a third of ``capacity``, then pack the rest using best-fit decreasing."""
    ordered = sorted(lengths, reverse=True)
    large, sequences = [length for length in ordered if 3 * length > capacity], []
    while large:
        sequences.append([large.pop(0)])
        if paired_length := next(
            (length for length in large if length + sequences[-1][0] <= capacity), None
        ):
            large.remove(paired_length)
            sequences[-1].append(paired_length)
    for length in (length for length in ordered if 3 * length <= capacity):
        if not (
            candidates := [
                sequence for sequence in sequences if sum(sequence) + length <= capacity
            ]
        ):
            candidates = [[]]
            sequences += candidates
        max(candidates, key=sum).append(length)
    return sequences
