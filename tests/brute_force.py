"""Brute-force reference implementations of the operators that cannot be expressed in SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

from curarium.model import ANNOTATION_TYPES, ENTITY_IDS, GROUP
from tests.support import blank_as_none


def replay_copy_requests(
    requests: Iterable[dict],
    records: Sequence[dict],
    field_types: dict[str, str | None],
) -> Counter:
    """Apply copy requests in ``copy_id`` order and return the changed cells."""
    original = {record["molecular_id"]: blank_as_none(record) for record in records}
    current = {key: dict(record) for key, record in original.items()}
    for request in sorted(requests, key=lambda request: request["copy_id"]):
        types = (
            ["submission", "study"]
            if request["annotation_types"] is None
            else request["annotation_types"]
        )
        source = current.get(request["copy_from"])
        target = current.get(request["copy_to"])
        if source is None or target is None or not set(types) <= set(ANNOTATION_TYPES):
            continue
        overwrite = request["overwrite_existing"]
        for name, value in source.items():
            selected = (
                not overwrite
                if name == GROUP
                else name != "molecular_id" and field_types.get(name) in ["id", *types]
            )
            if selected and value is not None and (overwrite or target[name] is None):
                target[name] = value
    return Counter(
        (key, name, original[key][name], value)
        for key, record in current.items()
        for name, value in record.items()
        if value != original[key][name]
    )


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node: dict = {}
    for edge in edges:
        larger, smaller = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge),
            key=len,
            reverse=True,
        )
        if larger is not smaller:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def identity_clusters(records: Sequence[dict]) -> Counter:
    """Return each record ID with its cluster's minimum ID, size and subject count."""
    component_by_node = components(
        (("molecular_id", record["molecular_id"]), (name, record[name]))
        for record in records
        for name in ("molecular_id", *ENTITY_IDS)
        if name == "molecular_id" or record[name] not in (None, "", "NA")
    )
    result: Counter = Counter()
    for component in {
        id(component): component for component in component_by_node.values()
    }.values():
        members = [value for name, value in component if name == "molecular_id"]
        subject_count = sum(name == "subject_id" for name, _ in component)
        result.update(
            (member, min(members), len(members), subject_count) for member in members
        )
    return result


def similar_pairs(
    records: Sequence[dict], fields: Sequence[str], threshold: float, min_filled: int
) -> Counter:
    """Return record pairs whose Jaccard similarity meets ``threshold``, using bitsets of their non-empty cells."""
    bit_by_cell: dict = defaultdict(lambda: 1 << len(bit_by_cell))
    bitsets = {
        record["molecular_id"]: sum(
            bit_by_cell[name, record[name]] for name in fields if record[name]
        )
        for record in records
    }
    eligible = sorted(
        (key, bits) for key, bits in bitsets.items() if bits.bit_count() >= min_filled
    )
    scored = (
        (a, b, (x & y).bit_count() / (x | y).bit_count())
        for (a, x), (b, y) in combinations(eligible, 2)
    )
    return Counter(pair for pair in scored if pair[2] >= threshold)


def edit_distance(first: str, second: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(second) + 1))
    for row, first_char in enumerate(first, start=1):
        prev_costs, costs = costs, [row]
        for column, second_char in enumerate(second):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (first_char != second_char),
                )
            )
    return costs[-1]


def nearest_value(
    observed: str, allowed: Iterable[str], max_edits: int = 2
) -> tuple[str | None, int | None]:
    """Return the nearest allowed value and its edit distance, or ``(None, None)`` if it exceeds ``max_edits``."""

    def normalize(text: str) -> str:
        return "".join(
            char.lower() if char.isascii() else char for char in text.strip(" ")
        )

    distance, value = min(
        (edit_distance(normalize(observed), normalize(value)), value)
        for value in allowed
    )
    return (value, distance) if distance <= max_edits else (None, None)


def latest_lines(listing: Iterable[dict]) -> list[dict]:
    """Return the latest listing row for each object."""
    ordered = sorted(listing, key=lambda row: (row["listed_at"], row["line_id"]))
    return list(
        {(row["bucket_name"], row["object_key"]): row for row in ordered}.values()
    )


def majority_accuracy(train: Sequence[tuple], test: Sequence[tuple]) -> float:
    """Return the accuracy of a per-context majority-class baseline, given ``(context, label)`` rows."""
    counts_by_context = defaultdict(Counter)
    for context, label in train:
        counts_by_context[context][label] += 1
    overall_counts = Counter(label for _, label in train)

    def predict(context: object) -> str:
        counts = counts_by_context.get(context, overall_counts)
        return min(counts, key=lambda label: (-counts[label], label))

    return sum(predict(context) == label for context, label in test) / len(test)
