"""Find, merge and replace text spans using only built-in Spark functions.

A span is a struct with ``start`` and ``end``: zero-based code point offsets, with ``end`` exclusive.
Most spans also have a ``kind``. Every function runs in near-linear time in the number of spans per text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    concat_ws,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

# Spark locates a code point by scanning from the start of the string, so long texts are split into pages first.
_PAGE_SIZE = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), body)[0]


def null_as_empty(column: Column | str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(column, lit(""))


def prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute the running sums or maxima of non-negative numbers, doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda a: aggregate(
            sequence(lit(0), log2(size(a) + 1).cast("int")), a, scan_step
        ),
    )


def find_matches(
    text: Column, pattern: str, kind: str, prefilter: Sequence[str] = ()
) -> Column:
    """Return the leftmost non-overlapping matches of a pattern as ``(start, end, kind, value)`` spans.

    Spark does not report match offsets, so they are computed from the cumulative lengths of the
    matches and the gaps between them. The pattern must not match the empty string.

    Args:
        prefilter: Substrings of which every match contains at least one. Texts with none of them are skipped.
    """

    def to_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            add, zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        spans = zip_with(
            values,
            ends,
            lambda value, end: span(end - length(value), end, lit(kind), value=value),
        )
        return when(size(values) > 0, spans).otherwise(array())

    matches = let(regexp_extract_all(text, lit(pattern), 0), to_spans)
    return (
        when(reduce(or_, map(text.contains, prefilter)), matches).otherwise(array())
        if prefilter
        else matches
    )


def span(start: Column, end: Column, kind: Column, **extra_fields: Column) -> Column:
    """Build a span struct with optional extra fields."""
    fields = {"start": start, "end": end, "kind": kind, **extra_fields}
    return struct(*(value.alias(name) for name, value in fields.items()))


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def sort_spans(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    """Sort spans by the expressions that ``key`` returns for each span."""

    def with_sort_keys(s: Column) -> Column:
        return struct(
            *(expr.alias(f"key{i}") for i, expr in enumerate(key(s))), s.alias("span")
        )

    return sort_array(transform(spans, with_sort_keys))["span"]


def describe(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint ``(start, end)`` spans.

    With starts and ends sorted separately, there is a gap wherever an end is less than the next start.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        run_starts = F.filter(
            starts, lambda start, i: coalesce(get(ends, i - 1) < start, lit(True))
        )
        run_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            run_starts,
            run_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )


def paginate(text: Column) -> Column:
    """Split a text into fixed-size pages for :func:`excerpt`."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)


def excerpt(pages: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` of a paginated text, in time proportional to the substring's length."""
    first, last = (floor(offset / _PAGE_SIZE).cast("int") for offset in (start, end))
    return substr(
        array_join(F.slice(pages, first + 1, last - first + 1), ""),
        start % _PAGE_SIZE + 1,
        end - start,
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each merged span with ``replacement``. The text is unchanged if ``spans`` is empty or null."""

    def rewrite(inputs: Column) -> Column:
        pages, merged = inputs["pages"], inputs["cuts"]
        starts = array_prepend(merged["end"], 0)
        ends = array_append(merged["start"], size(pages) * _PAGE_SIZE)
        return array_join(
            zip_with(starts, ends, lambda start, end: excerpt(pages, start, end)),
            replacement,
        )

    inputs = struct(paginate(text).alias("pages"), merge_spans(spans).alias("cuts"))
    return when(size(spans) > 0, let(inputs, rewrite)).otherwise(text)
