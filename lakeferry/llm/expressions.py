"""Array column expressions that avoid quadratic run time on long arrays.

A span is a struct of ``start`` and ``stop`` that represents a zero-based, half-open interval.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_CHARS = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Inside a lambda, Spark re-evaluates it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def indexes(values: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(values, lambda _, index: index)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return bind(values, scan)


def span(start: Column, stop: Column) -> Column:
    """Build a span struct from its start and stop offsets."""
    return F.struct(start.alias("start"), stop.alias("stop"))


def merge_spans(spans: Column) -> Column:
    """Sort and merge overlapping or adjacent spans. Return an empty array for null input."""

    def merge(starts: Column, max_stops: Column) -> Column:
        boundaries = F.filter(
            indexes(starts), lambda i: (i == 0) | (starts[i] > max_stops[i - 1])
        )

        def build_spans(run_starts: Column) -> Column:
            def build_span(run_start: Column, run_id: Column) -> Column:
                next_run_start = F.coalesce(
                    F.get(run_starts, run_id + 1), F.size(starts)
                )
                return span(starts[run_start], max_stops[next_run_start - 1])

            return F.transform(run_starts, build_span)

        return bind(boundaries, build_spans)

    def merge_sorted(sorted_spans: Column) -> Column:
        max_stops = prefix_scan(sorted_spans["stop"], F.greatest)
        return bind(
            sorted_spans["start"],
            lambda starts: bind(max_stops, lambda stops: merge(starts, stops)),
        )

    return bind(F.sort_array(F.coalesce(spans, F.array())), merge_sorted)


def find_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, non-overlapping spans, up to ``length``."""
    starts = F.concat(F.array(F.lit(0)), spans["stop"])
    return F.zip_with(starts, F.concat(spans["start"], F.array(length)), span)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of spans."""
    return total(F.transform(spans, lambda bounds: bounds["stop"] - bounds["start"]))


def slice_array(values: Column, bounds: Column) -> Column:
    """Return the array elements within a span."""
    return F.slice(values, bounds["start"] + 1, bounds["stop"] - bounds["start"])


def slice_bytes(data: Column, bounds: Column) -> Column:
    """Return the bytes of a binary column within a span."""
    return F.substring(data, bounds["start"] + 1, bounds["stop"] - bounds["start"])


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span in an array.

    Spark locates a character by scanning from the start, so the string is first split into blocks.
    """

    def extract_span(blocks: Column, bounds: Column) -> Column:
        start, stop = bounds["start"], bounds["stop"]
        first = (start / _BLOCK_CHARS).cast("int")
        last = (stop / _BLOCK_CHARS).cast("int")
        block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(block_text, start % _BLOCK_CHARS + 1, stop - start)

    return bind(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0),
        lambda blocks: F.transform(spans, lambda bounds: extract_span(blocks, bounds)),
    )


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))
