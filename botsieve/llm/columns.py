"""Column expressions for words and spans. A span is the half-open interval ``[start, end)``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def split_words_with_whitespace(text: Column) -> Column:
    """Split text into words, keeping trailing whitespace so that slices preserve formatting."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate an expression used inside a lambda for every element.
    """
    return F.transform(F.array(value), body)[0]


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans and return them sorted."""
    # With starts and ends sorted independently, a gap is any start greater than the previous end.
    ends = F.array_prepend(F.sort_array(spans["end"]), -1)
    starts = F.array_append(F.sort_array(spans["start"]), 2**31 - 1)
    gaps = F.filter(
        F.zip_with(ends, starts, _make_span), lambda gap: gap["start"] < gap["end"]
    )

    def gaps_to_spans(gaps: Column) -> Column:
        count = F.size(gaps) - 1
        return F.zip_with(
            F.slice(gaps["end"], 1, count), F.slice(gaps["start"], 2, count), _make_span
        )

    return let(gaps, gaps_to_spans)


def exclude_spans(items: Column, spans: Column) -> Column:
    """Return the elements of ``items`` outside ``spans``, which must already be merged."""

    def collect_remaining(items: Column) -> Column:
        def slice_items(start: Column, end: Column) -> Column:
            return F.slice(items, start + 1, F.greatest(end - start, F.lit(0)))

        starts = F.array_prepend(spans["end"], 0)
        return F.flatten(
            F.zip_with(
                starts, F.array_append(spans["start"], F.size(items)), slice_items
            )
        )

    return let(items, collect_remaining)


def total_span_length(spans: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def long_array(values: Sequence[int]) -> Column:
    """Build an ``array<long>`` literal of any length from a single SQL expression."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def count_at_most(sorted_values: Sequence[int], limit: Column) -> Column:
    """Count the values less than or equal to ``limit`` by binary search over ascending values."""
    values = long_array(sorted_values)

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(values, count + step - 1) <= limit, count + step).otherwise(
            count
        )

    steps = [1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
