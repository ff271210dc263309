"""Helpers for document spans: half-open intervals stored as sorted arrays of (`start`, `end`)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    collect_list,
    lead,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

EMPTY_SPANS_SQL = "cast(array() AS array<struct<start: int, end: int>>)"


def merge_spans(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent (`start`, `end`) rows into a sorted `spans` array per document."""
    doc_window = Window.partitionBy(*keys).orderBy("start")
    with_max_ends = ranges.select(
        *keys,
        "start",
        F.max("end")
        .over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        F.max("end")
        .over(
            doc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        .alias("last"),
    )
    # A merged span starts after all earlier ranges end. Its end is the maximum end before the next span.
    end = coalesce(lead("before").over(doc_window), "last").alias("end")
    merged = with_max_ends.filter("before IS NULL OR start > before").select(
        *keys, struct("start", end).alias("span")
    )
    return merged.groupBy(*keys).agg(sort_array(collect_list("span")).alias("spans"))


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must be disjoint."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def gaps(spans: Column, doc_length: Column) -> Column:
    """Return the ranges before, between and after the spans in a document of length `doc_length`."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], doc_length)
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )


def replace_spans(value: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span with `replacement`. Offsets are in characters for strings and bytes for binary input."""
    parts = transform(
        gaps(spans, length(value)),
        lambda gap: substring(value, gap.start + 1, gap.end - gap.start),
    )
    return array_join(parts.cast("array<string>"), replacement)
