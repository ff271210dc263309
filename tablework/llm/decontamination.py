"""Detect and remove benchmark contamination in training documents using only DataFrame functions.

The benchmark's normalised n-grams are broadcast as a hash table. Each document's word windows are
looked up map-side, and hash matches are verified word by word, so only confirmed hits are
shuffled.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from tablework.llm.documents import (
    join_results,
    row_key,
    temp_column_name,
    text_or_empty,
)
from tablework.llm.spans import EMPTY_SPANS_SQL, total_span_length, gaps, merge_spans
from tablework.operators.joins import join_lookup
from tablework.workspace import stage, stage_with_metrics

WINDOW_WORDS = 10
# Larger benchmarks are broadcast in blocks of about this size, with one scan of the documents per block.
BROADCAST_BYTES = 1 << 28

# Any non-alphanumeric ASCII character separates words. Java regexes match listed characters faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_PREFIX_WORDS = 3


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(_WORD_PATTERN),
        0,
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each benchmark item's distinct n-grams as space-joined strings in the `window` column."""
    items = benchmark.select(
        "item_id", _extract_words(text_or_empty()).alias("words")
    ).filter("size(words) > 0")
    starts = items.withColumn(
        "start",
        expr(f"explode(sequence(1, greatest(1, size(words) - {window_words} + 1)))"),
    )
    return starts.selectExpr(
        "item_id", f"array_join(slice(words, start, {window_words}), ' ') AS window"
    ).distinct()


def _match_windows(docs: DataFrame, windows: DataFrame, prefix_words: int) -> DataFrame:
    """Return the document `key`, `start`, `end` and `window_id` for every occurrence of a window in `docs`."""

    def hash_prefix(start: str) -> Column:
        return xxhash64(
            *(expr(f"get(words, {start} + {i})") for i in range(prefix_words))
        ).alias("opening")

    # The prefix hash filters out most positions and determines which window lengths to check.
    prefixes = windows.select(
        hash_prefix("0"), size("words").alias("length")
    ).distinct()
    window_lookup = windows.select(
        xxhash64("words").alias("hash"), col("words").alias("found"), "window_id"
    )

    doc_words = docs.select(row_key(), _extract_words(text_or_empty()).alias("words"))
    positions = doc_words.select(
        "key", "words", posexplode_outer("words").alias("start", "word")
    )
    prefix_hits = positions.select("key", "words", "start", hash_prefix("start")).join(
        broadcast(prefixes), "opening"
    )
    candidates = prefix_hits.filter("start + length <= size(words)").selectExpr(
        "key",
        "start",
        "start + length AS end",
        "slice(words, start + 1, length) AS found",
    )
    verified = candidates.withColumn("hash", xxhash64("found")).join(
        broadcast(window_lookup), ["hash", "found"]
    )
    return verified.select("key", "start", "end", "window_id")


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the staged, deduplicated hits and a mapping from `window_id` to `item_id`."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    item_windows = _build_benchmark_windows(benchmark, window_words)
    unique_windows = (
        item_windows.select("window")
        .distinct()
        .withColumn("window_id", monotonically_increasing_id())
    )
    windows, metrics = stage_with_metrics(
        unique_windows.withColumn("words", split("window", " ")),
        bytes="coalesce(sum(octet_length(window) + 16 * size(words) + 64), 1)",
        shortest="coalesce(min(size(words)), 1)",
    )
    num_blocks = math.ceil(metrics["bytes"] / broadcast_bytes)
    prefix_words = min(_PREFIX_WORDS, metrics["shortest"])
    # Run each block as a separate job, since a single plan would keep all the broadcasts in memory at once.
    block_hits = [
        stage(
            _match_windows(
                docs,
                windows.filter(f"pmod(xxhash64(window), {num_blocks}) = {block}"),
                prefix_words,
            ).distinct()
        )
        for block in range(num_blocks)
    ]
    hits = reduce(lambda acc, df: acc.union(df), block_hits)
    return hits, item_windows.join(windows, "window").select("window_id", "item_id")


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with `benchmark`, which has `item_id` and `text` columns.

    Texts are compared word by word, ignoring ASCII case and ASCII punctuation. A window is an n-gram
    of `window_words` words from a benchmark item; a shorter item is a single window, and an item with
    no words has none. Adds the columns `n_words`, `hit_spans` (zero-based word ranges covered by any
    matching window), `n_hit` (number of words in those spans) and `item_ids` (sorted, excluding null).

    Null and empty texts have no words. Duplicate documents get the same result, and duplicate
    items count once. An empty benchmark produces no hits.
    """
    hits, window_items = _find_hits(docs, benchmark, window_words, broadcast_bytes)
    item_hits = join_lookup(
        hits.select("key", "window_id").distinct(),
        window_items,
        "window_id",
        "inner",
        profile=hits,
    )
    items_by_doc = item_hits.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    # Count words before the join so the text column is only shuffled if the caller selects it.
    with_counts = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")
    )
    with_spans = join_results(
        with_counts,
        merge_spans(hits, "key").toDF("key", "hit_spans").join(items_by_doc, "key"),
        row_key(),
    )
    spans = coalesce("hit_spans", expr(EMPTY_SPANS_SQL))
    return with_spans.withColumns(
        {
            "hit_spans": spans,
            "n_hit": total_span_length(spans),
            "item_ids": coalesce("item_ids", array()),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents that match any benchmark window. See `mark_contamination` for the matching rules."""
    hits, _ = _find_hits(docs, benchmark, window_words, broadcast_bytes)
    return join_results(
        docs, stage(hits.select("key").distinct()), row_key(), "left_anti"
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove contaminated words and their trailing separators from `text`.

    All rows are kept, and texts with no hits are unchanged.
    """
    hits, _ = _find_hits(docs, benchmark, window_words, broadcast_bytes)
    spans_col = temp_column_name()
    segments_col = temp_column_name()
    with_spans = join_results(
        docs, stage(merge_spans(hits, "key").toDF("key", spans_col)), row_key()
    )
    # Segment 0 holds the leading separators, and segment i holds word i - 1 with its trailing separators.
    prefix = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    words = regexp_extract_all("text", lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0)
    segmented = with_spans.withColumn(
        segments_col, when(col(spans_col).isNotNull(), array_prepend(words, prefix))
    )
    clean_segments = transform(
        gaps(col(spans_col), size(segments_col) - 1),
        lambda gap: F.slice(segments_col, gap.start + 2, gap.end - gap.start),
    )
    clean_text = concat(get(segments_col, 0), array_join(flatten(clean_segments), ""))
    return segmented.withColumn("text", coalesce(clean_text, "text")).drop(
        spans_col, segments_col
    )
