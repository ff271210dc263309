"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tille, 2004).

If a source's target is 1.4 times its size, each document is included once, and a second time with
probability 0.4. Independent draws would miss the target due to sampling variance, so the draws are
balanced to match each source's expected word and document counts.

Sources are split into blocks that run the flight phase in parallel, each leaving a few documents undecided.
These are pooled into new blocks until each source has one block, which the landing phase resolves.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tablework.llm.documents import (
    join_results,
    row_key,
    temp_column_name,
    text_or_empty,
)
from tablework.llm.kernels import cube
from tablework.operators.joins import join_lookup
from tablework.operators.ordering import with_offsets
from tablework.tasks.files import iter_rows
from tablework.workspace import stage, stage_with_metrics

BLOCK_DOCUMENTS = 500

Weights = DataFrame | Mapping[str | None, float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_UNIT_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("stratum", "blocks", "unit", "label", "size", "rows")
    }
    | {"chance": pa.float64()}
)


def _source_join_key() -> Column:
    """Wrap `source` in a struct for a null-safe join key, as struct comparison treats null fields as equal."""
    return struct(col("source").cast("string").alias("name")).alias("source")


def _key() -> Column:
    return row_key(col("source").cast("string"), col("source").isNull())


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    ranked = with_offsets(sources, [asc_nulls_last("source")], "rank")
    return ranked.select(
        "source",
        lit(list(map(float, weights)))[col("rank") % len(weights)].alias("weight"),
    )


def _build_weight_table(docs: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
    return (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )


def _words_per_weight(sources: DataFrame, budget: float, max_repeats: float) -> float:
    """Find the scale at which the targets, min(scale * weight, cap), sum to `budget` or are all capped."""
    scale, prev_num_capped = 0.0, -1
    while True:
        capped = max_repeats * col("source_size") <= scale * col("weight")
        num_capped, capped_size, uncapped_weight = sources.agg(
            count_if(capped),
            F.sum(when(capped, col("source_size"))),
            F.sum(when(~capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return scale
        scale = max(
            scale, (budget - max_repeats * (capped_size or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _run_cube_phases(
    land: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def sample_block(block: Iterable[tuple]) -> list[np.ndarray]:
        stratum, blocks, _, unit, label, sizes, rows, probs, draws = map(
            np.array, zip(*block)
        )
        probs = cube.run_flight_phase(probs, sizes, rows, draws)
        return [
            stratum,
            blocks,
            unit,
            label,
            sizes,
            rows,
            cube.run_landing_phase(probs, sizes, rows) if land else probs,
        ]

    for results in batched(
        (
            sample_block(block)
            for _, block in groupby(iter_rows(batches), key=lambda row: row[:3])
        ),
        100,
    ):
        yield pa.record_batch(list(map(np.concatenate, zip(*results))), _UNIT_SCHEMA)


def _sample_units(units: DataFrame, max_units: int, block_documents: int) -> DataFrame:
    """Return each `unit` selected by the cube method. `pool` is an upper bound on its stratum's undecided units."""
    samples = []
    while True:
        is_final_round = max_units <= block_documents
        assigned = units.withColumn(
            "blocks", ceil(col("pool") / block_documents)
        ).selectExpr(
            "stratum",
            "blocks",
            f"pmod(xxhash64(label, {len(samples)}, 'block'), blocks) AS block",
            *_UNIT_SCHEMA.names[2:],
            f"shiftrightunsigned(xxhash64(label, {len(samples)}, 'draw'), 11) / pow(2, 53) AS draw",
        )
        ordered = assigned.repartition("stratum", "block").sortWithinPartitions(
            "stratum", "block", "label"
        )
        result = stage(
            ordered.mapInArrow(
                partial(_run_cube_phases, is_final_round),
                assigned.select(*_UNIT_SCHEMA.names).schema,
            )
        )
        samples.append(result.filter("chance = 1").select("unit"))
        if is_final_round:
            return reduce(lambda acc, df: acc.union(df), samples)
        units = result.filter("chance > 0 AND chance < 1").withColumn(
            "pool", cube.LANDING_UNITS * col("blocks")
        )
        max_units = cube.LANDING_UNITS * math.ceil(max_units / block_documents)


def _build_mix_plan(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "the share must not be negative, and a document may occur once at least"
        )
    if block_documents < 2 * cube.LANDING_UNITS:
        raise ValueError(
            f"a block must hold at least {2 * cube.LANDING_UNITS} documents"
        )
    word_count = (
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long").alias("size")
    )
    row_counts = (
        docs.select(_key(), _source_join_key(), word_count)
        .groupBy("key", "source", "size")
        .agg(count("*").alias("rows"))
    )
    units = stage(row_counts.withColumn("unit", monotonically_increasing_id()))

    source_stats = units.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"), count("*")
    )
    weighted = source_stats.toDF("source", "source_size", "pool").join(
        _build_weight_table(docs, weights), "source", "left"
    )
    sources, metrics = stage_with_metrics(
        weighted.fillna({"weight": 0.0}).withColumn(
            "stratum", monotonically_increasing_id()
        ),
        words="coalesce(sum(source_size), 0)",
        most_units="coalesce(max(pool), 0)",
    )
    scale = _words_per_weight(sources, share * metrics["words"], max_repeats)
    targets = sources.withColumn(
        "target", least(scale * col("weight"), float(max_repeats) * col("source_size"))
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    unit_rates = join_lookup(units, targets, "source", "inner").withColumns(
        {
            "whole": floor(rate),
            "chance": rate - floor(rate),
            "label": xxhash64("key", lit(seed)),
        }
    )

    sampled = _sample_units(
        unit_rates.filter("chance > 0"), metrics["most_units"], block_documents
    ).withColumn("extra", lit(1))
    return unit_rates.join(sampled, "unit", "left").selectExpr(
        "key", "size", "source_size", "target", "whole + coalesce(extra, 0) AS copies"
    )


def plan_mix(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Add each row's `size` in words, its source's `source_size` and `target`, and its `copies` in the mix.

    `weights` maps each `source` to a weight, or is a DataFrame of `source` and `weight`. A budget of
    `share` (default 1.0) times the corpus word count is allocated by weight. Each target is capped at
    `max_repeats` (default 3) times its source's size, and the excess is redistributed to the other
    sources. A source deviates from its target by at most half of its longest document. The result is
    deterministic given the rows and `seed` (default 0).

    Null is treated as a regular source. Sources with no positive weight or no words contribute
    nothing. Null and empty texts have size 0. Rows with the same ID, source and text are each
    counted, and are sampled together as one long document.
    """
    return join_results(docs, _build_mix_plan(docs, weights, **options), _key())


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return each row as many times as `plan_mix` specifies. Copies keep the original `doc_id`."""
    copies_col = temp_column_name()
    plan = stage(
        _build_mix_plan(docs, weights, **options)
        .filter("copies > 0")
        .select("key", col("copies").alias(copies_col))
    )
    exploded = join_results(docs, plan, _key(), "inner").withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    )
    return exploded.drop(copies_col)
