"""Mix corpus sources to target weights using balanced sampling of whole documents.

Upsampling a source by 2.3x includes every document twice, and a third time with probability 0.3.
Independent Bernoulli sampling would miss the target by many documents. The cube method instead
balances the sample on both the word count and the document count of each source.

The flight phase runs in parallel on blocks of similarly sized documents from one source. The few
units left fractional in each block are merged into fewer blocks and the phase is repeated, until
one block per source remains for the landing phase. That block contains units of every size, so
short documents can offset long ones. Each source ends up within a few words of its target, unless
one of its documents is far larger than all the others.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.llm import cube
from cartlake.llm.arrays import to_struct_array
from cartlake.llm.frames import annotate, materialize, quoted, unpack_row
from cartlake.llm.words import Words
from cartlake.operators.joins import join_dimension, union_by_name
from cartlake.operators.windows import SlicedWindow

BLOCK_UNITS = 4096
_BLOCK_KEYS = ("part", "size_class")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return each `source` with a `weight` assigned round-robin from `cycle`.

    Sources are ordered by code point, nulls last.
    """
    sources_df = materialize(
        docs.select(col(quoted(source_col)).alias("source")).distinct()
    )
    numbered_df = (
        SlicedWindow.over(sources_df, [], ["source"]).with_row_number("place").result()
    )
    weight_idx = ((col("place") - 1) % len(cycle)).cast("int")
    return numbered_df.select(
        "source", get(lit(list(cycle)), weight_idx).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_units: int = BLOCK_UNITS,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `total_words` (by default the corpus word count) is allocated in proportion to the `weight` of
    each `source` in `weights`; sources without a weight get nothing. Each target is capped at
    `max_epochs` times the source's size, and the excess is redistributed among the other sources.
    The result is deterministic for a given seed, regardless of partitioning.

    Returns each document's source and id, `size` (word count, split on ASCII whitespace),
    `source_size`, the source's `target`, `copies` and `taken` (total words across those copies).
    A null text has size 0, and null is a valid source or id. Rows with the same source and id are
    treated as one document, with their sizes summed.
    """
    if block_units < 2 * cube.LANDING_UNITS:
        raise ValueError(f"A block needs at least {2 * cube.LANDING_UNITS} units")
    texts = docs.select(
        _stratum_key(source_col),
        col(quoted(id_col)).alias("id"),
        col(quoted(text_col)).alias("text"),
    )
    word_counts_df = annotate(texts, "text", _count_words, "size BIGINT")
    units_df = materialize(
        word_counts_df.groupBy("stratum", "id").agg(F.sum("size").alias("size"))
    )
    totals_df = units_df.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_units")
    )
    stratum_weights_df = weights.groupBy(_stratum_key("source")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources_df = materialize(
        totals_df.join(stratum_weights_df.filter("weight > 0"), "stratum", "left")
    )
    targets_df = _with_targets(sources_df, total_words, max_epochs)
    expected_copies_df = join_dimension(units_df, targets_df, "stratum").withColumns(
        {
            "copies": zeroifnull(try_divide("target", "source_size")),
            "draw": xxhash64("stratum", "id", lit(seed)),
        }
    )
    max_source_units = sources_df.agg(F.max("source_units")).first()[0] or 0
    return _balanced_round_copies(
        expected_copies_df, max_source_units, block_units
    ).select(
        col("stratum.source").alias(source_col),
        col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        col("copies").cast("int"),
        (col("copies").cast("int") * col("size")).alias("taken"),
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Build the mixed corpus by replicating each row according to a plan from `plan_mix`.

    Adds a 1-based `epoch` column that numbers the copies, replacing any existing one.
    """
    join_key = struct(quoted(source_col), quoted(id_col)).alias("unit")
    sampled_df = plan.filter("copies > 0").select(join_key, "copies")
    joined_df = join_dimension(
        docs.select(join_key, struct("*").alias("row")), sampled_df, "unit"
    )
    exploded_df = joined_df.select(
        "row", explode(sequence(lit(1), "copies")).alias("epoch")
    )
    return unpack_row(exploded_df, epoch=col("epoch"))


def _stratum_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(quoted(source_col)).alias("source")).alias("stratum")


def _count_words(texts: pa.Array) -> pa.StructArray:
    return to_struct_array(size=Words.of(texts).counts)


def _with_targets(
    sources_df: DataFrame, total_words: int | None, max_epochs: int
) -> DataFrame:
    """Add each source's `target` word count using water-filling.

    Increases the words per unit of weight until no additional source reaches its cap.
    """
    cap = col("source_size") * max_epochs
    weight = zeroifnull("weight")
    budget = F.sum("source_size") if total_words is None else lit(total_words)
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining = budget - F.sum(when(is_capped, cap).otherwise(0))
        next_level = sources_df.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.withColumn("target", least(cap, weight * level)).drop(
                "weight"
            )
        level = next_level


def _balanced_round_copies(
    units_df: DataFrame, max_source_units: int, block_units: int
) -> DataFrame:
    """Round each unit's expected `copies` to an integer using the cube method."""
    rounded_dfs = []
    units_per_part = block_units
    schema = units_df.schema
    is_integer = col("copies") == floor("copies")
    size_bucket = floor(log2(col("size") + 1))
    has_multiple_parts = max_source_units > units_per_part
    while has_multiple_parts:
        part_id = pmod("draw", ceil(col("source_units") / units_per_part))
        # Repartition by part to avoid skew: parts are evenly sized, but size buckets are not.
        partitioned_df = units_df.withColumn("part", part_id).repartition(
            "stratum", "part"
        )
        blocks = partitioned_df.withColumn("size_class", size_bucket).groupBy(
            "stratum", *_BLOCK_KEYS
        )
        post_flight_df = materialize(blocks.applyInArrow(_run_flight_phase, schema))
        rounded_dfs.append(post_flight_df.filter(is_integer))
        units_df = post_flight_df.filter(~is_integer)
        has_multiple_parts = max_source_units > units_per_part
        units_per_part *= block_units // cube.LANDING_UNITS
    return union_by_name(
        [
            *rounded_dfs,
            units_df.groupBy("stratum").applyInArrow(_run_flight_and_landing, schema),
        ]
    )


def _run_flight_phase(block: pa.Table) -> pa.Table:
    # Sort by size so adjacent units can offset each other and even the longest ones get rounded.
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    rng = np.random.default_rng(block["draw"].to_numpy().view(np.uint64).sum())
    return _apply_cube_phase(block, partial(cube.flight, rng=rng))


def _run_flight_and_landing(block: pa.Table) -> pa.Table:
    return _apply_cube_phase(_run_flight_phase(block), cube.landing)


def _apply_cube_phase(block: pa.Table, phase_fn: Callable[..., np.ndarray]) -> pa.Table:
    """Apply a phase of the cube method to the fractional part of `copies`."""
    integer_parts, fractions = np.divmod(block["copies"].to_numpy(), 1)
    columns = {
        name: block[name] for name in block.column_names if name not in _BLOCK_KEYS
    }
    return pa.table(
        columns
        | {"copies": integer_parts + phase_fn(fractions, block["size"].to_numpy())}
    )
