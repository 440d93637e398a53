"""Mix sources to target weights using document-level balanced sampling.

A source with a sampling rate of 1.3 contributes every document once, plus an extra copy with
probability 0.3. The extra copies are drawn with the cube method so that the source's token and
document counts both meet their targets, which independent draws would miss due to sampling variance.

Each source is hash-partitioned into blocks of bounded size. The flight phase resolves all but a few
units per block. Unresolved units are merged across blocks and the flight phase is repeated until
each source needs only one small landing phase.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm import cube
from cartcast.llm.columns import (
    sha256_digest,
    null_safe_key,
    pack_rows,
    unpack_rows,
    sanitize_text,
    split_words,
)
from cartcast.operators.lookup import Lookup, join_lookup, join_salted
from cartcast.operators.ranking import with_row_number
from cartcast.sources.scratch import checkpoint, stage

_LANDING_UNITS = 16
_UNIT_SCHEMA = "source_key string, blocks bigint, block bigint, unit binary, n_rows bigint, tokens bigint, share double"


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget`` times the corpus size, with at most ``max_copies`` copies per document.

    Each task processes about ``block_units`` documents at a time. ``seed`` controls the random sample.
    """

    budget: float = 1.5
    max_copies: int = 2
    block_units: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if self.block_units < 2 * _LANDING_UNITS:
            raise ValueError(f"a block must hold at least {2 * _LANDING_UNITS} units")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    ranked = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], start=0
    )
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return ranked.select(
        "source", weights[F.col("position") % len(weight_cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Compute the number of copies to sample for each (``doc_id``, ``source``, ``text``) row.

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are not sampled.
    ``size`` defaults to the word count. The budget is allocated by weight, and any shortfall from a source
    is redistributed to the others. Returns ``doc_id``, ``source``, ``size``, ``source_size``, the
    source's ``target``, ``copies``, ``taken`` (copies times size) and ``unit`` (a digest of the row).

    A null source is treated as its own source, and null text has size 0. Rows that match on all three
    columns get the same number of copies. The result is independent of row order and partitioning.
    """
    size = F.size(split_words(sanitize_text())) if size is None else size
    rows = docs.select(
        "doc_id",
        "source",
        null_safe_key("source").alias("source_key"),
        _sampling_unit_key(settings).alias("unit"),
        F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"),
    )
    rows = stage(rows)
    source_targets = Lookup.of(
        _compute_source_targets(rows, weights, settings), weight="source_rows"
    )
    rows = join_lookup(rows, source_targets, ["source_key"], ["unit"])
    extra_copies = Lookup.of(_sample_extra_copies(rows, settings), weight="n_rows")
    copies = F.floor("rate") + F.coalesce("share", F.lit(0.0)).cast("bigint")
    plan = join_salted(rows, extra_copies, ["unit"], ["doc_id"]).withColumn(
        "copies", copies
    )
    return plan.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
        "unit",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated by its copy count from ``plan_mix``."""
    plan = (
        plan_mix(docs, weights, settings, size)
        .groupBy("unit", "copies")
        .agg(F.count("*").alias("n_rows"))
    )
    rows = pack_rows(docs, unit=_sampling_unit_key(settings))
    rows = join_salted(
        rows, Lookup.of(plan, weight="n_rows"), ["unit"], ["to_json(original)"]
    )
    return unpack_rows(
        rows.select(
            "original", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
        )
    )


def _sampling_unit_key(settings: MixSettings) -> Column:
    """Build a hash key that identifies a row and provides a deterministic pseudorandom sort order."""
    return sha256_digest(
        F.to_json(
            F.struct("doc_id", "source", F.xxhash64("text"), F.lit(settings.seed))
        )
    )


def _compute_source_targets(
    rows: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size, row count, ``target`` and sampling ``rate`` (mean copies per document).

    Uses water-filling: the tokens per unit of weight increase until no additional source reaches capacity.
    """
    weights = weights.groupBy(null_safe_key("source").alias("source_key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = rows.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = checkpoint(
        sources.join(weights, "source_key", "left").withColumn("weight", weight)
    )
    capacity = settings.max_copies * F.col("source_size")

    tokens_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = tokens_per_weight * F.col("weight") >= capacity
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (
                settings.budget * F.sum("source_size")
                - F.sum(F.when(is_capped, capacity).otherwise(0))
            ).alias("left"),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))).alias(
                "weight"
            ),
        ).first()
        if totals.n_full <= n_capped or not totals.weight:
            break
        tokens_per_weight = max(tokens_per_weight, totals.left / float(totals.weight))
        n_capped = totals.n_full

    targets = sources.withColumn(
        "target", F.least(tokens_per_weight * F.col("weight"), capacity.cast("double"))
    ).drop("weight")
    return targets.withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )


def _sample_extra_copies(rows: DataFrame, settings: MixSettings) -> DataFrame:
    """Sample units from sources with a fractional rate. ``share`` is 1 if a unit gets an extra copy, else 0."""
    n_blocks = F.ceil(F.col("source_rows") / settings.block_units)
    unresolved = (
        rows.select(
            "source_key",
            "unit",
            "size",
            n_blocks.alias("blocks"),
            (F.col("rate") % 1).alias("share"),
        )
        .filter("share > 0")
        .groupBy("source_key", "unit", "blocks", "share")
        .agg(F.count("*").alias("n_rows"), F.sum("size").alias("tokens"))
        .withColumn("block", F.pmod(F.xxhash64("unit"), "blocks"))
    )
    merge_factor = settings.block_units // _LANDING_UNITS
    resolved_by_level: list[DataFrame] = []
    while not resolved_by_level or not unresolved.isEmpty():
        balance = partial(_balance_block, len(resolved_by_level))
        balanced = checkpoint(
            unresolved.groupBy("source_key", "block").applyInArrow(
                lambda block: balance(block), _UNIT_SCHEMA
            )
        )
        resolved_by_level.append(
            balanced.filter("share IN (0, 1)").select("unit", "n_rows", "share")
        )
        next_blocks = {
            "block": F.expr(f"block DIV {merge_factor}"),
            "blocks": F.ceil(F.col("blocks") / merge_factor),
        }
        unresolved = balanced.filter("share NOT IN (0, 1)").withColumns(next_blocks)
    return reduce(DataFrame.union, resolved_by_level)


def _balance_block(level: int, block: pa.Table) -> pa.Table:
    """Run the flight phase on a block, then the landing phase if it is the source's only block.

    The RNG is seeded deterministically so that task retries draw the same numbers.
    """
    block = block.sort_by("unit")
    rng = np.random.default_rng([level, *block["unit"][0].as_py()])
    doc_counts = block["n_rows"].to_numpy()
    token_counts = block["tokens"].to_numpy()
    probs = cube.run_flight_phase(
        block["share"].to_pylist(),
        doc_counts.tolist(),
        token_counts.tolist(),
        _LANDING_UNITS,
        rng,
    )
    if block["blocks"][0].as_py() == 1:
        probs = cube.run_landing_phase(probs, doc_counts, token_counts, rng)
    return block.drop_columns("share").append_column("share", pa.array(probs))
