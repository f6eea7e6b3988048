"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from epipanel.functions.columns import column
from epipanel.llm.batches import columns_except
from epipanel.llm.words import word_count
from epipanel.operators.joins import LookupTable
from epipanel.operators.ordering import nulls_last, add_global_row_number
from epipanel.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one (``source``, ``source_size``) row per source.
WeightFunction = Callable[[DataFrame], DataFrame]

_PLAN_COLUMNS = ("size", "source_size", "target", "rate", "copies")


@dataclass(frozen=True)
class MixConfig:
    """Settings for splitting a word budget across sources by weight.

    The budget is ``epochs`` times the corpus word count. Each source is capped at ``max_repeats``
    times its own word count, and any excess is redistributed to the other sources by weight. Null
    or negative weights are treated as 0.
    """

    weigh: WeightFunction
    epochs: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0


def fixed_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name, defaulting to ``others``.

    Use the key None for the null source.
    """

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [when(col("source").eqNullSafe(name), w) for name, w in weights.items()]
        return sources.withColumn("weight", coalesce(*cases, lit(others)))

    return assign_weights


def round_robin_weights(*weights: float) -> WeightFunction:
    """Return a function that cycles ``weights`` over sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered_df = add_global_row_number(sources, nulls_last(col("source")), "place")
        return numbered_df.withColumn(
            "weight", lit(list(weights))[col("place") % len(weights)]
        )

    return assign_weights


def compute_sampling_rates(
    docs: DataFrame,
    config: MixConfig,
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return the word count (``source_size``), ``target`` word count and ``rate`` per ``source``.

    ``rate`` is ``target / source_size``, or 0 for a source with no words. Null is treated as a
    regular source. Sources are never collected to the driver, so this scales to millions of them.
    """
    source_size = F.sum(word_count(column(text_column))).alias("source_size")
    sizes = materialize(
        docs.groupBy(column(source_column).alias("source")).agg(source_size), "sources"
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    weighted_df = config.weigh(sizes.frame).select(
        "source", "source_size", weight.alias("weight")
    )
    sources = materialize(weighted_df, "weights", n_words=F.sum("source_size"))

    budget = config.epochs * (sources.observed["n_words"] or 0)
    words_per_weight = _solve_words_per_weight(
        sources.frame, budget, config.max_repeats
    )
    target = least(
        words_per_weight * col("weight"), float(config.max_repeats) * col("source_size")
    )
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.frame.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    source_column: str = "source",
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each row's word count (``size``), source statistics and number of ``copies`` to ``docs``.

    Each row gets floor(rate) copies, plus one more with probability equal to the fractional part of
    the rate. Sampling uses a hash of the seed, ID and text, so it is deterministic across reruns
    and task retries, and duplicate rows get the same count. Words are counted over the full text,
    and null texts have zero words. Empty input yields empty output. Existing columns with the same
    names as the output columns are overwritten.
    """
    plan_df = _build_sampling_plan(docs, config, source_column, text_column, id_column)
    passthrough_columns = docs.select(*columns_except(docs, _PLAN_COLUMNS)).columns
    return plan_df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *_PLAN_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    source_column: str = "source",
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Resample ``docs`` by emitting each row unchanged as many times as ``plan_mix`` specifies."""
    plan_df = _build_sampling_plan(docs, config, source_column, text_column, id_column)
    return plan_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _build_sampling_plan(
    docs: DataFrame,
    config: MixConfig,
    source_column: str,
    text_column: str,
    id_column: str,
) -> DataFrame:
    row_hash = xxhash64(lit(config.seed), column(id_column), column(text_column))
    packed_df = docs.select(
        struct("*").alias("row"),
        column(source_column).alias("source"),
        word_count(column(text_column)).alias("size"),
        (shiftrightunsigned(row_hash, 11) / 2.0**53).alias("draw"),
    )
    rates = LookupTable(
        compute_sampling_rates(docs, config, source_column, text_column), ["source"]
    )
    base_copies = floor("rate")
    copies = base_copies + (col("draw") < col("rate") - base_copies).cast("int")
    return rates.attach_to(packed_df).withColumn("copies", copies.cast("int"))


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_repeats: float
) -> float:
    """Increase words per unit of weight until the budget is allocated or all sources are capped."""
    max_words = float(max_repeats) * col("source_size")
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = words_per_weight * col("weight") < max_words
        n_uncapped, uncapped_weight, capped_words = sources.agg(
            count_if(is_uncapped),
            F.sum(when(is_uncapped, col("weight"))),
            F.sum(when(is_uncapped, 0.0).otherwise(max_words)),
        ).first()
        if n_uncapped == prev_n_uncapped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_n_uncapped = n_uncapped
