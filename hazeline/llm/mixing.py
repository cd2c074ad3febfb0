"""Mix sources to target weights with weighted fair queueing, using only native Spark expressions.

Each source is a queue of shuffled documents, repeated for every epoch. A document's virtual finish
time is ``cumulative words in its queue / source target`` (Demers, Keshav and Shenker, 1989). Sorting
by finish time keeps the sources proportional to their targets throughout the mix, which is truncated
at the word budget. Scheduling sorts only keys and word counts, never the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.prefix_sums import with_prefix_sums
from hazeline.operators.joins import join_lookup
from hazeline.sources.scratch import materialize, materialize_with_row_id
from hazeline.standards import SEED

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    ``weights`` maps sources to weights; sources missing from it are excluded. It can also be a
    sequence, assigned round-robin to the sources in code point order, nulls last. A total of
    ``budget`` times the corpus word count is allocated by weight. Each source is capped at
    ``max_epochs`` times its own word count, and any excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = SEED

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs weights and a budget that are not negative, and at least one epoch"
            )

    def weight(self, source: Column, rank: Column) -> Column:
        if not isinstance(self.weights, Mapping):
            return F.array(*(F.lit(float(weight)) for weight in self.weights))[
                (rank % len(self.weights)).cast("int")
            ]
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))


def plan_mix(docs_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute how many times each row of ``docs_df`` is sampled into the mix.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (the source's target word
    count), ``taken`` (words contributed across all copies), ``copies`` and ``source``.

    Documents are never truncated, and each source ends within one document of its target.
    Null sources and ids are treated as ordinary values. Null or blank text has size 0 and is never
    sampled. Duplicate rows are queued consecutively as separate documents. Ties in finish time are
    broken by the shuffle key, a seeded hash, so results are deterministic regardless of
    partitioning. Other columns are ignored, and empty input returns an empty plan.
    """
    sizes_df, sources_df, schedule_df = _schedule_copies(
        docs_df.select(_shuffle_key(recipe), word_count("text").alias("size")), recipe
    )
    copies_df = schedule_df.groupBy("serial").agg(F.count("*").alias("copies"))
    plan_df = (
        join_lookup(sizes_df, sources_df, "flow", spread_by="serial")
        .join(copies_df, "serial", "left")
        .fillna({"copies": 0})
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "entry.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "entry.source",
    )


def mix_documents(docs_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the rows of ``docs_df`` with all columns, in mix order and repeated according to :func:`plan_mix`.

    Rows that differ only in additional columns are ordered by a hash of those columns.
    """
    sort_key = _shuffle_key(
        recipe, F.xxhash64(F.to_json(F.expr("struct(* EXCEPT (text))"))).alias("others")
    )
    rows_df, _, schedule_df = _schedule_copies(
        docs_df.select(
            sort_key, word_count("text").alias("size"), F.struct("*").alias("row")
        ),
        recipe,
    )
    positions_df = materialize(
        schedule_df.groupBy("serial").agg(F.collect_list("position").alias("positions"))
    )
    sampled_df = join_lookup(rows_df, positions_df, "serial").select(
        "row", F.explode("positions").alias("position")
    )
    return sampled_df.orderBy("position").select("row.*")


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN)).cast(
        "long"
    )


def _shuffle_key(recipe: Recipe, *tie_breakers: Column) -> Column:
    """Build the sort key that deterministically shuffles documents within each source."""
    seeded_hash = F.xxhash64(F.lit(recipe.seed), "doc_id", "text")
    return F.struct(seeded_hash.alias("lot"), "doc_id", "source", *tie_breakers).alias(
        "entry"
    )


def _schedule_copies(
    rows_df: DataFrame, recipe: Recipe
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Schedule rows with ``entry`` and ``size`` columns using weighted fair queueing.

    Returns the materialised input with its row id (``serial``) and source key (``flow``), the
    per-source statistics, and one row per scheduled copy with its word offset (``position``).
    """
    # Wrap the source in a struct so nulls sort last and joins are null-safe.
    source_key = F.struct(
        F.isnull("entry.source").alias("is_null"), F.col("entry.source").alias("source")
    )
    rows_df = materialize_with_row_id(rows_df).withColumn("flow", source_key)
    sizes_df = rows_df.select("flow", "entry", "serial", "size")
    sources_df, word_budget = _compute_source_targets(sizes_df, recipe)

    entries_df = with_prefix_sums(
        sizes_df, ["flow", "entry", "serial"], words_before=F.col("size")
    )
    entries_df = join_lookup(entries_df, sources_df, "flow", spread_by="serial")
    start_offset = (
        F.col("epoch") * F.col("source_size")
        + F.col("words_before")
        - F.col("source_start")
    )
    # Drop copies that start at or beyond the source's target, so no source overshoots by more than one document.
    candidates_df = (
        entries_df.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(recipe.max_epochs - 1)))
        )
        .filter((F.col("size") > 0) & (start_offset < F.col("target")))
        .select(
            "entry",
            "serial",
            "size",
            ((start_offset + F.col("size")) / F.col("target")).alias("finish"),
        )
    )
    schedule_df = with_prefix_sums(
        materialize(candidates_df), ["finish", "entry"], position=F.col("size")
    )
    return (
        rows_df,
        sources_df,
        schedule_df.filter(F.col("position") + F.col("size") <= word_budget),
    )


def _compute_source_targets(
    sizes_df: DataFrame, recipe: Recipe
) -> tuple[DataFrame, float]:
    """Return each source's size, start offset and target, along with the total budget, all in words."""
    sources_df = sizes_df.groupBy("flow").agg(F.sum("size").alias("source_size"))
    sources_df = with_prefix_sums(
        sources_df, ["flow"], rank=F.lit(1), source_start=F.col("source_size")
    )
    weight = recipe.weight(F.col("flow.source"), F.col("rank"))
    cap = F.col("source_size") * recipe.max_epochs
    sources_df = materialize(sources_df.withColumns({"weight": weight, "cap": cap}))
    total_words, total_weight = sources_df.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()
    word_budget = recipe.budget * total_words

    # Weighted max-min fair allocation: sources reach their caps in order of cap / weight. Capping too few or
    # too many leaves the rest fewer words per unit of weight, so take the maximum over all prefixes.
    allocation_df = sources_df.filter(F.col("weight") > 0).withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    allocation_df = with_prefix_sums(
        allocation_df,
        ["full_at", "flow"],
        capped=F.col("cap"),
        capped_weight=F.col("weight"),
    )
    words_per_weight = allocation_df.agg(
        F.max(
            F.try_divide(
                word_budget - F.col("capped"), total_weight - F.col("capped_weight")
            )
        )
    ).first()[0]
    target = F.least(
        F.col("cap").cast("double"), F.col("weight") * (words_per_weight or 0.0)
    )
    return (
        sources_df.select(
            "flow", "source_size", "source_start", target.alias("target")
        ),
        word_budget,
    )
