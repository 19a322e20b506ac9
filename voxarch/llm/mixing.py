"""Mix sources to target weights using hash-based sampling, without sorting or shuffling the documents.

Each source's target is split into full passes (epochs) and a remainder. The remainder is filled by the
documents whose hash is below a threshold. A histogram of word counts by source and hash bucket locates the
bucket containing the threshold, and only that bucket is subdivided further until the threshold is exact.
The hash does not depend on the budget, so mixes are nested: a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxarch.llm.texts import sanitize_text
from voxarch.llm.totals import with_exclusive_prefix_sum
from voxarch.operators.joins import broadcast_or_salted_join, fits_broadcast
from voxarch.sources.scratch import checkpoint, materialize_to_parquet

HASH_BITS = 60
BUCKET_BITS = 10


def _origin() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sampling_hash() -> Column:
    id_hash = F.xxhash64(F.col("doc_id").cast("long"), F.lit("mix"))
    return F.shiftrightunsigned(id_hash, 64 - HASH_BITS).alias("draw")


def _copy_count() -> Column:
    return F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``(doc_id, source, size)``. ``size`` counts words split on ASCII whitespace and is 0 for null text."""
    word_count = F.regexp_count(sanitize_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )
    return materialize_to_parquet(
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            word_count.alias("size"),
        ),
        "sizes",
    )


def compute_source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Sum document sizes into ``(source, source_size)``. A null source forms its own group."""
    return doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column by cycling through ``weights``, with sources in code point order and nulls last."""
    numbered = with_exclusive_prefix_sum(
        sources, F.asc_nulls_last("source"), F.lit(1), "number"
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("number") % len(weights)).cast("int")
    ]
    return numbered.withColumn("weight", weight).drop("number")


def compute_capped_targets(
    sources: DataFrame, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Compute ``(source, source_size, budget, target)`` from ``(source, source_size, weight)`` for each budget.

    A budget is a multiple of the total corpus size and is allocated by weight. Each target is capped at
    ``max_passes`` times its source size, and the excess is redistributed among the uncapped sources until
    none exceeds its cap (water-filling). Sources with a null or non-positive weight get a target of 0.
    """
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = checkpoint(
        sources.select("source", "source_size", weight.alias("weight"))
    )
    weight, cap = F.col("weight"), F.col("source_size") * float(max_passes)

    def allocate_budget(budget: float) -> DataFrame:
        scale = 0.0
        while True:
            is_capped = (weight > 0) & (weight * scale >= cap)
            remaining_budget = F.sum("source_size") * float(budget) - F.sum(
                F.when(is_capped, cap).otherwise(0.0)
            )
            next_scale = sources.select(
                F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
            ).first()[0]
            if next_scale is None or next_scale <= scale:
                return sources.withColumns(
                    {
                        "budget": F.lit(float(budget)),
                        "target": F.least(weight * scale, cap),
                    }
                )
            scale = next_scale

    return reduce(DataFrame.union, map(allocate_budget, dict.fromkeys(budgets))).drop(
        "weight"
    )


def _refine_thresholds(
    hashed_docs: DataFrame, unresolved: DataFrame, shift: int, can_broadcast: bool
) -> DataFrame:
    """Narrow each search to the sub-bucket where cumulative words exceed ``need``, resolving the threshold if possible."""
    bucket_docs = broadcast_or_salted_join(
        hashed_docs, unresolved, ["origin"], spread_by=["draw"], fits=can_broadcast
    ).filter(F.shiftright("draw", shift + BUCKET_BITS) == F.col("bucket"))
    histogram = bucket_docs.groupBy(
        "origin", "budget", "need", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    remaining = F.col("need")
    words = F.col("words")
    min_hash = F.col("lowest")
    preceding_words = (
        F.sum(words).over(Window.partitionBy("origin", "budget").orderBy("bucket"))
        - words
    )
    boundary = histogram.withColumn("need", remaining - preceding_words).filter(
        (remaining >= 0) & (remaining < words)
    )
    threshold = F.when(
        (min_hash == F.col("highest")) | (remaining == 0),
        min_hash + (2 * remaining > words).cast("long"),
    )
    return checkpoint(
        boundary.select(
            "origin", "budget", "bucket", "need", threshold.alias("threshold")
        )
    )


def plan_mix(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the number of full ``passes`` and the hash ``threshold`` that best approximate each target.

    The error per source is at most half a word plus half the size of the document at the threshold. Rows
    within a source that share a ``doc_id``, including null, have the same hash and are sampled as one
    document. Empty input produces an empty plan.
    """
    target_words = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    plan_cols = {
        "origin": _origin(),
        "passes": F.call_function("div", target_words, source_size),
        "need": target_words % source_size,
    }
    plan = checkpoint(targets.withColumns(plan_cols))
    can_broadcast = fits_broadcast(plan)

    hashed_docs = doc_sizes.filter(F.col("size") > 0).select(
        _origin(), _sampling_hash(), "size"
    )
    unresolved = plan.filter(F.col("need") > 0).select(
        "origin", "budget", F.lit(0).alias("bucket"), "need"
    )
    resolved = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        refined = _refine_thresholds(hashed_docs, unresolved, shift, can_broadcast)
        resolved.append(
            refined.filter(F.col("threshold").isNotNull()).select(
                "origin", "budget", "threshold"
            )
        )
        unresolved = refined.filter(F.col("threshold").isNull()).drop("threshold")
        if unresolved.isEmpty():
            break
    plan = plan.join(
        reduce(DataFrame.union, resolved), ["origin", "budget"], "left"
    ).fillna({"threshold": 0})
    return plan.select(
        "source", "source_size", "budget", "target", "passes", "threshold"
    )


def mix_report(doc_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Report the number of ``copies`` and the words they contribute (``taken``) for each document and budget."""
    keyed_plan = plan.withColumn("origin", _origin()).drop("source")
    joined = broadcast_or_salted_join(
        doc_sizes.select("doc_id", "source", "size", _origin(), _sampling_hash()),
        keyed_plan,
        ["origin"],
        spread_by=["draw"],
    )
    report = joined.withColumns(
        {"copies": _copy_count(), "taken": _copy_count() * F.col("size")}
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source", "budget"
    )


def apply_mix(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Sample and repeat documents according to the plan for ``budget``, preserving all columns.

    Empty documents are sampled like any other, although they add no words. A source with no words yields no rows.
    """
    budget_plan = plan.filter(F.col("budget") == float(budget)).select(
        _origin(), "passes", "threshold"
    )
    joined = broadcast_or_salted_join(
        docs.select(F.struct("*").alias("doc"), _origin(), _sampling_hash()),
        budget_plan,
        ["origin"],
        spread_by=["draw"],
    )
    return joined.select(
        "doc", F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
    ).select("doc.*")
