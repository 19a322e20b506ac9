"""Broadcast and salted joins between a large or skewed DataFrame and a narrow lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from voxarch.sources.scratch import checkpoint

BROADCAST_BYTES = 128 << 20

# Salts are hash-partitioned, so several are needed per partition to balance the load.
SALTS_PER_PARTITION = 16


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in Spark's row format: an 8-byte slot plus any padded variable-length data."""
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(16),
        )
    if isinstance(kind, ArrayType):
        total = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return F.coalesce(total, F.lit(0)) + 24
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 16
    return F.lit(8)


def fits_broadcast(facts: DataFrame) -> bool:
    """Return whether the estimated size of ``facts`` is at most :data:`BROADCAST_BYTES`.

    This triggers a full scan, so materialize ``facts`` first.
    """
    return (
        facts.select(F.sum(_estimate_value_bytes(F.struct("*"), facts.schema))).first()[
            0
        ]
        or 0
    ) <= BROADCAST_BYTES


def salted_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Shuffle join on ``keys``, salting with a hash of ``spread_by`` to spread skewed keys across partitions.

    Each ``facts`` row is replicated only to the salts that occur for its key, so rare keys add no overhead.
    Finding those salts scans the key columns of ``rows`` again, so materialize it if it is expensive to compute.
    """
    n_salts = SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), n_salts))
    replicated_facts = (
        salted_rows.select(*keys, "_salt").distinct().join(facts, list(keys))
    )
    return salted_rows.join(
        replicated_facts.hint("shuffle_hash"), [*keys, "_salt"], how
    ).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str] = (),
    how: str = "inner",
    fits: bool | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup table ``facts``, broadcasting it when possible to avoid a shuffle.

    ``facts`` is checkpointed before its size is estimated, so it is computed only once. If it exceeds
    :data:`BROADCAST_BYTES`, both sides are shuffled. For skewed keys, salt the shuffle by setting
    ``spread_by`` to columns that distinguish rows with the same key. If ``facts`` is already materialized,
    pass the result of :func:`fits_broadcast` as ``fits``.
    """
    if fits is None:
        facts = checkpoint(facts)
        fits = fits_broadcast(facts)
    if fits:
        return rows.join(F.broadcast(facts), list(keys), how)
    if spread_by:
        return salted_join(rows, facts, keys, spread_by, how)
    return rows.join(facts.hint("shuffle_hash"), list(keys), how)
