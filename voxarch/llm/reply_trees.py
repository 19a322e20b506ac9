"""Extract conversations from reply trees by ranking root-to-leaf paths and keeping the top ones.

Paths are traversed with pointer-doubling self-joins, so a depth of 1,000 takes ten joins. The joins run
on an *edge* table, in which a content hash replaces the role and text. They are keyed by message rather
than by tree, and adaptive query execution handles the skew from messages with many replies.
Texts are shuffled only at the end, directly to the task that formats their tree's selected paths.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxarch.llm.texts import sanitize_text
from voxarch.operators.joins import broadcast_or_salted_join, fits_broadcast
from voxarch.sources.scratch import checkpoint, materialize_to_parquet

# Trees above this row count are pruned to their selected paths before their texts are shuffled to one task.
TREE_ROWS = 4096

_MESSAGE_KEY = ["conv_id", "message_id"]
_TEXT_KEY = ["conv_id", "content"]


def _content_hash() -> Column:
    role = sanitize_text("role")
    text = sanitize_text()
    return F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("content")


def build_reply_edges(messages: DataFrame) -> DataFrame:
    """Build edges from ``(conv_id, message_id, parent_id, role, text, score)`` rows. Null or NaN scores become 0.

    Rows are deduplicated by message key, keeping the first in sort order. Rows with a null key column are dropped.
    """
    score = F.coalesce(
        F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
    ).alias("score")
    first_row = F.min(F.struct("parent_id", score, _content_hash())).alias("first")
    return (
        messages.dropna(subset=_MESSAGE_KEY)
        .groupBy(*_MESSAGE_KEY)
        .agg(first_row)
        .select(*_MESSAGE_KEY, "first.*")
    )


def build_chain_edges(turns: DataFrame) -> DataFrame:
    """Build edges from ``(conv_id, turn, role, text)`` rows, treating each turn as a reply to the previous one.

    Null turns sort last, and ties are broken by role and then content hash. Every row with a ``conv_id`` becomes
    a message, including duplicates.
    """
    messages = turns.dropna(subset=["conv_id"]).select(
        "conv_id", "turn", sanitize_text("role"), _content_hash()
    )
    row_number = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(
            F.asc_nulls_last("turn"), "role", "content"
        )
    )
    parent_id = F.nullif(F.col("message_id") - 1, F.lit(0)).alias("parent_id")
    return messages.withColumn("message_id", row_number).select(
        *_MESSAGE_KEY, parent_id, F.lit(0.0).alias("score"), "content"
    )


def _build_ancestor_tables(edges: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables, where table ``k`` maps each message to its ancestor ``2**k`` levels ``up``.

    Each row also holds the message count and total score of the path up to, but excluding, that ancestor.
    In the last table ``up`` is null, except for messages whose ancestors form a cycle.
    """
    base_table = edges.select(
        *_MESSAGE_KEY,
        F.col("parent_id").alias("up"),
        F.lit(1).cast("long").alias("n_turns"),
        "score",
    )
    tables, prev_unresolved = [base_table], None
    while (n_unresolved := tables[-1].filter(F.col("up").isNotNull()).count()) not in (
        0,
        prev_unresolved,
    ):
        prev_unresolved, table = n_unresolved, tables[-1]
        ancestors = table.toDF("conv_id", "up", "next_up", "more_turns", "more_score")
        next_level = table.filter(F.col("up").isNotNull()).join(
            ancestors, ["conv_id", "up"], "left"
        )
        next_level = next_level.select(
            *_MESSAGE_KEY,
            F.col("next_up").alias("up"),
            (F.col("n_turns") + F.coalesce("more_turns", F.lit(0))).alias("n_turns"),
            (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
        )
        tables.append(
            materialize_to_parquet(
                next_level.union(table.filter(F.col("up").isNull())), "ancestors"
            )
        )
    return tables


def select_top_paths(edges: DataFrame, top_k: int = 1) -> DataFrame:
    """Return the messages on each tree's ``top_k`` root-to-leaf paths, with ``branch`` and ``position``.

    ``branch_score`` is the path's mean message score. ``branch`` is its 1-based rank, with ties broken by
    longer path and then lower leaf ID. ``position`` is 0 at the root. Messages with a null or missing parent
    are roots, and messages whose ancestors form a cycle are excluded. Empty input returns no rows.
    """
    edges = materialize_to_parquet(edges, "links")
    ancestor_tables = _build_ancestor_tables(edges)
    parents = (
        ancestor_tables[0].select("conv_id", F.col("up").alias("message_id")).distinct()
    )
    leaves = (
        ancestor_tables[-1]
        .filter(F.col("up").isNull())
        .join(parents, _MESSAGE_KEY, "left_anti")
    )
    leaves = leaves.withColumn("branch_score", F.col("score") / F.col("n_turns"))
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("branch_score"), F.desc("n_turns"), "message_id"
    )
    top_leaves = leaves.withColumn("branch", F.row_number().over(rank_window)).filter(
        F.col("branch") <= top_k
    )

    path_cols = ["conv_id", "branch", "branch_score"]
    nodes = top_leaves.select(
        *path_cols, "message_id", (F.col("n_turns") - 1).alias("position")
    )
    for k, table in reversed(list(enumerate(ancestor_tables[:-1]))):
        ancestor = F.struct(
            F.col("up").alias("message_id"),
            (F.col("position") - (1 << k)).alias("position"),
        )
        node_and_ancestor = F.inline(
            F.array(F.struct("message_id", "position"), ancestor)
        )
        nodes = (
            nodes.join(table.select(*_MESSAGE_KEY, "up"), _MESSAGE_KEY)
            .select(*path_cols, node_and_ancestor)
            .filter(F.col("position") >= 0)
        )
    return nodes.join(edges, _MESSAGE_KEY).select(
        *path_cols, "position", "message_id", "content"
    )


def join_message_texts(
    paths: DataFrame, messages: DataFrame, tree_rows: int = TREE_ROWS
) -> DataFrame:
    """Add ``role`` and ``text`` to the paths from their source messages. Nulls become empty strings.

    The result is partitioned by tree, so formatting needs no further shuffle. ``tree_rows`` only affects performance.
    """
    messages = messages.dropna(subset=["conv_id"])
    texts = messages.select(
        "conv_id",
        _content_hash(),
        F.struct(sanitize_text("role"), sanitize_text()).alias("said"),
    )
    large_trees = checkpoint(
        messages.groupBy("conv_id")
        .count()
        .filter(F.col("count") > tree_rows)
        .select("conv_id")
    )
    if not large_trees.isEmpty():
        paths = materialize_to_parquet(paths, "paths")
        texts = _prune_unused_texts(texts, paths, large_trees)
    # A join would also partition by hash, so union and forward-fill: each text sorts just before its path rows.
    fill_window = Window.partitionBy(*_TEXT_KEY).orderBy(F.asc_nulls_first("position"))
    role_and_text = F.first("said").over(
        fill_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    combined = paths.unionByName(texts, allowMissingColumns=True).repartition("conv_id")
    filled_paths = combined.withColumn("said", role_and_text).filter(
        F.col("position").isNotNull()
    )
    return filled_paths.select(*paths.drop("content").columns, "said.*")


def _prune_unused_texts(
    texts: DataFrame, paths: DataFrame, trees: DataFrame
) -> DataFrame:
    """Drop duplicate and unreferenced texts from the given trees, distributing rows by content hash to avoid skew."""
    can_broadcast = fits_broadcast(trees)
    matched_texts, unmatched_texts = (
        broadcast_or_salted_join(
            texts,
            trees,
            ["conv_id"],
            spread_by=["content"],
            how=how,
            fits=can_broadcast,
        )
        for how in ("semi", "anti")
    )
    return unmatched_texts.unionByName(
        matched_texts.dropDuplicates(_TEXT_KEY).join(paths, _TEXT_KEY, "semi")
    )
