"""Test that source mixes meet hand-computed targets, match hash-ordered sampling, and nest across budgets."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_df, read_column
from voxarch.llm import mixing, queries
from voxarch.llm.totals import with_exclusive_prefix_sum


def test_weights_follow_code_point_order_and_excess_is_redistributed(spark):
    sizes = [("B", 10), ("a", 100), ("～", 1000), ("😀", 0), (None, 890)]
    sources = mixing.with_cyclic_weights(
        spark.createDataFrame(sizes, "source string, source_size long"), (5, 2, 1)
    )
    targets = mixing.compute_capped_targets(sources, [1.5, 9], 2).select(
        "budget", "source", "target"
    )
    expected = {1.5: (20, 200, 1000, 0, 1780), 9.0: (20, 200, 2000, 0, 1780)}
    assert_rows_equal(
        targets,
        [
            (budget, source, float(target))
            for budget, budget_targets in expected.items()
            for (source, _), target in zip(sizes, budget_targets)
        ],
    )


def test_threshold_sampling_matches_hash_sort_and_nests_across_budgets(spark):
    sizes = spark.range(30_000, numPartitions=2).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 10 > 0, "hot").alias("source"),
        F.pmod(F.xxhash64("id"), 100).alias("size"),
    )
    sources = mixing.compute_source_sizes(sizes).withColumn("weight", F.lit(1))
    plan = mixing.plan_mix(sizes, mixing.compute_capped_targets(sources, [0.1, 0.3], 2))
    report = (
        mixing.mix_report(sizes, plan)
        .select("*", mixing._sampling_hash())
        .toPandas()
        .sort_values("draw")
    )
    for _, docs in report[report["size"] > 0].groupby(
        ["source", "budget"], dropna=False
    ):
        full_passes, remainder = divmod(round(docs.target.iloc[0]), docs["size"].sum())
        n_extra = np.abs(np.append(0, docs["size"].cumsum()) - remainder).argmin()
        assert docs.copies.tolist() == [full_passes + 1] * n_extra + [full_passes] * (
            len(docs) - n_extra
        )
    copies = report.pivot(index="doc_id", columns="budget", values="copies")
    assert (copies[0.1] <= copies[0.3]).all() and copies.max().tolist() == [1, 2]


def test_report_meets_source_targets_within_tolerance(spark, sample_archive):
    texts = read_column(sample_archive, "documents", "doc_id", "text")
    rows_by_source = defaultdict(list)
    rows = queries.source_mix(spark, sample_archive).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source].append(row)
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source_rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= (max(row.size for row in source_rows) + 1) / 2
        )


def test_mix_of_edge_case_documents_matches_report_without_sorting(spark):
    sources = ["wordless"] * 3 + [None, None, "", "", "long", "long", "long"]
    rows = [
        (doc_id, text, None, source, None)
        for doc_id, (text, source) in enumerate(zip(EDGE_CASE_TEXTS, sources))
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[3]])
    sizes = mixing.compute_document_sizes(docs)
    plan = queries.plan_standard_mix(sizes)
    report = sorted(
        mixing.mix_report(sizes, plan).collect(), key=lambda row: row.doc_id
    )
    assert [(row.size, row.copies) for row in report[:6]] == [(0, 0)] * 3 + [
        (1, 2),
        (1, 2),
        (2, 2),
    ]

    mixed = mixing.apply_mix(docs, plan, queries.MIX_BUDGET)
    assert mixed.columns == docs.columns and "Sort" not in get_physical_plan(mixed)
    assert sorted(row.doc_id for row in mixed.collect()) == [
        row.doc_id for row in report for _ in range(row.copies)
    ]


def test_empty_input_returns_empty_mix(spark):
    sizes = mixing.compute_document_sizes(make_df(spark, DOCUMENTS_SCHEMA, []))
    assert mixing.mix_report(sizes, queries.plan_standard_mix(sizes)).collect() == []


def test_prefix_sum_spans_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals = with_exclusive_prefix_sum(
        spark.range(100), F.col("id"), F.col("id"), "before"
    )
    assert_rows_equal(totals, [(n, sum(range(n))) for n in range(100)])
