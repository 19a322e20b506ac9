"""Convert raw documents to training tokens: ``python corpus_pipeline.py <data_dir> <output_dir>``.

Each stage consumes the full output of the previous stage. All but the last preserve the ``documents`` schema.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from voxarch.jobs.command import parse_arguments, command_session
from voxarch.llm import queries
from voxarch.llm.decontamination import drop_contaminated
from voxarch.llm.mixing import apply_mix, compute_document_sizes
from voxarch.llm.quality import quality_score
from voxarch.llm.shards import prepare_output_folder
from voxarch.llm.simhash import drop_near_duplicates
from voxarch.llm.tables import read_corpus_table, read_documents
from voxarch.sources.scratch import resolve_output_dir
from voxarch.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score meets the cutoff. Null text is scored as an empty string."""
    return docs.filter(
        quality_score(docs, queries.train_standard_quality_model(spark, sf_dir))
        >= queries.QUALITY_CUTOFF
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest ID from each near-duplicate group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item. If the benchmark is empty, all documents are kept."""
    return drop_contaminated(docs, queries.benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times by source weight. Null is treated as its own source."""
    return apply_mix(
        docs,
        queries.plan_standard_mix(compute_document_sizes(docs)),
        queries.MIX_BUDGET,
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as token IDs and read back ``doc_id, start, n_tokens, ids_crc32``."""
    return queries.store_tokens(
        docs, resolve_output_dir(spark, sf_dir, output_dir, "tokens")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_id_output", write_token_ids),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``. An empty input table produces an empty result.

    Each stage's output is written to ``{output_dir}/{stage}.parquet`` and read back by the next, so losing an
    executor only causes recomputation within the current stage. The token store goes to ``{output_dir}/tokens``.
    ``output_dir`` must be new, and defaults to a directory under ``spark.checkpoint.dir``.
    """
    run_dir = prepare_output_folder(
        spark, resolve_output_dir(spark, sf_dir, output_dir, "corpus")
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_kwargs = (
            {"output_dir": f"{run_dir}/tokens"} if stage is write_token_ids else {}
        )
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(
            table_path(run_dir, name)
        )
        docs = read_corpus_table(spark, run_dir, name)
    return docs


def main(argv: list[str]) -> None:
    data_dir, output_dir = parse_arguments(
        "corpus_pipeline", argv, "data_dir", "output_dir"
    )
    with command_session("corpus_pipeline") as spark:
        run_pipeline(spark, data_dir, output_dir)
        for name, _ in STAGES:
            print(f"{name}: {read_corpus_table(spark, output_dir, name).count()} rows")


if __name__ == "__main__":
    main(sys.argv[1:])
