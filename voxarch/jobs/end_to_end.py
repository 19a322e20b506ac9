"""Run preprocessing and inference as one resumable pipeline, from raw images to features to results."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxarch.jobs.command import parse_arguments, command_session
from voxarch.jobs.inference import inference_job
from voxarch.jobs.preprocess import preprocess_listed_files
from voxarch.sources import filesystem
from voxarch.sources.folders import scan_binary_files

logger = logging.getLogger("voxarch.jobs.end_to_end")


def imaging_end_to_end(
    spark: SparkSession,
    raw_dir: str,
    features_dir: str,
    results_dir: str,
    *,
    process: Callable[[bytes], str] | None = None,
    model: Callable[[str | None], str] | None = None,
    resume: bool = True,
) -> DataFrame:
    """Preprocess ``raw_dir`` into ``features_dir``, then run inference and write to ``results_dir``.

    Preprocessing writes a completion marker named with a fingerprint of the input listing. Later runs skip
    the stage if the fingerprint still matches, and otherwise overwrite the features. Pass
    ``resume=False`` after changing ``process``.
    """
    filesystem.validate_output_dir(spark, features_dir, raw_dir, results_dir)
    filesystem.validate_output_dir(spark, results_dir, raw_dir, features_dir)
    files = scan_binary_files(spark, raw_dir)
    marker = f"{features_dir}/_FINISHED_{_fingerprint_listing(files)}"
    if resume and filesystem.exists(spark, marker):
        logger.info("the features in %s are up to date", features_dir)
    else:
        preprocess_listed_files(files, features_dir, process)
        filesystem.touch(spark, marker)
    return inference_job(spark, features_dir, results_dir, model)


def _fingerprint_listing(files: DataFrame) -> str:
    """Return a fingerprint that changes whenever a file is added, removed, renamed or rewritten."""
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.concat_ws("_", F.count("*"), F.hex(digest))).first()[0]


def main(argv: Sequence[str] | None = None) -> None:
    dirs = parse_arguments("end_to_end", argv, "raw_dir", "features_dir", "results_dir")
    with command_session("end_to_end") as spark:
        imaging_end_to_end(spark, *dirs)


if __name__ == "__main__":
    main()
