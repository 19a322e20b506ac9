"""Feature extraction and inference jobs for text placeholder images. Each writes one named file per image."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from voxarch.jobs.command import parse_arguments, command_session
from voxarch.operators.stages import (
    FEATURES_SUFFIX,
    IMAGE_SUFFIX,
    text_features,
    text_inference,
)
from voxarch.sources.named_files import scan_text_artifacts, sink_text_artifacts


def text_features_job(spark: SparkSession, raw_dir: str, features_dir: str) -> int:
    """Write ``{stem}.features.txt`` for each UTF-8 ``{stem}.dcm`` and return the file count."""
    images = scan_text_artifacts(spark, raw_dir, f"*{IMAGE_SUFFIX}")
    return sink_text_artifacts(text_features(images), features_dir)


def text_inference_job(spark: SparkSession, features_dir: str, results_dir: str) -> int:
    """Write ``{stem}.inference.txt`` for each ``{stem}.features.txt`` and return the file count."""
    features = scan_text_artifacts(spark, features_dir, f"*{FEATURES_SUFFIX}")
    return sink_text_artifacts(text_inference(features), results_dir)


def main(argv: Sequence[str] | None = None) -> None:
    raw_dir, features_dir, results_dir = parse_arguments(
        "text_files", argv, "raw_dir", "features_dir", "results_dir"
    )
    with command_session("text_files") as spark:
        print(text_features_job(spark, raw_dir, features_dir), "feature files")
        print(text_inference_job(spark, features_dir, results_dir), "result files")


if __name__ == "__main__":
    main()
