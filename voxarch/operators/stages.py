"""The two image pipeline stages: preprocessing, then inference on the successful records.

Each stage defaults to a placeholder built-in expression, which a user-supplied function can replace.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxarch.functions.paths import replace_suffix
from voxarch.functions.text import format_template, unicode_upper
from voxarch.operators.guarded import safe_map, with_status
from voxarch.records import FAILED, INFERENCE_SCHEMA, PREPROCESS_SCHEMA, SUCCESS
from voxarch.sources.json_lines import parse_json_lines

# Messages written to stage records and files. Downstream consumers match on them, so they must not change.
PROCESSED_TEXT = "檔案已處理。內容長度: {n_bytes} 位元組。"
PROCESSING_FAILED_TEXT = "處理失敗。"
NO_CONTENT_TEXT = "object of type 'NoneType' has no len()"
INFERRED_TEXT = "AI 推論結果: 針對 '{info}' 偵測到特定模式。"
INFERENCE_FAILED_TEXT = "AI 推論失敗。"
FEATURE_FILE_TEXT = "Processed features for {name}: {body}"
RESULT_FILE_TEXT = "Inference result for {name}: AI detected something based on {body}"

IMAGE_SUFFIX = ".dcm"
FEATURES_SUFFIX = ".features.txt"
RESULT_SUFFIX = ".inference.txt"


def preprocess_files(
    files: DataFrame,
    process: Callable[[bytes], str] | None = None,
    *,
    size_col: str | None = None
) -> DataFrame:
    """Run the preprocessing stage, returning a status record for each ``(path, content)`` row.

    The placeholder reports the byte count and marks files with null content as failed. Pass ``size_col``
    to use a trusted size column instead and avoid reading the content.
    """
    files = files.withColumnRenamed("path", "file_path")
    if process is not None:
        output_field = PREPROCESS_SCHEMA["processed_info"]
        return safe_map(
            files,
            process,
            "file_path",
            ["content"],
            output_field,
            PROCESSING_FAILED_TEXT,
        )
    n_bytes = F.col(size_col) if size_col else F.octet_length("content")
    info = F.coalesce(
        format_template(PROCESSED_TEXT, n_bytes=n_bytes), F.lit(PROCESSING_FAILED_TEXT)
    )
    error = F.when(n_bytes.isNull(), NO_CONTENT_TEXT)
    return with_status(
        files.select(
            "file_path", info.alias("processed_info"), error.alias("error_message")
        )
    )


def filter_successful(records: DataFrame) -> DataFrame:
    """Return the records whose status is exactly ``SUCCESS``."""
    return records.filter(F.col("status") == SUCCESS)


def filter_failed(records: DataFrame) -> DataFrame:
    """Return the records whose status is exactly ``FAILED``."""
    return records.filter(F.col("status") == FAILED)


def infer_records(
    records: DataFrame, model: Callable[[str | None], str] | None = None
) -> DataFrame:
    """Run the inference stage, returning an inference record for each input preprocessing record."""
    if model is not None:
        output_field = INFERENCE_SCHEMA["inference_result"]
        return safe_map(
            records,
            model,
            "file_path",
            ["processed_info"],
            output_field,
            INFERENCE_FAILED_TEXT,
        )
    return records.select(
        "file_path",
        format_template(
            INFERRED_TEXT, info=F.coalesce("processed_info", F.lit("None"))
        ).alias("inference_result"),
        F.lit(SUCCESS).alias("status"),
        F.lit(None).cast("string").alias("error_message"),
    )


def infer_files(files: DataFrame) -> DataFrame:
    """Run both stages in a single pass without writing intermediate output."""
    return (
        files.transform(preprocess_files)
        .transform(filter_successful)
        .transform(infer_records)
    )


def validate_stage_lines(lines: DataFrame) -> DataFrame:
    """Validate each ``raw_line``, adding a ``verdict``, the four parsed fields and a ``goes_to_inference`` flag."""
    line, record = F.col("raw_line"), F.col("record")
    validation_status = (
        F.when(line.rlike(r"\A[ \t]*\z"), "BLANK")
        .when(record.isNull(), "MALFORMED")
        .when(
            record["status"].isNull() | ~record["status"].isin(SUCCESS, FAILED),
            "BAD_STATUS",
        )
        .when(record["file_path"].isNull(), "NO_PATH")
        .otherwise("VALID")
    )
    parsed = parse_json_lines(lines, "raw_line", PREPROCESS_SCHEMA)
    is_successful = record["status"].eqNullSafe(SUCCESS)
    return parsed.select(
        *lines.columns,
        validation_status.alias("verdict"),
        "record.*",
        is_successful.alias("goes_to_inference")
    )


def text_features(images: DataFrame) -> DataFrame:
    """Preprocess placeholder text files, mapping ``{stem}.dcm`` to ``{stem}.features.txt``."""
    name = F.col("file_name")
    return images.select(
        replace_suffix(name, IMAGE_SUFFIX, FEATURES_SUFFIX).alias("file_name"),
        format_template(
            FEATURE_FILE_TEXT, name=name, body=unicode_upper(F.col("body"))
        ).alias("body"),
    )


def text_inference(features: DataFrame) -> DataFrame:
    """Run inference on placeholder text files, mapping ``{stem}.features.txt`` to ``{stem}.inference.txt``."""
    name = F.col("file_name")
    return features.select(
        replace_suffix(name, FEATURES_SUFFIX, RESULT_SUFFIX).alias("file_name"),
        format_template(RESULT_FILE_TEXT, name=name, body=F.col("body")).alias("body"),
    )
