"""Schemas and constants for the status records shared by the preprocessing and inference stages."""

from pyspark.sql.types import StringType, StructField, StructType

SUCCESS = "SUCCESS"
FAILED = "FAILED"

PREPROCESS_STAGE = "preprocess"
INFERENCE_STAGE = "inference"


def _build_record_schema(result_col: str) -> StructType:
    column_names = ("file_path", result_col, "status", "error_message")
    return StructType([StructField(name, StringType()) for name in column_names])


PREPROCESS_SCHEMA = _build_record_schema("processed_info")
INFERENCE_SCHEMA = _build_record_schema("inference_result")
