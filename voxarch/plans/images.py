"""Reports on landing directory files and the JSON lines passed from preprocessing to inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from voxarch.operators import scoring, series, stages
from voxarch.operators.guarded import safe_map
from voxarch.sources.dicom import has_dicom_marker, scan_dicom_headers
from voxarch.sources.scratch import resolve_output_dir
from voxarch.sources.tables import read_table, write_table


def preprocess_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess each file and return its byte count, or a failure record if its content is null."""
    return stages.preprocess_files(read_table(spark, data_dir, "raw_images"))


PREPROCESS_RECORDS_SQL = """
SELECT path AS file_path,
       coalesce('檔案已處理。內容長度: ' || octet_length(content) || ' 位元組。', '處理失敗。') AS processed_info,
       if(content IS NULL, 'FAILED', 'SUCCESS') AS status,
       if(content IS NULL, 'object of type ''NoneType'' has no len()', NULL) AS error_message
FROM raw_images
"""


def inference_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both stages in one pass and return the inference result for each successfully preprocessed file."""
    return stages.infer_files(read_table(spark, data_dir, "raw_images"))


INFERENCE_RECORDS_SQL = f"""
SELECT file_path, 'AI 推論結果: 針對 ''' || processed_info || ''' 偵測到特定模式。' AS inference_result,
       status, error_message
FROM ({PREPROCESS_RECORDS_SQL}) WHERE status = 'SUCCESS'
"""


def stage_json_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a validation result for each JSON line awaiting inference, and quarantine invalid lines."""
    validated = stages.validate_stage_lines(read_table(spark, data_dir, "stage_lines"))
    rejected = validated.filter(F.col("verdict") != "VALID").select(
        "line_id", "source_file", "raw_line", "verdict"
    )
    output_path = resolve_output_dir(spark, data_dir, output_dir, "quarantined-lines")
    write_table(rejected, output_path)
    return validated.drop("source_file", "raw_line")


STAGE_JSON_VALIDATION_SQL = r"""
WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS doc
    FROM stage_lines
), fields AS (
    SELECT *, doc ->> 'file_path' AS file_path, doc ->> 'processed_info' AS processed_info,
           doc ->> 'status' AS status, doc ->> 'error_message' AS error_message
    FROM objects
)
SELECT line_id,
       CASE WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'BLANK'
            WHEN doc IS NULL THEN 'MALFORMED'
            WHEN coalesce(status, '') NOT IN ('SUCCESS', 'FAILED') THEN 'BAD_STATUS'
            WHEN file_path IS NULL THEN 'NO_PATH'
            ELSE 'VALID' END AS verdict,
       file_path, processed_info, status, error_message,
       coalesce(status = 'SUCCESS', false) AS goes_to_inference
FROM fields
"""


def character_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's UTF-8 characters with a Python function. An exception fails only the affected row."""

    def count_characters(content: bytes) -> int:
        return len(content.decode("utf-8"))

    files = read_table(spark, data_dir, "raw_images").withColumnRenamed(
        "path", "file_path"
    )
    return safe_map(
        files,
        count_characters,
        "file_path",
        ["content"],
        StructField("n_chars", LongType()),
    )


def file_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each file with the latest byte model, recording failures per row."""
    model = scoring.get_latest_model(
        read_table(spark, data_dir, "model_weights"), "bytes"
    )
    return scoring.score_files(read_table(spark, data_dir, "raw_images"), model)


_SCORES_CTE = """
nibbles AS (
    SELECT path, strpos('0123456789ABCDEF', unnest(regexp_extract_all(hex(content), '(.).', 1))) AS bin
    FROM raw_images
), scores AS (
    SELECT path, model_id, 1 / (1 + exp(-(bias + avg(weights[bin])))) AS score, score >= cutoff AS detected
    FROM nibbles, model_weights WHERE input_kind = 'bytes' GROUP BY path, model_id, bias, cutoff
)"""

FILE_SCORES_SQL = f"""
WITH {_SCORES_CTE},
files AS (
    SELECT path, (SELECT max(model_id) FROM model_weights WHERE input_kind = 'bytes') AS model_id
    FROM raw_images
)
SELECT path AS file_path, model_id, score, detected, if(score IS NULL, 'FAILED', 'SUCCESS') AS status,
       if(score IS NULL, 'the file has no content', NULL) AS error_message
FROM files LEFT JOIN scores USING (path, model_id)
"""


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files on which each pair of byte models agrees or disagrees, as a check before rollout."""
    models = scoring.list_models(read_table(spark, data_dir, "model_weights"), "bytes")
    return scoring.compare_models(read_table(spark, data_dir, "raw_images"), models)


MODEL_VERSION_COMPARISON_SQL = f"""
WITH {_SCORES_CTE}
SELECT a.model_id AS old_model_id, b.model_id AS new_model_id,
       count(*) FILTER (a.detected AND b.detected) AS n_both,
       count(*) FILTER (a.detected AND NOT b.detected) AS n_old_only,
       count(*) FILTER (NOT a.detected AND b.detected) AS n_new_only,
       count(*) FILTER (NOT a.detected AND NOT b.detected) AS n_neither,
       avg(abs(a.score - b.score)) AS mean_abs_change
FROM scores a JOIN scores b ON a.path = b.path AND a.model_id < b.model_id
GROUP BY ALL
"""


def dicom_header_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each slice file's identifying tags. Files that cannot be parsed as DICOM are recorded as failures."""
    return scan_dicom_headers(read_table(spark, data_dir, "raw_images"))


def dicom_series_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group DICOM files by series and check for missing, duplicate or mislabelled slices."""
    files = read_table(spark, data_dir, "raw_images").filter(
        has_dicom_marker(F.col("content"))
    )
    return series.dicom_series_check(scan_dicom_headers(files))
