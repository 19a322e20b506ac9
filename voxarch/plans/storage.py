"""Reports on object store usage and on expected, missing and unexpected objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxarch.jobs.preflight import run_preflight
from voxarch.operators import assets, storage
from voxarch.sources.scratch import resolve_output_dir
from voxarch.sources.tables import read_table


def split_object_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each manifest URI into its bucket and object key."""
    return storage.split_object_uri(
        read_table(spark, data_dir, "path_manifest").select("check_id", "uri")
    )


SPLIT_OBJECT_URI_SQL = """
WITH bare AS (
    SELECT *, regexp_replace(split_part(split_part(uri, '?', 1), '#', 1), '^[A-Za-z][A-Za-z0-9+.-]*:', '') AS rest
    FROM path_manifest
)
SELECT check_id, uri,
       CASE WHEN uri IS NOT NULL THEN regexp_extract(rest, '^//([^/]*)', 1) END AS bucket_name,
       CASE WHEN uri IS NOT NULL THEN ltrim(regexp_replace(rest, '^//[^/]*', ''), '/') END AS object_key
FROM bare
"""


def audit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each manifest path against the object listing: files must exist and prefixes should not be empty."""
    manifest = read_table(spark, data_dir, "path_manifest")
    listing = read_table(spark, data_dir, "object_listing")
    return storage.audit_paths(manifest, listing).select(
        "check_id", "check_group", "uri", "level", "passed"
    )


AUDIT_PATHS_SQL = f"""
WITH checked AS (
    SELECT check_id, check_group, m.uri,
           CASE WHEN coalesce(s.bucket_name, '') = '' THEN 'ERROR'
                WHEN EXISTS (
                    FROM object_listing o WHERE o.bucket_name = s.bucket_name
                    AND if(NOT is_file, starts_with(o.object_key, s.object_key), o.object_key = s.object_key)
                ) THEN 'OK'
                WHEN NOT is_file THEN 'WARN' ELSE 'ERROR' END AS level
    FROM path_manifest m JOIN ({SPLIT_OBJECT_URI_SQL}) s USING (check_id)
)
SELECT *, level <> 'ERROR' AS passed FROM checked
"""


def storage_preflight(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the pass/fail status per check group and overall, and write individual check results to a report."""
    manifest = read_table(spark, data_dir, "path_manifest")
    listing = read_table(spark, data_dir, "object_listing")
    output_path = resolve_output_dir(spark, data_dir, output_dir, "preflight")
    report, all_passed = run_preflight(manifest, listing, output_path)
    return storage.audit_summary(report).withColumn("all_passed", F.lit(all_passed))


STORAGE_PREFLIGHT_SQL = f"""
SELECT check_group, count(*) FILTER (level = 'OK') AS n_ok, count(*) FILTER (level = 'WARN') AS n_warn,
       count(*) FILTER (level = 'ERROR') AS n_error, n_error = 0 AS passed,
       sum(n_error) OVER () = 0 AS all_passed
FROM ({AUDIT_PATHS_SQL}) GROUP BY check_group
"""


def folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count, total bytes and last modified time for each folder prefix in each bucket."""
    return storage.folder_usage(read_table(spark, data_dir, "object_listing"))


FOLDER_USAGE_SQL = """
WITH objects AS (
    FROM object_listing QUALIFY row_number() OVER (
        PARTITION BY bucket_name, object_key ORDER BY modified_at DESC, size_bytes DESC NULLS LAST) = 1
), pieces AS (
    SELECT *, left(object_key, unnest(range(length(object_key) + 1))) AS prefix FROM objects
)
SELECT bucket_name, prefix, count(*) AS n_objects, sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes,
       max(modified_at) AS last_modified
FROM pieces WHERE prefix = '' OR ends_with(prefix, '/') GROUP BY ALL
"""


def _read_expected_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets.patient_asset_paths(read_table(spark, data_dir, "patients"))


def patient_asset_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of each patient's three expected files."""
    return _read_expected_assets(spark, data_dir).drop("bucket_name")


ASSETS_CTE = """
assets AS (
    SELECT patient_id, bucket_name, asset,
           base_dir || if(base_dir = '' OR ends_with(base_dir, '/'), '', '/')
               || replace(layout, '@', patient_id) AS object_key
    FROM patients, (VALUES ('cbct', '@/@_cbct/@_cbct.nii.gz'), ('lower', '@/@_ios/@_LowerJawScan.stl'),
                           ('upper', '@/@_ios/@_UpperJawScan.stl')) layouts(asset, layout)
), stocked AS (
    SELECT *, EXISTS (FROM object_listing o WHERE o.bucket_name = a.bucket_name AND o.object_key = a.object_key)
              AS stored
    FROM assets a
)"""

PATIENT_ASSET_PATHS_SQL = f"""
WITH {ASSETS_CTE}
SELECT patient_id, asset, object_key, 's3://' || bucket_name || '/' || object_key AS uri FROM assets
"""


def patient_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each patient's three expected files exist in storage."""
    listing = read_table(spark, data_dir, "object_listing")
    return assets.patient_completeness(_read_expected_assets(spark, data_dir), listing)


PATIENT_COMPLETENESS_SQL = f"""
WITH {ASSETS_CTE}
SELECT patient_id, bool_or(stored AND asset = 'cbct') AS has_cbct,
       bool_or(stored AND asset = 'lower') AS has_lower, bool_or(stored AND asset = 'upper') AS has_upper,
       bool_and(stored) AS complete
FROM stocked GROUP BY patient_id
"""


def stray_study_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volumes and scans stored at unexpected paths, with any expected asset that matches by file name."""
    listing = read_table(spark, data_dir, "object_listing")
    return assets.find_unexpected_study_objects(
        _read_expected_assets(spark, data_dir), listing
    )


_LOWERCASE_FILE_NAME_EXPR = "translate(string_split(object_key, '/')[-1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

STRAY_STUDY_OBJECTS_SQL = f"""
WITH {ASSETS_CTE},
strays AS (
    SELECT DISTINCT bucket_name, object_key, {_LOWERCASE_FILE_NAME_EXPR} AS folded
    FROM object_listing ANTI JOIN assets USING (bucket_name, object_key)
), owners AS (
    SELECT patient_id, asset, stored, {_LOWERCASE_FILE_NAME_EXPR} AS folded FROM stocked
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY patient_id) = 1
)
SELECT bucket_name, object_key, patient_id, asset, coalesce(NOT stored, false) AS fills_gap
FROM strays LEFT JOIN owners USING (folded)
WHERE ends_with(folded, '.nii.gz') OR ends_with(folded, '.stl')
"""
