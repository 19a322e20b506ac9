"""Tests that compare reports with their reference SQL and check properties shared by all reports."""

import pytest

from tests.compare import assert_rows_equal, get_physical_plan, run_sql
from voxarch.__main__ import main, discover_reports
from voxarch.plans import (
    alignment,
    images,
    jaws,
    models,
    runs,
    sites,
    storage,
    streams,
    studies,
    volumes,
)

SQL_BY_REPORT = {
    images.preprocess_records: images.PREPROCESS_RECORDS_SQL,
    images.inference_records: images.INFERENCE_RECORDS_SQL,
    images.stage_json_validation: images.STAGE_JSON_VALIDATION_SQL,
    images.file_scores: images.FILE_SCORES_SQL,
    images.model_version_comparison: images.MODEL_VERSION_COMPARISON_SQL,
    runs.failure_log: runs.FAILURE_LOG_SQL,
    runs.run_reconciliation: runs.RUN_RECONCILIATION_SQL,
    runs.failure_cause_ranking: runs.FAILURE_CAUSE_RANKING_SQL,
    runs.file_status_merge: runs.FILE_STATUS_SQL,
    runs.incremental_preprocess: runs.INCREMENTAL_PREPROCESS_SQL,
    storage.split_object_uri: storage.SPLIT_OBJECT_URI_SQL,
    storage.audit_paths: storage.AUDIT_PATHS_SQL,
    storage.storage_preflight: storage.STORAGE_PREFLIGHT_SQL,
    storage.folder_usage: storage.FOLDER_USAGE_SQL,
    storage.patient_asset_paths: storage.PATIENT_ASSET_PATHS_SQL,
    storage.patient_completeness: storage.PATIENT_COMPLETENESS_SQL,
    storage.stray_study_objects: storage.STRAY_STUDY_OBJECTS_SQL,
    volumes.volume_intensity_range: volumes.VOLUME_INTENSITY_RANGE_SQL,
    volumes.volume_geometry: volumes.VOLUME_GEOMETRY_SQL,
    volumes.volume_world_bounds: volumes.VOLUME_WORLD_BOUNDS_SQL,
    volumes.voxel_to_world: volumes.VOXEL_TO_WORLD_SQL,
    volumes.volume_to_grid: volumes.VOLUME_TO_GRID_SQL,
    volumes.voxel_opacity: volumes.VOXEL_OPACITY_SQL,
    volumes.volume_quality_report: volumes.VOLUME_QUALITY_REPORT_SQL,
    volumes.hard_tissue_summary: volumes.HARD_TISSUE_SUMMARY_SQL,
    volumes.volume_preview_render: volumes.VOLUME_PREVIEW_RENDER_SQL,
    volumes.volume_reorient: volumes.VOLUME_REORIENT_SQL,
    volumes.volume_denoise: volumes.VOLUME_DENOISE_SQL,
    sites.site_intensity_histogram: sites.SITE_INTENSITY_HISTOGRAM_SQL,
    jaws.latest_pose: jaws.LATEST_POSE_SQL,
    jaws.pose_history: jaws.POSE_HISTORY_SQL,
    jaws.pose_table_upsert: jaws.POSE_SETTINGS_SQL,
    jaws.translate_points: jaws.TRANSLATE_POINTS_SQL,
    jaws.rotate_points: jaws.ROTATE_POINTS_SQL,
    jaws.apply_jaw_poses: jaws.APPLY_JAW_POSES_SQL,
    jaws.posed_mesh_head: jaws.POSED_MESH_HEAD_SQL,
    jaws.posed_mesh_export: jaws.POSED_MESH_EXPORT_SQL,
    jaws.mesh_quality_report: jaws.MESH_QUALITY_REPORT_SQL,
    jaws.mesh_point_normals: jaws.MESH_POINT_NORMALS_SQL,
    jaws.mesh_decimation: jaws.MESH_DECIMATION_SQL,
    jaws.jaw_clearance: jaws.JAW_CLEARANCE_SQL,
    alignment.mesh_intensity_probe: alignment.MESH_INTENSITY_PROBE_SQL,
    alignment.jaw_alignment_score: alignment.JAW_ALIGNMENT_SCORE_SQL,
    alignment.jaw_slice_contours: alignment.JAW_SLICE_CONTOURS_SQL,
    alignment.jaw_region_crop: alignment.JAW_REGION_CROP_SQL,
    streams.stream_image_inference: images.INFERENCE_RECORDS_SQL,
    streams.stream_latest_pose: streams.STREAM_LATEST_POSE_SQL,
    streams.stream_edit_sessions: streams.STREAM_EDIT_SESSIONS_SQL,
    streams.stream_failure_windows: streams.STREAM_FAILURE_WINDOWS_SQL,
    streams.stream_stage_handoff: streams.STREAM_STAGE_HANDOFF_SQL,
    streams.stream_study_readiness: streams.STREAM_STUDY_READINESS_SQL,
    models.finding_heatmaps: models.FINDING_HEATMAPS_SQL,
    models.model_site_evaluation: models.MODEL_SITE_EVALUATION_SQL,
    studies.volume_export: studies.VOLUME_EXPORT_SQL,
}

SIZE_CHECKED = [
    runs.failure_log,
    runs.file_status_merge,
    runs.incremental_preprocess,
    storage.audit_paths,
    storage.stray_study_objects,
    streams.stream_study_readiness,
    jaws.pose_table_upsert,
    volumes.voxel_opacity,
    volumes.hard_tissue_summary,
    volumes.volume_preview_render,
    sites.site_intensity_histogram,
    jaws.apply_jaw_poses,
    jaws.jaw_clearance,
    alignment.mesh_intensity_probe,
    alignment.jaw_alignment_score,
    alignment.jaw_region_crop,
]


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_matches_reference_sql_without_cross_join(spark, archive, report):
    result_df = report(spark, archive)
    assert_rows_equal(result_df, run_sql(SQL_BY_REPORT[report], archive))
    plan = get_physical_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("report", SIZE_CHECKED)
def test_report_matches_reference_sql_with_broadcasts_disabled(
    spark, awkward_archive, no_broadcasts, report
):
    result_df = report(spark, awkward_archive)
    assert_rows_equal(result_df, run_sql(SQL_BY_REPORT[report], awkward_archive))
    assert "Broadcast" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "report",
    [
        jaws.mesh_components,
        alignment.jaw_auto_registration,
        models.volume_anomaly_scores,
        models.voxel_tissue_classifier,
    ],
)
def test_report_without_reference_sql_is_unchanged_with_broadcasts_disabled(
    spark, awkward_archive, request, report
):
    expected = report(spark, awkward_archive).toArrow()
    request.getfixturevalue("no_broadcasts")
    assert_rows_equal(report(spark, awkward_archive), expected)


@pytest.mark.parametrize("name", discover_reports())
def test_empty_tables_produce_empty_report(spark, empty_archive, name):
    assert discover_reports()[name](spark, empty_archive).collect() == []


def test_cli_writes_report_and_quarantined_records(spark, awkward_archive, tmp_path):
    main(["stage_json_validation", awkward_archive, str(tmp_path)])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_rows_equal(
        result_df, run_sql(images.STAGE_JSON_VALIDATION_SQL, awkward_archive)
    )

    quarantine_sql = f"""
        SELECT line_id, source_file, raw_line, verdict
        FROM ({images.STAGE_JSON_VALIDATION_SQL}) JOIN stage_lines USING (line_id) WHERE verdict <> 'VALID'
    """
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "stored")),
        run_sql(quarantine_sql, awkward_archive),
    )


def test_cli_lists_reports_and_rejects_unknown_names(capsys):
    main(["list"])
    assert "volume_geometry" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no report"):
        main(["nothing", "in", "out"])
