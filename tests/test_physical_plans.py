"""Physical plan checks for large archives: pruned scans, no unnecessary Python UDFs and no payload shuffles."""

import re

import numpy as np
import pytest

from tests.builders import (
    make_pose_edit_rows,
    make_mesh_row,
    make_slab_rows,
    write_archive,
)
from tests.compare import get_physical_plan
from voxarch.plans import (
    alignment,
    images,
    jaws,
    models,
    runs,
    sites,
    storage,
    studies,
    volumes,
)
from voxarch.session import SMALL_BATCH_BYTES
from voxarch.sources import tables


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    monkeypatch.setattr(tables, "WIDE_SCAN_BYTES_PER_CORE", 0)


@pytest.fixture
def whole_plan(spark, awkward_archive, monkeypatch):
    """Return a function that concatenates the physical plans of a report and its intermediate checkpoints."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    return lambda report: get_physical_plan(report(spark, awkward_archive)) + "".join(
        plans
    )


def get_shuffled_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+)#\d+", " ".join(re.findall(r"\) Exchange\nInput .*", plan)))
    )


@pytest.mark.parametrize(
    "report",
    [
        images.inference_records,
        images.stage_json_validation,
        storage.split_object_uri,
        storage.patient_asset_paths,
        volumes.voxel_to_world,
        volumes.volume_to_grid,
        jaws.translate_points,
        jaws.rotate_points,
    ],
)
def test_row_wise_reports_avoid_shuffles_and_python_udfs(
    spark, awkward_archive, report
):
    plan = get_physical_plan(report(spark, awkward_archive))
    assert not get_shuffled_columns(plan)
    assert not re.search("Python|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "report",
    [
        images.model_version_comparison,
        images.dicom_series_check,
        studies.study_load,
        volumes.volume_intensity_range,
        volumes.voxel_opacity,
        volumes.volume_quality_report,
        volumes.hard_tissue_summary,
        sites.site_intensity_quantiles,
        jaws.apply_jaw_poses,
        jaws.mesh_quality_report,
        jaws.mesh_point_normals,
        alignment.jaw_region_crop,
        models.model_site_evaluation,
    ],
)
def test_payloads_are_reduced_before_any_shuffle(whole_plan, report):
    shuffled_columns = get_shuffled_columns(whole_plan(report))
    assert shuffled_columns and shuffled_columns.isdisjoint(
        {"content", "voxels", "intensity", "points", "faces"}
    )


@pytest.mark.parametrize(
    "report",
    [
        volumes.volume_geometry,
        volumes.volume_world_bounds,
        alignment.jaw_slice_contours,
    ],
)
def test_geometry_reports_prune_voxels_column(whole_plan, report):
    assert "voxels" not in whole_plan(report)


@pytest.mark.parametrize(
    ("report", "column", "n_scans"),
    [
        (jaws.apply_jaw_poses, "new_value", 1),
        (alignment.jaw_alignment_score, "new_value", 1),
        (alignment.jaw_alignment_score, "voxels", 2),
        (alignment.jaw_region_crop, "new_value", 1),
        (volumes.hard_tissue_summary, "voxels", 2),
    ],
)
def test_small_lookup_tables_are_computed_once(whole_plan, report, column, n_scans):
    assert len(re.findall(rf"ReadSchema: .*\b{column}:", whole_plan(report))) == n_scans


@pytest.mark.parametrize(
    ("report", "pushed"),
    [
        (runs.failure_cause_ranking, "EqualTo(status,FAILED)"),
        (jaws.latest_pose, "In(jaw, [lower,upper])"),
        (studies.nifti_affine_catalog, "StringEndsWith(path,.nii.gz)"),
    ],
)
def test_filters_are_pushed_down_to_scan(whole_plan, report, pushed):
    assert pushed in whole_plan(report)


@pytest.mark.parametrize("report", [studies.volume_export, studies.volume_ingest])
def test_slice_summaries_avoid_scalar_python_udfs(spark, awkward_archive, report):
    """A scalar UDF buffers its input rows until Python returns, and each row would hold an entire slab."""
    assert "EvalPython" not in get_physical_plan(report(spark, awkward_archive))


def test_volume_export_sends_voxels_in_small_arrow_batches(
    spark, awkward_archive, monkeypatch
):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    df_class = type(spark.range(0))
    checkpoints = []
    original_checkpoint = df_class.checkpoint
    original_limit = spark.conf.get(conf_key)

    def record_checkpoint(df):
        checkpoints.append((get_physical_plan(df), spark.conf.get(conf_key)))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    assert "voxels" not in get_physical_plan(
        studies.volume_export(spark, awkward_archive)
    )
    assert [limit for plan, limit in checkpoints if "voxels" in plan] == [
        str(SMALL_BATCH_BYTES)
    ] * 2
    (read_back_plan,) = (plan for plan, _ in checkpoints if "value_sum" in plan)
    assert "EvalPython" not in read_back_plan
    assert spark.conf.get(conf_key) == original_limit


@pytest.mark.parametrize(
    "wide_scan_bytes", [0, 1 << 40], ids=["large table", "small table"]
)
def test_mesh_quality_report_scans_once_and_shuffles_only_aggregates(
    whole_plan, monkeypatch, wide_scan_bytes
):
    monkeypatch.setattr(tables, "WIDE_SCAN_BYTES_PER_CORE", wide_scan_bytes)
    plan = whole_plan(jaws.mesh_quality_report)
    assert (
        len(re.findall(r"ReadSchema: .*\bfaces:", plan))
        == plan.count("sort_array")
        == 1
    )
    assert get_shuffled_columns(plan).isdisjoint({"edge", "edges", "face"})


def test_large_mesh_and_slab_arrays_are_not_copied_per_exploded_row(spark, tmp_path):
    """A plan that copied the full array into every exploded row would take hours on this input."""
    rng, n_points = np.random.default_rng(0), 200_000
    triangle_strip = np.arange(n_points - 2)[:, None] + [0, 1, 2]
    data_dir = write_archive(
        tmp_path,
        jaw_meshes=[
            make_mesh_row(
                "p",
                "lower",
                rng.uniform(0, [511, 511, 3], (n_points, 3)),
                triangle_strip,
            )
        ],
        volume_slabs=make_slab_rows("p", np.ones((512, 512, 4)), depth=4),
        pose_edits=make_pose_edit_rows({}),
    )
    assert jaws.mesh_components(spark, data_dir).collect() == [
        ("p", "lower", 0, n_points, len(triangle_strip), True)
    ]
    assert jaws.mesh_quality_report(spark, data_dir).first().n_open_edges == n_points
    assert (
        alignment.mesh_intensity_probe(spark, data_dir).where("intensity = 1").count()
        == n_points
    )
    assert alignment.jaw_region_crop(spark, data_dir).count() == 512 * 512 * 4
    assert alignment.jaw_slice_contours(spark, data_dir).where(
        "start_i <> end_i"
    ).count() > len(triangle_strip)
    assert jaws.mesh_decimation(spark, data_dir, cell_mm=256).count() == 4
