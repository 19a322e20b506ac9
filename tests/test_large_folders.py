"""Tests that large directories incur no per-file overhead on the driver. All file contents are synthetic."""

import os
import uuid

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark import TaskContext

from tests.builders import write_files
from tests.compare import get_physical_plan
from tests.test_folder_jobs import NESTED_FILES, SKIPPED_FILES, ACCEPTED_FILES
from voxarch.jobs.end_to_end import imaging_end_to_end
from voxarch.jobs.preprocess import preprocess_job
from voxarch.jobs.text_files import text_features_job
from voxarch.sources import folders, inventory, named_files
from voxarch.sources.named_files import scan_text_artifacts

N_FILES = 3000


@pytest.fixture(scope="module")
def many_files(tmp_path_factory) -> str:
    return write_files(
        tmp_path_factory.mktemp("many") / "raw",
        {f"{n}.dcm": b"image %d" % n for n in range(N_FILES)},
    )


@pytest.fixture
def assert_few_tasks(spark):
    """Yield a function asserting that no stage run so far in the test had many more tasks than there are cores."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def check_task_counts() -> None:
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        assert max(stage.numTasks for stage in stages if stage) <= 2 * max(
            sc.defaultParallelism, 8
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield check_task_counts
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_text_scan_reads_files_once_without_collecting_names_on_driver(
    spark, many_files
):
    texts_df = scan_text_artifacts(spark, many_files)
    assert not [name for name in texts_df.inputFiles() if name.endswith(".dcm")]
    assert get_physical_plan(texts_df).count("read_file(") == 1
    assert dict(texts_df.collect()) == {
        f"{n}.dcm": f"image {n}" for n in range(N_FILES)
    }


@pytest.mark.parametrize(
    ("glob", "recursive"), [("*", False), ("*", True), ("[!y]*.{dcm,DCM}", True)]
)
def test_executor_listing_matches_hadoop_scan(
    spark, tmp_path, monkeypatch, glob, recursive
):
    edge_case_files = {
        "half.dcm._COPYING_": b"x",
        "two\nlines.dcm": b"x",
        "large.gz": bytes(3 << 20),
    }
    input_dir = write_files(
        tmp_path / "raw 100% [new]",
        ACCEPTED_FILES | SKIPPED_FILES | NESTED_FILES | edge_case_files,
    )
    os.symlink(f"{input_dir}/image_001.dcm", f"{input_dir}/link.dcm")
    os.symlink(f"{input_dir}/nowhere", f"{input_dir}/broken.dcm")
    baseline_rows = sorted(
        folders.scan_binary_files(
            spark, input_dir, glob=glob, recursive=recursive
        ).collect()
    )
    monkeypatch.setattr(folders, "FEW_FILES", 0)
    assert baseline_rows == sorted(
        folders.scan_binary_files(
            spark, input_dir, glob=glob, recursive=recursive
        ).collect()
    )
    monkeypatch.setattr(folders, "_is_arrow_folder", lambda root: False)
    assert baseline_rows and baseline_rows == sorted(
        folders.scan_binary_files(
            spark, input_dir, glob=glob, recursive=recursive
        ).collect()
    )


def test_remote_filesystem_listing_matches_local(tmp_path):
    input_dir = write_files(
        tmp_path / "raw", ACCEPTED_FILES | SKIPPED_FILES | NESTED_FILES
    )
    local_entries = inventory._list_entries(LocalFileSystem(), input_dir)
    remote_entries = inventory._list_entries(
        SubTreeFileSystem(str(tmp_path), LocalFileSystem()), "raw"
    )
    assert {name: size for name, _, size in local_entries} == {
        name: size for name, _, size in remote_entries
    }


def test_text_features_job_packs_small_files_into_few_tasks(
    spark, many_files, tmp_path, assert_few_tasks
):
    assert (
        text_features_job(spark, many_files, str(tmp_path))
        == len(os.listdir(tmp_path))
        == N_FILES
    )
    assert (
        tmp_path / "7.features.txt"
    ).read_text() == "Processed features for 7.dcm: IMAGE 7\n"
    assert_few_tasks()


def test_new_feature_files_use_per_task_staging_dirs_without_rename(
    spark, many_files, tmp_path, monkeypatch
):
    open_log = tmp_path / "opened"
    features_dir = tmp_path / "features"

    class SpyFileSystem(LocalFileSystem):
        def open_output_stream(self, path, **options):
            with open_log.open("a") as log:
                log.write(
                    f"{TaskContext.get().taskAttemptId()} {os.path.dirname(path)}\n"
                )
            return super().open_output_stream(path, **options)

        def move(self, src, dest):
            (tmp_path / "renamed").touch()
            super().move(src, dest)

    monkeypatch.setattr(folders, "TASK_BYTES", 8 << 20)
    monkeypatch.setattr(
        named_files, "connect", lambda location: (SpyFileSystem(), location.path)
    )
    assert (
        text_features_job(spark, many_files, str(features_dir))
        == len(os.listdir(features_dir))
        == N_FILES
    )
    task_ids, staging_dirs = zip(
        *(line.split(" ", 1) for line in set(open_log.read_text().splitlines()))
    )
    assert len(set(staging_dirs)) == len(set(task_ids)) == len(task_ids) > 1
    assert not (tmp_path / "renamed").exists()


def test_end_to_end_run_and_resume_use_few_tasks(
    spark, many_files, tmp_path, assert_few_tasks
):
    for _ in range(2):
        results_df = imaging_end_to_end(
            spark, many_files, str(tmp_path / "features"), str(tmp_path / "results")
        )
        assert (
            results_df.select("file_path").distinct().count()
            == results_df.count()
            == N_FILES
        )
    assert_few_tasks()


def test_preprocess_uses_few_tasks(spark, many_files, tmp_path, assert_few_tasks):
    assert (
        preprocess_job(spark, many_files, str(tmp_path / "out"))
        .filter("status = 'SUCCESS'")
        .count()
        == N_FILES
    )
    assert_few_tasks()


def test_metadata_only_scan_does_not_read_file_contents(spark, many_files):
    assert "read_file" not in get_physical_plan(
        folders.scan_binary_files(spark, many_files).select("path", "length")
    )
