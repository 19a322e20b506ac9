"""Tests for table I/O, the named file sink and the shared scratch directory."""

import os
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from tests import awkward
from tests.builders import make_file_rows, make_nifti, write_archive
from tests.compare import assert_rows_equal, get_physical_plan
from voxarch.jobs.ingest import ingest_volumes
from voxarch.operators import joins
from voxarch.sources import named_files, scratch, tables
from voxarch.sources.keyed_table import KeyedTable
from voxarch.sources.named_files import sink_named_files, write_named_files


def make_named_files_df(spark, *names):
    return spark.createDataFrame(
        [(name, b"data") for name in names], "file_name string, content binary"
    )


def test_sink_writes_content_verbatim_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "other").write_text("kept")
    assert (
        sink_named_files(
            make_named_files_df(spark, "a.gz", "b/c d"), str(tmp_path), subfolders=True
        )
        == 2
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a.gz", "b", "other"]
    assert (
        (tmp_path / "a.gz").read_bytes()
        == (tmp_path / "b" / "c d").read_bytes()
        == b"data"
    )


def test_sink_is_idempotent_on_task_retry(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 2)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost for the test")
            yield batch.slice(2)

    files_df = make_named_files_df(spark, *"abcde").coalesce(1)
    assert (
        sink_named_files(
            files_df.mapInArrow(fail_first_attempt, files_df.schema), str(tmp_path)
        )
        == 5
    )
    assert {
        path.name: path.read_bytes() for path in tmp_path.iterdir()
    } == dict.fromkeys("abcde", b"data")


def test_incomplete_multipart_file_is_not_committed(spark, tmp_path):
    def fail_during_second_file(batches):
        yield next(batches)
        raise ConnectionError("stopped for the test")

    parts_df = make_named_files_df(spark, *"aab").coalesce(1)
    with pytest.raises(PythonException, match="stopped for the test"):
        write_named_files(
            parts_df.mapInArrow(fail_during_second_file, parts_df.schema),
            str(tmp_path),
            in_parts=True,
        )
    assert not (tmp_path / "b").exists()
    assert_rows_equal(
        write_named_files(parts_df, str(tmp_path), in_parts=True), [("a",), ("b",)]
    )
    assert (tmp_path / "a").read_bytes() == b"datadata"


@pytest.mark.parametrize("kind", ["mounted", "mounted without links", "remote"])
def test_file_is_created_and_replaced_atomically(tmp_path, monkeypatch, kind):
    def raise_permission_error(*_):
        raise PermissionError("no links for the test")

    if kind == "mounted without links":
        monkeypatch.setattr(os, "link", raise_permission_error)
    filesystem = LocalFileSystem()
    root = str(tmp_path)
    if kind == "remote":
        filesystem = SubTreeFileSystem(str(tmp_path.parent), filesystem)
        root = tmp_path.name
    (tmp_path / "drafts").mkdir()
    for previous_contents, content in [([], b"first"), ([b"first"], b"next")]:
        with named_files._open_atomic_writer(
            filesystem, f"{root}/drafts", root, "a"
        ) as stream:
            stream.write(content)
            assert [
                path.read_bytes() for path in tmp_path.glob("a")
            ] == previous_contents
        assert (tmp_path / "a").read_bytes() == content
        assert not os.listdir(tmp_path / "drafts")


@pytest.mark.parametrize("name", ["../escaped", "a/b", "", None])
def test_sink_rejects_path_traversal_and_invalid_file_names(spark, tmp_path, name):
    with pytest.raises(PythonException, match="does not name a file"):
        sink_named_files(make_named_files_df(spark, name), str(tmp_path / "out"))
    assert [path.name for path in tmp_path.rglob("*")] == ["out"]


def test_sink_rejects_duplicate_file_names(spark, tmp_path):
    with pytest.raises(ValueError, match="several rows"):
        sink_named_files(make_named_files_df(spark, "a", "b", "a"), str(tmp_path))


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark,
        str(tmp_path / "a [table]"),
        StructType.fromDDL("key int, value string"),
        ["key"],
        3,
    )


def test_upserts_replace_by_key_before_and_after_compaction(spark, table):
    assert not table.exists() and table.read().collect() == []
    expected = {}
    for n in range(8):
        changes = {n: "first", n // 2: None if n == 5 else f"from {n}"}
        table.upsert(spark.createDataFrame(list(changes.items()), table.schema))
        expected |= changes
        assert_rows_equal(table.read(), list(expected.items()))
    assert_rows_equal(
        table.lookup(spark.createDataFrame([(2,), (2,), (99,)], "key int")), [(2, None)]
    )
    assert not any("version=1/" in path for path in table.read().inputFiles())


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, table):
    table.upsert(
        spark.range(20_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    for n in range(6):
        table.upsert(
            spark.range(1, numPartitions=1).selectExpr(
                f"{n % 4} AS key", f"'change {n}' AS value"
            )
        )
    versions = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert "version=1" in versions and len(versions) <= table.compact_after
    assert_rows_equal(
        table.read().filter("value LIKE 'change%'"),
        [(n % 4, f"change {n}") for n in range(2, 6)],
    )


def test_uniform_volume_row_groups_are_bounded_by_decoded_size(spark, tmp_path):
    files = make_file_rows(
        {"air.nii.gz": make_nifti(np.zeros((512, 512, 40), np.uint8), "u1")}
    )
    data_dir = write_archive(tmp_path, study_files=files)
    ingest_volumes(tables.read_table(spark, data_dir, "study_files"), tmp_path / "out")
    (metadata,) = (pq.read_metadata(path) for path in tmp_path.glob("out/*/*.parquet"))
    assert [metadata.row_group(n).num_rows for n in range(metadata.num_row_groups)] == [
        8,
        8,
        4,
    ]


def test_broadcast_size_is_measured_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert joins.fits_broadcast(
        spark.range(100).selectExpr("id", "string(NULL) AS path")
    )
    assert not joins.fits_broadcast(
        spark.range(2).selectExpr("array(struct(repeat('x', 6000) AS path)) AS paths")
    )


def test_deduplicates_many_keys_without_shuffle(spark, tmp_path, monkeypatch):
    rows = [
        (f"patient {n:08}", 0, [1, 1, 1], [0.0] * 16, [float(n)]) for n in range(5000)
    ]
    monkeypatch.setattr(tables, "WIDE_SCAN_BYTES_PER_CORE", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10 * len(rows))
    slabs_df = tables.read_slabs(spark, write_archive(tmp_path, volume_slabs=rows * 2))
    assert_rows_equal(slabs_df, rows)
    assert "hashpartitioning" not in get_physical_plan(slabs_df)


def test_uncommitted_upsert_is_ignored_and_overwritten_by_next_upsert(spark, table):
    table.upsert(spark.createDataFrame([(1, "kept")], table.schema))
    uncommitted_writer = spark.createDataFrame(
        [(1, "torn"), (2, "torn")], table.schema
    ).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{table.folder}/version=2/kind=changes")
    assert_rows_equal(table.read(), [(1, "kept")])
    table.upsert(spark.createDataFrame([(3, "new")], table.schema))
    assert_rows_equal(table.read(), [(1, "kept"), (3, "new")])


def test_deduplicates_large_table_without_shuffling_voxels(
    spark, tmp_path, monkeypatch
):
    rows = awkward.volume_slabs()
    write_archive(tmp_path, volume_slabs=rows)
    data_dir = write_archive(tmp_path, volume_slabs=rows[::3])
    monkeypatch.setattr(tables, "WIDE_SCAN_BYTES_PER_CORE", 0)
    slabs_df = tables.read_slabs(spark, data_dir)
    assert_rows_equal(
        slabs_df.select("patient_id", "k_start"), list({row[:2] for row in rows})
    )
    assert "hashpartitioning" not in get_physical_plan(slabs_df)


def test_deduplication_falls_back_to_shuffle_above_broadcast_limit(
    spark, awkward_archive, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(tables, "WIDE_SCAN_BYTES_PER_CORE", 0)
    meshes_df = tables.read_meshes(spark, awkward_archive)
    assert_rows_equal(
        meshes_df.select("patient_id", "jaw"),
        list({row[:2] for row in awkward.jaw_meshes()}),
    )
    assert "Broadcast" not in get_physical_plan(meshes_df)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "work")


def test_scratch_path_is_under_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/app"
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.new_scratch_path(session, "work").startswith("hdfs:///shared/work-")
