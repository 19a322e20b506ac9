"""Tests for the jobs that read and write directories of files. All file contents are synthetic."""

import hashlib
import json
from pathlib import Path

import pytest

from tests.builders import write_files
from tests.compare import assert_rows_equal
from voxarch.jobs import (
    catalog,
    end_to_end,
    inference,
    preflight,
    preprocess,
    text_files,
)
from voxarch.sources.json_lines import scan_stage_json

ACCEPTED_FILES = {
    "image_001.dcm": b"dummy_image_data_001",
    "a b+c%20[1]#?:.dcm": b"\xff\xfe",
    "掃描": "牙".encode(),
}
SKIPPED_FILES = {
    "empty.dcm": b"",
    "_tmp.dcm": b"x",
    "_a=1.dcm": b"x",
    ".part.dcm": b"x",
    "_old/x.dcm": b"x",
}
NESTED_FILES = {"week=12/x.DCM": b"abc", "retakes/day 1/y.dcm": b"abc"}


def read_json_records(directory: Path) -> list[dict]:
    lines = [
        line
        for part in directory.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    return sorted(
        map(json.loads, lines), key=lambda record: record.get("file_path", "")
    )


@pytest.fixture
def raw_dir(tmp_path) -> str:
    return write_files(
        tmp_path / "raw 100% [new]", ACCEPTED_FILES | SKIPPED_FILES | NESTED_FILES
    )


def test_preprocess_writes_one_record_per_visible_file_and_overwrites_output(
    spark, raw_dir, tmp_path
):
    write_files(tmp_path / "out", {"part-old.json": b'{"file_path":"stale"}'})
    preprocess.main([raw_dir, str(tmp_path / "out")])
    assert read_json_records(tmp_path / "out") == [
        {
            "file_path": f"file:{raw_dir}/{name}",
            "processed_info": f"檔案已處理。內容長度: {len(content)} 位元組。",
            "status": "SUCCESS",
        }
        for name, content in sorted(ACCEPTED_FILES.items())
    ]


def test_pipeline_records_row_failures_and_continues(spark, raw_dir, tmp_path):
    results_df = end_to_end.imaging_end_to_end(
        spark,
        raw_dir,
        str(tmp_path / "features"),
        str(tmp_path / "results"),
        process=lambda content: content.decode(),
        model=lambda info: info.encode("ascii").decode().upper(),
    )
    failed_records = [
        record
        for record in read_json_records(tmp_path / "features")
        if record["status"] == "FAILED"
    ]
    assert [record["processed_info"] for record in failed_records] == ["處理失敗。"]
    assert "can't decode" in failed_records[0]["error_message"]
    expected = [("DUMMY_IMAGE_DATA_001", "SUCCESS"), ("AI 推論失敗。", "FAILED")]
    assert_rows_equal(results_df.select("inference_result", "status"), expected)


def test_inference_reads_only_well_formed_success_records(spark, tmp_path):
    valid_line = '{"file_path":"a","processed_info":"\\u7259","status":"SUCCESS"}'
    lines = [
        valid_line,
        valid_line,
        valid_line + valid_line,
        valid_line[:-1],
        f"[{valid_line}]",
        "",
        '{"status":"SUCCESS"}',
        '{"status":"success"}',
    ]
    features_dir = write_files(
        tmp_path / "features", {"records.json": "\n".join(lines).encode()}
    )
    inference.main([features_dir, str(tmp_path / "results")])
    assert read_json_records(tmp_path / "results") == [
        {
            "inference_result": "AI 推論結果: 針對 'None' 偵測到特定模式。",
            "status": "SUCCESS",
        },
        *[
            {
                "file_path": "a",
                "inference_result": "AI 推論結果: 針對 '牙' 偵測到特定模式。",
                "status": "SUCCESS",
            }
        ]
        * 2,
    ]


def test_inferred_schema_omits_all_null_fields(spark, raw_dir, tmp_path):
    preprocess.preprocess_job(spark, raw_dir, str(tmp_path / "out"))
    assert scan_stage_json(spark, str(tmp_path / "out")).columns == [
        "file_path",
        "processed_info",
        "status",
    ]


def test_empty_input_dir_yields_no_results(spark, tmp_path):
    dirs = (
        write_files(tmp_path / "raw", {}),
        str(tmp_path / "features"),
        str(tmp_path / "results"),
    )
    assert end_to_end.imaging_end_to_end(spark, *dirs).collect() == []


def test_interrupted_run_resumes_at_inference_unless_input_changed(
    spark, raw_dir, tmp_path, monkeypatch
):
    dirs = [raw_dir, str(tmp_path / "features"), str(tmp_path / "results")]

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "inference_job", interrupt)
        end_to_end.main(dirs)
    feature_files = set((tmp_path / "features").iterdir())

    end_to_end.main(dirs)
    assert set((tmp_path / "features").iterdir()) == feature_files
    assert len(read_json_records(tmp_path / "results")) == len(ACCEPTED_FILES)

    write_files(Path(raw_dir), {"image_001.dcm": b"shorter"})
    end_to_end.main(dirs)
    results = read_json_records(tmp_path / "results")
    assert len(results) == len(ACCEPTED_FILES)
    assert (
        results[1]["inference_result"]
        == "AI 推論結果: 針對 '檔案已處理。內容長度: 7 位元組。' 偵測到特定模式。"
    )


def test_incomplete_preprocess_stage_is_rerun(spark, raw_dir, tmp_path):
    features_dir = write_files(
        tmp_path / "features",
        {"part-0.json": b'{"file_path":"half","status":"SUCCESS"}'},
    )
    assert end_to_end.imaging_end_to_end(
        spark, raw_dir, features_dir, str(tmp_path / "results")
    ).count() == len(ACCEPTED_FILES)


def test_rejects_output_dir_containing_input_dir(spark, raw_dir, tmp_path):
    for output_dir in (raw_dir, f"file:{raw_dir}/", str(tmp_path)):
        with pytest.raises(ValueError, match="contains"):
            preprocess.preprocess_job(spark, raw_dir, output_dir)
    assert (Path(raw_dir) / "image_001.dcm").exists()


@pytest.mark.parametrize(
    "job", [preprocess, inference, end_to_end, text_files, catalog, preflight]
)
@pytest.mark.parametrize("argv", [[], ["a"], ["a", "b", "c", "d"]])
def test_invalid_arguments_print_usage_and_exit_with_code_1(job, argv, capsys):
    with pytest.raises(SystemExit) as exc_info:
        job.main(argv)
    assert exc_info.value.code == 1
    assert capsys.readouterr().err.startswith("usage: ")


def test_text_stages_write_exact_names_and_bytes_idempotently(spark, raw_dir, tmp_path):
    write_files(
        Path(raw_dir), {"ß 1%.dcm.dcm": "straße i\r\n\n".encode(), "LOUD.DCM": b"x"}
    )
    for _ in range(2):
        text_files.main(
            [raw_dir, str(tmp_path / "features %41"), str(tmp_path / "results")]
        )

    ascii_features = "Processed features for image_001.dcm: DUMMY_IMAGE_DATA_001\n"
    unicode_features = "Processed features for ß 1%.dcm.dcm: STRASSE I\r\n\n"
    assert {
        path.name: path.read_bytes().decode()
        for path in (tmp_path / "features %41").iterdir()
    } == {
        "image_001.features.txt": ascii_features,
        "ß 1%.dcm.features.txt": unicode_features,
    }
    result_template = (
        "Inference result for {}.features.txt: AI detected something based on {}"
    )
    assert {
        path.name: path.read_bytes().decode()
        for path in (tmp_path / "results").iterdir()
    } == {
        "image_001.inference.txt": result_template.format("image_001", ascii_features),
        "ß 1%.dcm.inference.txt": result_template.format("ß 1%.dcm", unicode_features),
    }


def test_catalog_scans_recursively_and_ignores_extension_case(spark, raw_dir, tmp_path):
    catalog.main([raw_dir, str(tmp_path / "catalog")])
    expected = [
        (
            path,
            *path.rpartition("/")[::2],
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        for path, content in (ACCEPTED_FILES | NESTED_FILES).items()
        if path != "掃描"
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "catalog")), expected)


def test_preflight_writes_report_and_sets_exit_code(
    spark, awkward_archive, empty_archive, tmp_path, capsys
):
    with pytest.raises(SystemExit) as exc_info:
        preflight.main([awkward_archive, str(tmp_path)])
    assert exc_info.value.code == 2
    assert "preflight failed" in capsys.readouterr().out
    report_df = spark.read.parquet(str(tmp_path)).filter(
        "uri = 's3://b/a/b' AND NOT is_file"
    )
    assert_rows_equal(
        report_df.select("bucket_name", "object_key", "level"), [("b", "a/b", "OK")]
    )

    preflight.main([empty_archive, str(tmp_path)])
    assert "preflight passed" in capsys.readouterr().out
