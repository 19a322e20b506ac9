"""Tests for row-level error handling in user-defined functions and model inference."""

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.types import LongType, StructField, StructType

from tests.builders import make_file_rows, read_rows, write_archive
from tests.compare import assert_rows_equal
from voxarch.operators.guarded import batch_inference, report_failure, safe_map
from voxarch.plans.images import character_counts, model_version_comparison

RESULT_FIELD = StructField("result", LongType())


def test_safe_map_isolates_exceptions_and_type_mismatches_per_row(spark):
    def return_or_raise(n):
        if n == 1:
            raise KeyError
        if n == 2:
            raise ValueError("bad \udc80 byte")
        return {0: 10, 3: "text", 4: None, 5: 2**70}[n]

    rows = safe_map(
        spark.range(6, numPartitions=1),
        return_or_raise,
        "id",
        ["id"],
        RESULT_FIELD,
        on_failure=-1,
    ).collect()
    assert [row.result for row in rows] == [10, -1, -1, -1, None, -1]
    assert [row.status for row in rows] == [
        "SUCCESS",
        "FAILED",
        "FAILED",
        "FAILED",
        "SUCCESS",
        "FAILED",
    ]
    assert [row.error_message for row in rows[:3]] == [None, "KeyError", "bad ? byte"]


@pytest.mark.parametrize(
    ("kind", "fitting", "lossy"),
    [
        ("long", 2.0, 0.7),
        ("array<string>", ("abc",), "abc"),
        ("struct<counts: array<int>>", {"counts": [1, None]}, {"counts": [1.5]}),
        ("struct<a: int>", {}, {"b": 1}),
    ],
)
def test_lossy_type_conversion_is_marked_failed(spark, kind, fitting, lossy):
    field = StructType.fromDDL(f"result {kind}")[0]
    rows = safe_map(
        spark.range(2, numPartitions=1),
        lambda n: [fitting, lossy][n],
        "id",
        ["id"],
        field,
    ).collect()
    assert [row.status for row in rows] == ["SUCCESS", "FAILED"]


def test_model_version_comparison_supports_many_versions(spark, tmp_path):
    model_versions = [(n, "bytes", n - 10.5, [0.0] * 16, 0.5) for n in range(65)]
    data_dir = write_archive(
        tmp_path, raw_images=make_file_rows({"a": b"abc"}), model_weights=model_versions
    )
    pairs = model_version_comparison(spark, data_dir).collect()
    assert (
        len(pairs) == 65 * 64 // 2 and sum(pair.n_new_only for pair in pairs) == 11 * 54
    )


def test_safe_map_completes_when_all_rows_fail(spark):
    assert (
        safe_map(spark.range(5), lambda n: n / 0, "id", ["id"], RESULT_FIELD)
        .filter("status = 'FAILED'")
        .count()
        == 5
    )


def test_missing_column_fails_job(spark):
    with pytest.raises(AnalysisException):
        safe_map(spark.range(1), len, "id", ["content"], RESULT_FIELD)


def test_failure_is_logged_with_row_key(caplog):
    assert report_failure("scan.dcm", OSError("unreadable")) == "unreadable"
    assert "scan.dcm failed: unreadable" in caplog.text


def test_batch_inference_loads_model_once_per_task_and_isolates_row_failures(
    spark, tmp_path
):
    load_log = tmp_path / "loads"

    def load_model():
        with load_log.open("a") as log:
            log.write("x")

        def predict(a, b):
            if (a % 7 == 3).any():
                raise ValueError("unlucky")
            return a + b

        return predict

    scored_df = batch_inference(
        spark.range(50, numPartitions=2),
        load_model,
        "id",
        ["id", "id"],
        RESULT_FIELD,
        batch_size=8,
    )
    expected = [
        (n, None, "FAILED", "unlucky") if n % 7 == 3 else (n, 2 * n, "SUCCESS", None)
        for n in range(50)
    ]
    assert_rows_equal(scored_df, expected)
    assert load_log.read_text() == "xx"


def test_results_stay_aligned_when_model_drops_rows(spark):
    scored_df = batch_inference(
        spark.range(3, numPartitions=1),
        lambda: lambda ids: ids[ids != 1],
        "id",
        ["id"],
        RESULT_FIELD,
    )
    assert_rows_equal(scored_df.select("id", "result"), [(0, 0), (1, None), (2, 2)])


def test_model_load_error_fails_job(spark):
    def load_model():
        raise OSError("no such model")

    with pytest.raises(PythonException, match="no such model"):
        batch_inference(
            spark.range(1), load_model, "id", ["id"], RESULT_FIELD
        ).collect()


def test_character_counts_match_python(spark, archive):
    def compute_expected_result(content):
        try:
            return len(content.decode()), "SUCCESS", None
        except (AttributeError, UnicodeDecodeError) as error:
            return None, "FAILED", str(error)

    expected = [
        (row["path"], *compute_expected_result(row["content"]))
        for row in read_rows(archive, "raw_images")
    ]
    assert_rows_equal(character_counts(spark, archive), expected)
