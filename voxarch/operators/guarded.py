"""Apply a user-defined function or model to a DataFrame, recording errors per row instead of failing the job."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime, time
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from voxarch.records import FAILED, SUCCESS

logger = logging.getLogger(__name__)

Model = Callable[..., Sequence[Any]]


def report_failure(key: object, error: Exception) -> str:
    """Log a row's failure on the executor and return a non-empty, valid UTF-8 error message."""
    message = (str(error) or type(error).__name__).encode(errors="replace").decode()
    logger.warning("%s failed: %s", key, message)
    return message


def with_status(df: DataFrame) -> DataFrame:
    """Add a ``status`` column before ``error_message``: ``SUCCESS`` if the message is null, else ``FAILED``."""
    status = F.when(F.col("error_message").isNull(), SUCCESS).otherwise(FAILED)
    other_cols = [name for name in df.columns if name != "error_message"]
    return df.select(*other_cols, status.alias("status"), "error_message")


def safe_map(
    df: DataFrame,
    fn: Callable[..., Any],
    key_col: str,
    input_cols: Sequence[str],
    result_field: StructField,
    on_failure: Any = None,
) -> DataFrame:
    """Call ``fn`` on each row's ``input_cols`` and return ``(key, result, status, error_message)``.

    If the call raises or its result does not match the declared type, the row is logged and marked
    ``FAILED``, with ``on_failure`` as its result. A missing column raises immediately.
    """

    def evaluate(columns: list[pa.Array]) -> list[Any]:
        return [
            _try_call(fn, *values)
            for values in zip(*(column.to_pylist() for column in columns))
        ]

    return _map_with_error_handling(
        df, lambda: evaluate, key_col, input_cols, result_field, on_failure
    )


def batch_inference(
    df: DataFrame,
    load_model: Callable[[], Model],
    key_col: str,
    input_cols: Sequence[str],
    result_field: StructField,
    on_failure: Any = None,
    batch_size: int = 256,
) -> DataFrame:
    """Run batch inference with the same per-row error handling as :func:`safe_map`.

    The model takes one pandas Series per input column and returns one result per row. It is loaded once
    per task, and a load error fails the job. A batch that raises is bisected recursively to isolate the
    failing rows, so the rest of the batch still succeeds.
    """

    def create_evaluator() -> Callable[[list[pa.Array]], list[Any]]:
        model = load_model()

        def evaluate(columns: list[pa.Array]) -> list[Any]:
            outcomes = []
            for offset in range(0, len(columns[0]), batch_size):
                outcomes += _predict(
                    model, [column.slice(offset, batch_size) for column in columns]
                )
            return outcomes

        return evaluate

    return _map_with_error_handling(
        df, create_evaluator, key_col, input_cols, result_field, on_failure
    )


def _try_call(fn: Callable[..., Any], *args: Any) -> Any:
    """Call ``fn`` and return its result, or the exception it raised."""
    try:
        return fn(*args)
    except Exception as error:
        return error.with_traceback(None)


def _predict(model: Model, columns: list[pa.Array]) -> list[Any]:
    n_rows = len(columns[0])
    try:
        results = list(
            model(
                *(
                    pd.Series(column.to_numpy(zero_copy_only=False))
                    for column in columns
                )
            )
        )
        if len(results) != n_rows:
            raise ValueError(
                f"the model returned {len(results)} results for {n_rows} rows"
            )
        return results
    except Exception as error:
        if n_rows == 1:
            return [error.with_traceback(None)]
    mid = n_rows // 2
    return _predict(model, [c[:mid] for c in columns]) + _predict(
        model, [c[mid:] for c in columns]
    )


def _validate_lossless_cast(value: Any, data_type: pa.DataType) -> None:
    """Raise ``TypeError`` for values that Arrow would silently truncate or split into list elements."""
    if value is None:
        return
    if pa.types.is_integer(data_type) and value != int(value):
        raise TypeError(f"{value!r} is not a whole number")
    if (
        pa.types.is_date(data_type)
        and isinstance(value, datetime)
        and value.time() != time()
    ):
        raise TypeError(f"{value!r} is not a whole day")
    if pa.types.is_list(data_type):
        if isinstance(value, (str, bytes, bytearray, Mapping)):
            raise TypeError(f"a {type(value).__name__} is not a list")
        is_integer_array = isinstance(value, np.ndarray) and value.dtype.kind in "iu"
        if not is_integer_array and not pa.types.is_floating(data_type.value_type):
            for item in value:
                _validate_lossless_cast(item, data_type.value_type)
    if pa.types.is_map(data_type):
        for key, item in dict(value).items():
            _validate_lossless_cast(key, data_type.key_type)
            _validate_lossless_cast(item, data_type.item_type)
    if pa.types.is_struct(data_type):
        for name, item in (
            value.items() if isinstance(value, Mapping) else enumerate(value)
        ):
            _validate_lossless_cast(item, data_type.field(name).type)


def _map_with_error_handling(
    df: DataFrame,
    create_evaluator: Callable[[], Callable[[list[pa.Array]], list[Any]]],
    key_col: str,
    input_cols: Sequence[str],
    result_field: StructField,
    on_failure: Any,
) -> DataFrame:
    """Apply an evaluator to each Arrow batch and record errors per row.

    ``create_evaluator`` runs once per task. The function it returns maps the input columns to one result
    or exception per row.
    """
    result_type = to_arrow_type(result_field.dataType)
    output_cols = [key_col, result_field.name, "error_message"]
    output_types = [df.schema[key_col].dataType, result_field.dataType, StringType()]

    def to_arrow(outcomes: list[Any]) -> pa.Array:
        values = [
            on_failure if isinstance(outcome, Exception) else outcome
            for outcome in outcomes
        ]
        _validate_lossless_cast(values, pa.list_(result_type))
        return pa.array(values, result_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        evaluate = create_evaluator()
        for batch in batches:
            keys, *columns = batch.columns
            outcomes = evaluate(columns)
            results = _try_call(to_arrow, outcomes)
            if isinstance(results, Exception):
                conversions = [_try_call(to_arrow, [outcome]) for outcome in outcomes]
                outcomes = [
                    c if isinstance(c, Exception) else o
                    for c, o in zip(conversions, outcomes)
                ]
                results = to_arrow(outcomes)
            errors = [
                (
                    report_failure(keys[row_idx].as_py(), outcome)
                    if isinstance(outcome, Exception)
                    else None
                )
                for row_idx, outcome in enumerate(outcomes)
            ]
            yield pa.record_batch(
                [keys, results, pa.array(errors, pa.string())], names=output_cols
            )

    input_df = df.select(
        key_col,
        *[F.col(name).alias(f"_input_{n}") for n, name in enumerate(input_cols)],
    )
    schema = StructType(
        [
            StructField(name, data_type)
            for name, data_type in zip(output_cols, output_types)
        ]
    )
    return with_status(input_df.mapInArrow(process_partition, schema))
