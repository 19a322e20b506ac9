"""Decode files into rows of large arrays, with one failure row per unreadable file."""

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxarch.operators.guarded import report_failure, with_status

# Small rows are batched up to this size because the per-batch overhead exceeds the cost of a small row.
BATCH_BYTES = 1 << 20

# (index of the source file in the input batch, decoded row)
_IndexedRow = tuple[int, dict[str, Any]]


class DecodeError(ValueError):
    """A decoding error with a ``reason`` code for grouping and counting failures."""

    def __init__(self, reason: str, message: str) -> None:
        super().__init__(message)
        self.reason = reason


def decode_files(
    files: DataFrame, decode: Callable[[bytes], Iterable[dict[str, Any]]], schema: str
) -> DataFrame:
    """Replace each file's ``content`` with the rows returned by ``decode`` and add a status column.

    ``path`` is renamed to ``file_path``, and other columns are repeated on every row. ``decode`` must raise
    eagerly, not during iteration, so that each file produces either data or a failure row.
    Large rows are emitted individually, and a value may be a prebuilt Arrow array of length one.
    A failure's ``reason`` is ``NOT_FETCHED``, ``EMPTY``, a :class:`DecodeError` reason, or ``INCOMPLETE`` otherwise.
    """
    files = files.withColumnRenamed("path", "file_path")
    decoded_schema = StructType.fromDDL(
        f"{schema}, reason string, error_message string"
    )
    arrow_fields = list(to_arrow_schema(decoded_schema))

    def decode_batch(batch: pa.RecordBatch) -> Iterator[_IndexedRow]:
        for file_index, content in enumerate(batch["content"]):
            try:
                if not content.is_valid:
                    raise DecodeError("NOT_FETCHED", "the file could not be fetched")
                if not content.as_buffer().size:
                    raise DecodeError("EMPTY", "the file is empty")
                rows = decode(content.as_py())
            except Exception as error:
                reason = (
                    error.reason if isinstance(error, DecodeError) else "INCOMPLETE"
                )
                rows = [
                    {
                        "reason": reason,
                        "error_message": report_failure(
                            batch["file_path"][file_index], error
                        ),
                    }
                ]
            for row in rows:
                yield file_index, row

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns(["content"])
            names = metadata.schema.names + [field.name for field in arrow_fields]
            for rows in _batch_rows_by_size(decode_batch(batch)):
                columns = [
                    _build_arrow_column(
                        [row.get(field.name) for _, row in rows], field.type
                    )
                    for field in arrow_fields
                ]
                yield pa.record_batch(
                    metadata.take([file_index for file_index, _ in rows]).columns
                    + columns,
                    names=names,
                )

    return with_status(
        files.mapInArrow(
            decode_partition,
            StructType([*files.drop("content").schema, *decoded_schema]),
        )
    )


def _batch_rows_by_size(rows: Iterable[_IndexedRow]) -> Iterator[list[_IndexedRow]]:
    """Batch consecutive rows up to :data:`BATCH_BYTES`. An oversized row is yielded immediately as its own batch."""
    batch, batch_bytes = [], 0
    for file_index, row in rows:
        row_bytes = sum(
            value.nbytes if isinstance(value, np.ndarray) else sys.getsizeof(value)
            for value in row.values()
        )
        if batch and batch_bytes + row_bytes > BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        if row_bytes > BATCH_BYTES:
            yield [(file_index, row)]
        else:
            batch.append((file_index, row))
            batch_bytes += row_bytes
    if batch:
        yield batch


def _build_arrow_column(values: list[Any], data_type: pa.DataType) -> pa.Array:
    if not any(isinstance(value, (np.ndarray, pa.Array)) for value in values):
        return pa.array(values, data_type)
    arrays = [_to_arrow_array(value, data_type) for value in values]
    return pa.concat_arrays(arrays) if len(arrays) > 1 else arrays[0]


def _to_arrow_array(value: Any, data_type: pa.DataType) -> pa.Array:
    return (
        value.cast(data_type)
        if isinstance(value, pa.Array)
        else pa.array([value], data_type)
    )
