"""Executor-side streaming functions that validate incoming files and read them with a declared schema."""

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

from triplint.sources.footers import resolve_arrow_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def check_files(
    declared: pa.Schema, required: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Raise if a file is incompatible with the declared schema. Reads only footers and returns no rows."""
    for path, file in _iter_validated_files(declared, required, batches):
        for name in filter(
            lambda name: _is_timestamp_ntz(declared.field(name).type), required
        ):
            if not _is_timestamp_ntz(source_type := file.schema_arrow.field(name).type):
                raise ValueError(
                    f"{path} stores {name} as {source_type}, not as a wall-clock time"
                )
    return iter(())


def read_files_as(
    declared: pa.Schema, required: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each file's rows cast to the declared schema, appending its name as ``_file``. Lossy casts fail the task."""
    for path, file in _iter_validated_files(declared, required, batches):
        for batch in file.iter_batches():
            source_columns = {
                name.lower(): column
                for name, column in zip(batch.schema.names, batch.columns)
            }
            try:
                columns = [
                    _cast_column(
                        source_columns.get(field.name.lower(), pa.nulls(len(batch))),
                        field,
                    )
                    for field in declared
                ]
            except pa.ArrowException as error:
                raise ValueError(
                    f"{path} cannot be read without changing a value: {error}"
                ) from error
            file_names = pa.repeat(path.rpartition("/")[2], len(batch))
            yield pa.record_batch(
                [*columns, file_names], names=[*declared.names, "_file"]
            )


def _iter_validated_files(
    declared: pa.Schema, required: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, pq.ParquetFile]]:
    declared_names = {name.lower() for name in declared.names}
    for batch in batches:
        for path in batch["path"].to_pylist():
            file_system, arrow_path = resolve_arrow_path(path)
            with pq.ParquetFile(arrow_path, filesystem=file_system) as file:
                column_names = file.schema_arrow.names
                if missing := [name for name in required if name not in column_names]:
                    raise ValueError(
                        f"{path} lacks required columns: {', '.join(missing)}"
                    )
                if unexpected := [
                    name for name in column_names if name.lower() not in declared_names
                ]:
                    raise ValueError(
                        f"{path} has new columns: {', '.join(unexpected)}. Start the job again to take them in."
                    )
                if len({name.lower() for name in column_names}) < len(column_names):
                    raise ValueError(f"{path} has columns that differ only in case")
                yield path, file


def _is_timestamp_ntz(data_type: pa.DataType) -> bool:
    return pa.types.is_timestamp(data_type) and not data_type.tz


def _cast_column(column: pa.Array, field: pa.Field) -> pa.Array:
    if _is_timestamp_ntz(field.type):
        if pa.types.is_timestamp(column.type):
            column = pc.local_timestamp(column)
        elif column.type not in (pa.string(), pa.large_string(), pa.null()):
            raise pa.ArrowInvalid(
                f"{field.name} is stored as {column.type}, which does not say what time is meant"
            )
    return column.cast(field.type, safe=True)
