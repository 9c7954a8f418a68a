"""Audit files as they arrive in a folder, handling schema drift and preserving all source columns."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from triplint.columns import REQUIRED_COLUMNS, TRIP_TYPES
from triplint.errors import InputError
from triplint.functions.rules import DEFAULT_RULES, RuleSet
from triplint.operators.flagging import to_flagged_dataset
from triplint.plans.verification import verify_flagged
from triplint.runtime import storage
from triplint.runtime.frames import create_local_dataframe
from triplint.sinks.flagged_rows import read_flagged, write_by_file
from triplint.sources.layouts import Layout, align_layouts, quoted, union_widened
from triplint.sources.parquet_files import read_files
from triplint.sources.stream import FILES_PER_BATCH, stream_paths
from triplint.streaming.job import StreamJob

_SCHEMA_FILE = "_schema.ddl"


class DriftingFileStream(StreamJob):
    """A job that streams file paths and reads each micro-batch of files the same way as a batch audit.

    Late files with an old layout and files with new columns therefore need no restart. A row's ``file`` comes from its
    ``file_name`` column if present, or else the source file's name. Output is partitioned by schema, batch and file.
    A batch commits only after its output is read back and reconciled with its input, and a replay overwrites it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store_dir: str,
        max_files_per_batch: int = FILES_PER_BATCH,
        rules: RuleSet = DEFAULT_RULES,
    ) -> None:
        if not storage.exists(spark, folder):
            raise InputError(f"{folder} does not exist")
        super().__init__(spark, store_dir, rules)
        self._paths = stream_paths(
            spark,
            storage.join_path(storage.escape_glob(folder), "*.parquet"),
            max_files_per_batch,
        )
        self._output_dir = storage.join_path(store_dir, "flagged")
        self._no_rows = to_flagged_dataset(
            create_local_dataframe(
                spark, [], {"file": "string", "year": "int", **TRIP_TYPES}
            )
        )

    def writer(self) -> DataStreamWriter:
        return self._paths.writeStream.foreachBatch(self.store)

    def store(self, files_df: DataFrame, batch_id: int) -> None:
        """Flag, write and verify the rows of one micro-batch of files."""
        if not (layouts := read_files(files_df, REQUIRED_COLUMNS)):
            return
        trips_df = align_layouts(
            [
                (
                    Layout(layout.label, layout.frame)
                    if "file_name" in layout.types
                    else layout
                )
                for layout in layouts
            ]
        )
        flagged_df = to_flagged_dataset(trips_df, self.rules)

        # Derive the output folder from the input schema so that a replay overwrites the earlier attempt.
        schema_hash = hashlib.sha256(
            trips_df.schema.simpleString().encode()
        ).hexdigest()
        folder = storage.join_path(self._output_dir, f"schema-{schema_hash[:16]}")
        schema_ddl = flagged_df.schema.toNullable().toDDL()
        storage.write_bytes(
            self.spark,
            storage.join_path(folder, _SCHEMA_FILE),
            schema_ddl.encode(),
            replace=True,
        )
        batch_dir = storage.join_path(folder, f"_batch={batch_id}")
        write_by_file(flagged_df, batch_dir, "static")
        verify_flagged(
            trips_df, read_flagged(files_df.sparkSession, batch_dir, flagged_df.schema)
        )

    def read(self) -> DataFrame:
        """Read all rows written so far. Extra columns come last and are null where the source file lacked them."""
        dfs = [self._no_rows]
        for entry in storage.list_folder(
            self.spark, self._output_dir, f"schema-*/{_SCHEMA_FILE}"
        ):
            schema = StructType.fromDDL(storage.read_text(self.spark, entry.path))
            flagged_df = read_flagged(
                self.spark, entry.path.removesuffix(_SCHEMA_FILE), schema
            )
            dfs.append(flagged_df.select(*map(quoted, schema.names)))
        return union_widened(dfs)
