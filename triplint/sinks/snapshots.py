"""Versioned summary tables stored as plain Parquet snapshots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.columns import to_ddl
from triplint.functions.logic import all_of
from triplint.runtime import storage
from triplint.runtime.frames import create_local_dataframe

_BASIS = "_BASIS"
_COMMITTED = "_COMMITTED"


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no matching join key in ``right_df``, treating nulls as equal."""
    join_condition = all_of(
        F.col(f"kept.{key}").eqNullSafe(F.col(f"other.{key}")) for key in keys
    )
    return left_df.alias("kept").join(
        right_df.alias("other"), join_condition, "left_anti"
    )


class SnapshotTable:
    """A single-writer aggregate table that publishes each snapshot to a numbered version folder.

    A version becomes visible once its commit marker exists, so readers and restarted jobs never see a partial update.
    The writer retains only the two latest versions it wrote, and never deletes versions from earlier runs.

    ``basis`` identifies the configuration that the rows depend on, such as the rule set. A snapshot published with a
    different basis is stale.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column_types: Mapping[str, str],
        basis: str = "",
    ) -> None:
        self._spark = spark
        self._path = path
        self._types = column_types
        self._basis = basis
        self._own_versions: list[str] = []

    def read(self) -> DataFrame:
        """Return the latest committed snapshot, or an empty DataFrame if it is missing or stale."""
        if (version_path := self._latest_version()) and not self._is_void(version_path):
            return self._spark.read.schema(to_ddl(self._types)).parquet(
                storage.escape_glob(version_path)
            )
        return create_local_dataframe(self._spark, [], self._types)

    def supersede_if_void(self) -> None:
        """Replace a stale snapshot with an empty one, so that reverting to its basis cannot make it visible again."""
        if (version_path := self._latest_version()) and self._is_void(version_path):
            self.publish(self.read())

    def merged_with(self, updates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the current snapshot with ``updates_df`` upserted on ``keys``, without publishing it."""
        return null_safe_anti_join(self.read(), updates_df, keys).unionByName(
            updates_df
        )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df`` on ``keys`` and publish the result. This operation is idempotent."""
        self.publish(self.merged_with(updates_df, keys))

    def publish(self, snapshot_df: DataFrame) -> None:
        """Write and commit ``snapshot_df`` as the table's next version."""
        existing_versions = self._started_versions()
        next_version = (
            int(existing_versions[-1].name.removeprefix("version-")) + 1
            if existing_versions
            else 1
        )
        version_path = storage.join_path(self._path, f"version-{next_version:012d}")
        snapshot_df.select(*self._types).write.parquet(
            version_path, mode="errorifexists"
        )
        storage.write_bytes(
            self._spark, storage.join_path(version_path, _BASIS), self._basis.encode()
        )
        storage.touch(self._spark, storage.join_path(version_path, _COMMITTED))

        self._own_versions.append(version_path)
        if len(self._own_versions) > 2:
            file_system, expired_path = storage.resolve_path(
                self._spark, self._own_versions.pop(0)
            )
            file_system.delete(expired_path, True)

    def _latest_version(self) -> str | None:
        paths = (version.path for version in reversed(self._started_versions()))
        return next(
            (
                path
                for path in paths
                if storage.exists(self._spark, storage.join_path(path, _COMMITTED))
            ),
            None,
        )

    def _is_void(self, version_path: str) -> bool:
        basis_path = storage.join_path(version_path, _BASIS)
        return (
            storage.read_text(self._spark, basis_path)
            if storage.exists(self._spark, basis_path)
            else ""
        ) != self._basis

    def _started_versions(self) -> list[storage.FileEntry]:
        return storage.list_folder(self._spark, self._path, "version-*")
