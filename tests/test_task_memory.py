"""Test that tasks do not buffer their entire input when writing and verifying flagged rows."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support.builders import file_name, trip, create_trips_df
from triplint import to_flagged_dataset
from triplint.columns import PICKUP
from triplint.errors import VerificationError
from triplint.operators import colocation
from triplint.plans import verification
from triplint.runtime.session import session_setting
from triplint.runtime.shared_folder import checkpointed
from triplint.sinks.flagged_rows import read_flagged, replace_files


@pytest.fixture
def trips(spark):
    """Return 1,440 distinct trips plus 1,560 duplicates of one other trip."""
    distinct_trips = [
        trip(pickup=f"2024-05-02 {hour:02d}:{minute:02d}")
        for hour in range(24)
        for minute in range(60)
    ]
    return create_trips_df(spark, [*distinct_trips, *1_560 * [trip()]])


def test_verification_partition_count_scales_with_row_count(trips, monkeypatch, capsys):
    def explain_and_checkpoint(df):
        df.explain("formatted")
        return checkpointed(df)

    monkeypatch.setattr(colocation, "ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(verification, "checkpointed", explain_and_checkpoint)
    assert verification.verify_flagged(trips, to_flagged_dataset(trips)).first()[
        1:
    ] == (3_000, 3_000, 0, 0)
    assert re.findall(
        rf"hashpartitioning\({PICKUP}.*, (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    ) == ["60"]


@pytest.mark.parametrize(
    ("pickup", "unmatched"), [("2024-05-02 03:04", 2), ("2024-05-01 10:00", 3_120)]
)
def test_verification_detects_changed_values_in_unique_and_duplicate_trips(
    trips, monkeypatch, pickup, unmatched
):
    monkeypatch.setattr(colocation, "ROWS_PER_TASK", 1_000, raising=False)
    modified_extra = F.expr(f"IF({PICKUP} = TIMESTAMP_NTZ '{pickup}', 9, extra)")
    with pytest.raises(
        VerificationError,
        match=f"{file_name('2024-05')}.*unmatched_rows = {unmatched}$",
    ):
        verification.verify_flagged(
            trips, to_flagged_dataset(trips).withColumn("extra", modified_extra)
        )


def test_replace_files_uses_concurrent_writers_in_external_session(spark, tmp_path):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    max_writers_udf = F.udf(
        lambda: int(TaskContext.get().getLocalProperty(conf_key)), "int"
    )
    df = spark.range(80, numPartitions=1).selectExpr(
        "concat('f', id % 40) AS file", "id"
    )
    with session_setting(spark, conf_key, "0"):
        replace_files(df.withColumn("writers", max_writers_udf()), str(tmp_path))
        assert spark.conf.get(conf_key) == "0"

    written_rows = read_flagged(spark, str(tmp_path)).orderBy("id").collect()
    assert [(row.file, row.id) for row in written_rows] == [
        (f"f{i % 40}", i) for i in range(80)
    ]
    assert all(row.writers > 1 for row in written_rows)
