"""Test that streaming jobs produce the same result with incremental input and repeated crashes."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from emberlog import jobs, storage
from tests.support.expected import assert_expected_result
from tests.support.tables import make_telemetry_log, write_tables

# Jobs that require input batches to arrive in offset order, mapped to their streaming source tables.
ORDERED_INPUTS = {
    "cool_table_changes": ["telemetry_log"],
    "max_temperature": ["telemetry_log"],
    "mirror_topics": ["wire_records"],
    "run_telemetry_jobs": ["telemetry_log"],
    "sales_to_table": ["transaction_log"],
    "stream_alert_corrections": ["telemetry_log", "device_log"],
    "stream_alert_throttle": ["telemetry_log"],
    "stream_producer": ["console_lines"],
    "telemetry_jobs_from_frames": ["wire_records"],
}
UNORDERED_INPUTS = {
    **ORDERED_INPUTS,
    "critical_alerts_asof": ["telemetry_log", "device_log"],
}
CRASH_MESSAGE = "made-up crash"


class CrashInjector:
    """Fail a job immediately after a configured number of its writes have been committed."""

    def __init__(self, monkeypatch):
        self.writes_left = Counter()
        write_rows = storage.write_rows

        def write_then_crash(df, target, **options):
            write_rows(df, target, **options)
            for root in [
                root for root in list(self.writes_left) if target.startswith(root)
            ]:
                self.writes_left[root] -= 1
                if self.writes_left[root] == 0:
                    raise OSError(CRASH_MESSAGE)

        monkeypatch.setattr(storage, "write_rows", write_then_crash)


@pytest.mark.parametrize(
    "job",
    [
        jobs.max_temperature,
        jobs.cool_table_changes,
        jobs.stream_alert_throttle,
        jobs.mirror_topics,
    ],
)
def test_order_dependent_job_fails_on_out_of_order_offsets(
    spark, tmp_path, workspace, job
):
    lower, higher = (
        [row | {"topic": "t"}]
        for row in make_telemetry_log(("1", 0, 35), ("1", 900, 36))
    )
    job(
        spark,
        write_tables(tmp_path, telemetry_log=higher, wire_records=higher),
        workspace,
    )
    with pytest.raises(StreamingQueryException, match="offset order"):
        job(
            spark,
            write_tables(tmp_path, telemetry_log=lower, wire_records=lower),
            workspace,
        )


@pytest.mark.parametrize("replaced", ["state_dir", "output_dir"])
def test_mismatched_state_and_output_dirs_are_rejected(
    spark, tmp_path, workspace, replaced
):
    data_dir = write_tables(tmp_path, telemetry_log=make_telemetry_log(("1", 0, 35)))
    jobs.high_temperature(spark, data_dir, workspace)
    with pytest.raises(ValueError, match="do not belong together"):
        jobs.high_temperature(
            spark, data_dir, replace(workspace, **{replaced: f"{tmp_path}/other"})
        )
