"""Streams whose state is a short summary keep it in few partitions, however many the session shuffles into."""

import pytest
from flight_lines import flight_line
from test_stream_order import deliver

from ontrack.streaming import jobs


@pytest.mark.parametrize("job", ["volume", "report", "months"])
def test_summary_state_has_few_partitions(spark, tmp_path, job):
    files, out, late, checkpoint = (str(tmp_path / n) for n in ("files", "out", "late", "checkpoint"))
    deliver(spark, files, 0, 1, [flight_line(month="1"), flight_line(month="2")])
    lines = jobs.read_line_stream(spark, files)
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, "20")
    try:
        if job == "volume":
            jobs.landing_volume_stream(lines, out, checkpoint)
        elif job == "report":
            jobs.monthly_delay_stream(lines, out, checkpoint)
        else:
            jobs.late_cutoff_stream(lines, out, late, checkpoint)
        assert spark.conf.get(key) == "20"
    finally:
        spark.conf.set(key, usual)
    states = {p.name for p in tmp_path.glob("checkpoint/**/state/0/*") if p.name.isdigit()}
    assert 0 < len(states) <= jobs.SUMMARY_PARTITIONS
