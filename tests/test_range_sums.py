"""Heatmaps of ranges sum only the blocks of time that a range asks for."""

from datetime import timedelta

from citypulse.operators.second_counts import SECOND_COUNTS, heatmaps_of_ranges

from tests.helpers import BASE


def test_blocks_outside_all_ranges_are_not_summed(spark):
    counts = spark.createDataFrame([(BASE + timedelta(seconds=s), 0, 2) for s in range(100)], SECOND_COUNTS)
    ranges = spark.createDataFrame([(1, BASE + timedelta(seconds=3), BASE + timedelta(seconds=50))], "request_id long, start_ts timestamp_ntz, end_ts timestamp_ntz")
    found = heatmaps_of_ranges(counts, ranges)
    assert [(row["request_id"], row["n"]) for row in found.collect()] == [(1, 94)]
    # One join before the sums and one after them.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 2
