"""Large steps move the pings between tasks no more often than they must."""

import re

from citypulse.operators import heatmap as hm
from citypulse.operators.cleaning import clean_points
from citypulse.plans.mining import hourly_baskets
from citypulse.sources.tables import read_table


def _shuffled_by(df):
    """The columns by which a plan shuffles rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = re.findall(r"(?:hash|range)partitioning\((.*?), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?| ASC NULLS FIRST", "", columns) for columns in found)


def test_an_hourly_heatmap_shuffles_pings_once(spark, sf0001):
    pings = read_table(spark, sf0001, "pings")
    # The other shuffle is that of the first and last time of every hour.
    assert _shuffled_by(hm.heatmap(pings, by_hour=True)) == ["hour", "hour, block"]


def test_blocks_of_a_heatmap_are_dealt_without_a_sample(spark, sf0001):
    pings = read_table(spark, sf0001, "pings")
    for by_hour in (True, False):
        # Ranges would need all pings to be read once more, to find their bounds.
        assert "rangepartitioning" not in hm.heatmap(pings, by_hour=by_hour)._jdf.queryExecution().executedPlan().toString()


def test_busy_hours_have_more_blocks_and_the_same_counts(spark, sf0001, monkeypatch):
    pings = read_table(spark, sf0001, "pings")

    def counted():
        rows = hm._heatmap_blocks(pings, (4, 6), hm.DEFAULT_FACTOR, True, None).collect()
        return len({(r["hour"], r["block"]) for r in rows}), sorted(tuple(v for k, v in r.asDict().items() if k != "block") for r in rows)

    blocks, rows = counted()
    monkeypatch.setattr(hm, "_BLOCK_PINGS", 5)
    more, again = counted()
    assert blocks == len({row[0] for row in rows}) < more and again == rows


def test_clean_pings_are_not_cleaned_again(spark, sf0001):
    points = clean_points(read_table(spark, sf0001, "pings")).checkpoint()
    assert _shuffled_by(hourly_baskets(points, clean=True)) == ["g, user_id"]
    assert "user_id" not in " ".join(_shuffled_by(hm.heatmap_frames(points, by_hour=True, clean=True)))
