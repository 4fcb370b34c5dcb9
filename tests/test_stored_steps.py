"""Steps that are read several times are stored as files, not held in memory."""

from citypulse.operators.graph import connected_components


def test_labels_of_components_are_read_from_files(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (5, 4)], "src long, dst long")
    found = connected_components(spark.range(1, 7), links)
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6)]
    assert "parquet" in found._jdf.queryExecution().executedPlan().toString().lower()
