"""What re-sent files change, on hand-computed cases.  All rows are made up for the test."""

from __future__ import annotations

import datetime

from pyspark.sql.types import LongType, StructField, StructType

from deuce.plans.changes import table_changes
from deuce.plans.model import TABLES


def test_added_removed_and_changed_records(spark):
    schema = "player_id string, name string, hand string, height double, ioc string, birth_year int"
    before = [("1", "Ann", "R", None, "AAA", 1980), ("2", "Bo", None, 180.0, "BBB", None), ("3", "Cy", "L", 175.0, "CCC", 1990)]
    after = [("1", "Ann", "R", 170.0, "AAA", 1981), ("2", "Bo", None, 180.0, "BBB", None), ("4", "Di", "R", None, None, None)]
    found = table_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), TABLES["players"]).collect()
    assert sorted(map(tuple, found), key=lambda r: r[4]) == [
        ("players", None, None, None, "1", "changed", "height,birth_year"),
        ("players", None, None, None, "3", "removed", None),
        ("players", None, None, None, "4", "added", None),
    ]
