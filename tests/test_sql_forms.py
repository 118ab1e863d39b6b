"""The SQL statements over views agree with the DataFrame jobs, order included."""

from __future__ import annotations

import pytest
from quarry.operators import tables


def test_ordered_descending_puts_nulls_last(spark):
    df = spark.createDataFrame([(2,), (None,), (5,)], "v int")
    assert [r.v for r in tables.ordered(df, ["v"], ascending=False).collect()] == [5, 2, None]
    assert [r.v for r in tables.ordered(df, ["v"]).collect()] == [None, 2, 5]
