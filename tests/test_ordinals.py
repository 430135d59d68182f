"""Row numbers in a total order."""

import pytest

from carelake.operators.relational import with_ordinal


@pytest.mark.parametrize("name", ["ordinal", "_rank"])
def test_ordinals_keep_the_name_they_are_given(spark, name):
    rows = spark.createDataFrame([(5,), (None,), (2,), (9,)], "x long")
    found = with_ordinal(rows, ["x"], name)
    assert found.columns == ["x", name]
    assert sorted((r[name], r["x"]) for r in found.collect()) == [(1, None), (2, 2), (3, 5), (4, 9)]
