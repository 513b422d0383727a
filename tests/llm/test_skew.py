import pytest

from listory.llm.skew import join_spread


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("counted", [None, "n"])
def test_same_rows_as_a_plain_join(spark, how, counted):
    left = spark.createDataFrame([(k, i) for k in (1, 2, 3, None) for i in range(400 if k == 2 else 3)] + [(2, 0)], "key long, value long")
    right = spark.createDataFrame([(1, "a", 3), (2, "b", 401), (None, "c", 3), (9, "d", 0)], "key long, name string, n long")
    expected = left.join(right.drop("n") if counted else right, "key", how)
    got = join_spread(left, right, "key", how, rows=counted)
    assert got.columns == expected.columns
    assert sorted(got.collect(), key=repr) == sorted(expected.collect(), key=repr)
