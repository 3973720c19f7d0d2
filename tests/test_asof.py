"""As-of join against brute force, across buckets and at the edges of the allowed age."""

import random

import pytest

from tundra.operators.asof import asof_join


@pytest.mark.parametrize("bucket", [1, 10, 1000])
def test_latest_earlier_row(spark, bucket):
    pick = random.Random(1)
    right = [(pick.choice("ab"), pick.randrange(-30, 100), pick.choice([1.0, 2.0, None])) for _ in range(60)]
    left = [(pick.choice("abc"), pick.randrange(-30, 120), n) for n in range(80)] + [(None, 3, 90), ("a", None, 91)]
    expected = set()
    for key, at, n in left:
        before = [(t, v) for k, t, v in right if k == key and v is not None and at is not None and at - 12 <= t <= at]
        expected.add((key, at, n, max(before)[1] if before else None))
    found = asof_join(spark.createDataFrame(left, "k string, at long, n long"),
                      spark.createDataFrame([*right, (None, 3, 1.0)], "k string, at long, v double"), ["k"], "at", "v", 12, bucket)
    assert found.count() == len(left) and {tuple(r) for r in found.collect()} == expected
