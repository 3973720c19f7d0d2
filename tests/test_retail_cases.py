"""Hand-made cases for the retail queries and key checks."""

from __future__ import annotations

import pytest

from tundra.operators.keys import dangling_references, duplicate_keys
from tundra.plans import retail

PARTS = "id bigint, name string, color string, weight int, qoh bigint"


def test_surname_match_ignores_case_but_not_spaces(spark):
    # Names made up for the test.
    staff = spark.createDataFrame(
        [(1, "Anderson, A"), (2, "ANDERSON, B"), (3, "Smith, Jason"), (4, "Anderson , C"),
         (5, "Bo Anderson"), (6, None)], "id bigint, name string")
    got = sorted(r.name for r in retail.names_with_surname_suffix(staff).collect())
    assert got == ["ANDERSON, B", "Anderson, A"]


def test_repeated_part_name_fails_scalar_but_pairs_in_join(spark):
    parts = spark.createDataFrame(
        [(1, "card reader", "black", 10, 1), (2, "Card Reader", "red", 12, 0),
         (3, "disk", "Black", 20, 5), (4, "cable", None, None, None)], PARTS)
    with pytest.raises(Exception):
        retail.parts_heavier_than_named(parts, "card reader").collect()
    joined = sorted(r.name for r in retail.parts_heavier_than_any_named(parts, "card reader").collect())
    assert joined == ["Card Reader", "disk", "disk"]


def test_unique_part_name_scalar_equals_join(spark):
    parts = spark.createDataFrame(
        [(1, "card reader", "black", 10, 1), (2, "mouse", "red", 12, 0), (3, "disk", "Black", 5, 5)],
        PARTS)
    a = sorted(tuple(r) for r in retail.parts_heavier_than_named(parts, "CARD READER").collect())
    b = sorted(tuple(r) for r in retail.parts_heavier_than_any_named(parts, "card reader").collect())
    assert a == b == [("mouse", "red")]
    assert retail.parts_heavier_than_named(parts, "no such part").count() == 0


def test_mean_weight_ignores_case_and_nulls(spark):
    parts = spark.createDataFrame(
        [(1, "a", "black", 10, 1), (2, "b", "BLACK", 20, 1), (3, "c", "Black", None, 1),
         (4, "d", None, 99, 1)], PARTS)
    assert retail.mean_weight_of_color(parts, "black").first().mean_weight == 15.0
    assert retail.mean_weight_of_color(parts, "white").first().mean_weight is None


def test_shipped_weight_drops_failed_joins_and_nulls(spark):
    towns = spark.createDataFrame([(1, "Boston", "Mass"), (2, "Salem", "MASS"), (3, "Oslo", None)],
                                  "id bigint, name string, state string")
    makers = spark.createDataFrame([(10, "Acme", 1), (11, "Acme", 2), (12, "Zed", 3), (13, "Lost", 99)],
                                   "id bigint, name string, city bigint")
    parts = spark.createDataFrame([(100, "p", "red", 3, 1), (101, "q", "red", None, 1)], PARTS)
    supply = spark.createDataFrame(
        [(10, 100, 2), (10, 100, 2), (11, 100, None), (11, 101, 5), (12, 100, 7), (13, 100, 1),
         (10, 555, 4), (None, 100, 1)], "supplier bigint, part bigint, quan bigint")
    rows = retail.shipped_weight_by_maker(supply, makers, towns, parts, "mass").collect()
    assert [(r.maker_name, r.total_weight) for r in rows] == [("Acme", 12)]


def test_key_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "id bigint")
    got = sorted((r.id if r.id is not None else -1, r.n) for r in duplicate_keys(df, ["id"]).collect())
    assert got == [(-1, 1), (1, 2)]
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "supplier bigint")
    parent = spark.createDataFrame([(1,), (1,)], "id bigint")
    rows = dangling_references(child, "supplier", parent, "id").collect()
    assert [(r.supplier, r.n_rows) for r in rows] == [(9, 2)]


def test_towns_with_makers_once_each(spark):
    towns = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], "id bigint, name string")
    makers = spark.createDataFrame([(10, "x", 1), (11, "y", 1), (12, "z", None), (13, "w", 77)],
                                   "id bigint, name string, city bigint")
    assert [tuple(r) for r in retail.towns_with_makers(towns, makers).collect()] == [(1, "A")]
