"""Reporting lines: long chains, circles with people hanging on them, and odd rows."""

import random

from tundra.operators.hierarchy import reporting_lines


def brute_force(superior):
    found = {}
    for start in superior:
        chain, at = [], start
        while at is not None and at not in chain:
            chain.append(at)
            at = superior.get(at)
        found[start] = chain, at is not None
    passed = {i: {j for j, (chain, _) in found.items() if i in chain and i != j} for i in superior}
    return {(i, None if endless else len(chain), None if endless else chain[-1],
             sum(up == i and j != i for j, up in superior.items()), len(passed[i]))
            for i, (chain, endless) in found.items()}


def check(spark, superior, extra=()):
    table = spark.createDataFrame([*superior.items(), *extra], "id long, boss long")
    assert {tuple(r) for r in reporting_lines(table, "boss").collect()} == brute_force(superior)


def test_trees_and_circles(spark):
    pick = random.Random(6)
    superior = {i: pick.randrange(i) if i else None for i in range(60)}
    superior |= {100: 101, 101: 102, 102: 100, 103: 102, 104: 103, 105: 100}  # three in a circle, three below
    superior |= {200: 200, 201: 200, 300: 301, 301: 300}  # somebody above themselves; two above each other
    superior = {i: up for i, up in superior.items()}
    check(spark, superior, extra=[(None, 5), (5, None)])


def test_unknown_superiors_count_as_none(spark):
    table = spark.createDataFrame([(1, 99), (2, 1)], "id long, boss long")
    assert sorted(map(tuple, reporting_lines(table, "boss").collect())) == [(1, 1, 1, 1, 1), (2, 2, 1, 0, 0)]
    assert reporting_lines(table.limit(0), "boss").count() == 0


def test_a_chain_of_ten_thousand(spark):
    n = 10_000
    chain = spark.range(n).selectExpr("id", "nullif(id, 0) - 1 as boss")
    found = reporting_lines(chain, "boss")
    assert found.where(f"level = id + 1 and top_id = 0 and n_reports = {n - 1} - id").count() == n
