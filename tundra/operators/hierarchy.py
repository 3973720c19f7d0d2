"""Levels, tops and team sizes in a hierarchy of any depth, by pointer doubling.

Every member points to a superior.  In each round it takes over the pointer of the one it points
to, so pointers reach twice as far: 10,000 levels take 14 rounds.  Team sizes double alike: those up
to 2n levels below are those up to n below, and the same again for everyone whose pointer arrives
from n levels down.  Pairs of members and all their superiors are never formed.

A round in which no chain ends means that all chains left run into a circle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundra.session import checkpointed


def _doubled(members: DataFrame) -> DataFrame:
    """One round.  ``members``: id, up (the pointer; NULL at the end), level, top and team."""
    above = members.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("level").alias("_level"), F.col("top").alias("_top"))
    arriving = members.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.sum("team").alias("_team"))
    columns = ["id", "up", "level", "top", "team"]
    moved = members.where("up is not null").join(above, "up").select(
        "id", F.col("_up").alias("up"), (F.col("level") + F.col("_level")).alias("level"), F.col("_top").alias("top"), "team")
    return checkpointed(
        moved.union(members.where("up is null").select(*columns)).join(arriving, "id", "left")
        .select(*columns[:-1], (F.col("team") + F.coalesce("_team", F.lit(0))).alias("team")))


def _ranked(members: DataFrame) -> DataFrame:
    """Doubled until all chains have ended but those that never do."""
    current = checkpointed(members.select("id", "up", F.lit(1).alias("level"), F.col("id").alias("top"), F.lit(1).cast("long").alias("team")))
    left, before = current.where("up is not null").count(), None
    while left and left != before:
        current = _doubled(current)
        left, before = current.where("up is not null").count(), left
    return current


def _circles(members: DataFrame) -> DataFrame:
    """(id, circle) of the members that are on a circle themselves; all chains of ``members``
    (id, up) run into one.  A circle is named after its smallest id."""
    jumps = checkpointed(members.select("id", "up"))
    reached, before = jumps.select("up").distinct().count(), None
    while reached != before:  # only circles are reached from ever further away
        jumps = checkpointed(jumps.alias("a").join(jumps.alias("b"), F.col("a.up") == F.col("b.id")).select("a.id", "b.up"))
        reached, before = jumps.select("up").distinct().count(), reached
    on = jumps.select(F.col("up").alias("id")).distinct()
    circle = checkpointed(members.join(on, "id", "left_semi").select("id", "up", F.col("id").alias("circle")))
    for _ in range(reached.bit_length()):
        ahead = circle.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("circle").alias("_circle"))
        circle = checkpointed(circle.join(ahead, "up").select("id", F.col("_up").alias("up"), F.least("circle", "_circle").alias("circle")))
    return circle.select("id", "circle")


def reporting_lines(members: DataFrame, superior: str) -> DataFrame:
    """Per id: level (1 at the top), top_id, n_direct (others who point to it) and n_reports (others
    whose chain passes through it).  Level and top are NULL if the chain runs into a circle.

    ``superior`` names the column that points to another id; one that is no id counts as none, and
    of rows that repeat an id the one with the greatest pointer counts."""
    given = members.where("id is not null").groupBy("id").agg(F.max(superior).alias("up"))
    valid = given.where("up is not null").join(given.select(F.col("id").alias("up")), "up", "left_semi").select("id", "up")
    single = checkpointed(given.select("id").join(valid, "id", "left"))
    direct = single.where("up <> id").groupBy(F.col("up").alias("id")).agg(F.count(F.lit(1)).alias("n_direct"))

    ranked = _ranked(single)
    lines = ranked.where("up is null").select("id", "level", F.col("top").alias("top_id"), (F.col("team") - 1).alias("n_reports"))
    endless = single.join(ranked.where("up is not null"), "id", "left_semi")
    if not endless.isEmpty():
        on = _circles(endless)
        cut = endless.join(on, "id", "left").select("id", F.when(F.col("circle").isNull(), F.col("up")).alias("up"), "circle")
        teams = _ranked(cut).select("id", "team").join(on, "id", "left")
        whole = teams.where("circle is not null").groupBy("circle").agg(F.sum("team").alias("_all"))
        lines = lines.unionByName(teams.join(whole, "circle", "left").select(
            "id", F.lit(None).cast("int").alias("level"), F.lit(None).cast("long").alias("top_id"),
            (F.coalesce("_all", "team") - 1).alias("n_reports")))
    return lines.join(direct, "id", "left").select(
        "id", "level", "top_id", F.coalesce("n_direct", F.lit(0)).alias("n_direct"), "n_reports")
