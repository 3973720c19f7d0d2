"""Relational queries over the retail tables: staff, departments, towns, makers, parts,
catalog items and part shipments, plus key checks.

Text matching ignores case where the query says so (``lower`` on both sides); names are
otherwise returned exactly as stored.  Parameters that the jobs pick from the data (a
maker name, a part name, a state) are looked up with a one-row query; everything else
stays a lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.operators.hierarchy import reporting_lines
from tundra.operators.keys import dangling_references, duplicate_keys
from tundra.session import result_table
from tundra.sources.tables import load, save_table

SALARY_BAND = (9000.0, 10000.0)


def _same_text(col: str, value: str):
    return F.lower(F.col(col)) == F.lower(F.lit(value))


# ---------------------------------------------------------------------------
# Queries as functions of DataFrames
# ---------------------------------------------------------------------------

def names_in_salary_band(staff: DataFrame, low: float, high: float) -> DataFrame:
    return staff.where(F.col("salary").between(low, high)).select("name")


def names_with_surname_suffix(staff: DataFrame, suffix: str = "son") -> DataFrame:
    """Names containing ``suffix`` directly followed by a comma, case ignored."""
    return staff.where(F.lower("name").contains(suffix.lower() + ",")).select("name")


def items_of_makers_named(items: DataFrame, makers: DataFrame, maker_name: str) -> DataFrame:
    """Item names supplied by any maker of that name (``IN`` subquery as a semi-join)."""
    matching = makers.where(_same_text("name", maker_name)).select(F.col("id").alias("supplier"))
    return items.join(matching, "supplier", "left_semi").select("name")


def items_with_makers_named(items: DataFrame, makers: DataFrame, maker_name: str) -> DataFrame:
    """(item name, maker name) for every item of a maker with that name."""
    matching = makers.where(_same_text("name", maker_name)).select(
        F.col("id").alias("supplier"), F.col("name").alias("maker_name"))
    return items.join(matching, "supplier", "inner").select(
        F.col("name").alias("item_name"), "maker_name")


def towns_with_makers(towns: DataFrame, makers: DataFrame) -> DataFrame:
    """Towns that at least one maker names as its city, each once."""
    cities = makers.select(F.col("city").alias("id")).where(F.col("id").isNotNull())
    return towns.join(cities, "id", "left_semi").select("id", "name")


def parts_heavier_than_named(parts: DataFrame, part_name: str) -> DataFrame:
    """Parts heavier than the one part with that name, by a scalar subquery.

    More than one matching part makes the subquery, and so the job, fail; no match or a
    NULL weight gives an empty result.
    """
    reference = parts.where(_same_text("name", part_name)).select("weight")
    return parts.where(F.col("weight") > reference.scalar()).select("name", "color")


def parts_heavier_than_any_named(parts: DataFrame, part_name: str) -> DataFrame:
    """For each pair (p, q) with p named ``part_name`` and q heavier: q's name and colour.

    The matching parts are first reduced to (weight, how many), which is what the
    inequality join pairs with every part; adaptive execution sees that side's real size
    and broadcasts it.  Each heavier part is then repeated once per lighter match.
    """
    lighter = (
        parts.where(_same_text("name", part_name) & F.col("weight").isNotNull())
        .groupBy(F.col("weight").alias("_w"))
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    pairs = parts.where(F.col("weight").isNotNull()).join(
        lighter, F.col("weight") > F.col("_w"), "inner")
    return pairs.select(
        "name", "color", F.explode(F.array_repeat(F.lit(0), F.col("_k").cast("int"))).alias("_i")
    ).drop("_i")


def mean_weight_of_color(parts: DataFrame, color: str) -> DataFrame:
    return parts.where(_same_text("color", color)).agg(
        F.avg("weight").cast("double").alias("mean_weight"))


def shipped_weight_by_maker(supply: DataFrame, makers: DataFrame, towns: DataFrame,
                            parts: DataFrame, state: str) -> DataFrame:
    """Total shipped weight (part weight x quantity) per maker name in one state.

    Shipments of other states' makers go first; the rest is summed per (maker, part), which
    collapses repeats and a hot supplier's rows before the shuffle; parts are joined last.
    """
    towns_in = towns.where(_same_text("state", state)).select(F.col("id").alias("city"))
    makers_in = makers.join(towns_in, "city", "left_semi").select(
        F.col("id").alias("supplier"), F.col("name").alias("maker_name"))
    shipped = (
        supply.where(F.col("part").isNotNull())
        .join(makers_in, "supplier", "inner")
        .groupBy("maker_name", "part")
        .agg(F.sum("quan").alias("quan"))
    )
    weights = parts.select(F.col("id").alias("part"), "weight")
    return (
        shipped.join(weights, "part", "inner")
        .groupBy("maker_name")
        .agg(F.sum(F.col("weight").cast("long") * F.col("quan")).alias("total_weight"))
    )


def supply_dependence(supply: DataFrame, makers: DataFrame, parts: DataFrame) -> DataFrame:
    """Per row of ``parts``: how many makers deliver the part, the quantity delivered, the maker that
    delivers most of it (the smallest id on a tie) and that maker's share.

    Deliveries are summed per part and maker before anything is joined, so neither a busy maker
    nor a common part sends all its rows to one task.
    """
    delivered = (
        supply.where("part is not null and quan is not null")
        .groupBy("part", "supplier").agg(F.sum("quan").alias("quan"))
        .join(makers.select(F.col("id").alias("supplier")), "supplier", "left_semi")
    )
    most = F.max(F.struct("quan", (-F.col("supplier")).alias("last")))
    per_part = delivered.groupBy("part").agg(
        F.count(F.lit(1)).alias("n_makers"), F.sum("quan").alias("total_quantity"), most.alias("most"))
    return parts.select(F.col("id").alias("part")).join(per_part, "part", "left").select(
        "part", F.coalesce("n_makers", F.lit(0).cast("long")).alias("n_makers"), "total_quantity",
        (-F.col("most.last")).alias("main_maker"),
        F.try_divide(F.col("most.quan").cast("double"), F.col("total_quantity").cast("double")).alias("main_share"))


def items_cheaper_than_mean(items: DataFrame) -> DataFrame:
    """Items priced strictly below the mean of all non-NULL prices (scalar subquery)."""
    mean_price = items.agg(F.avg("price")).scalar()
    return items.where(F.col("price") < mean_price).select("id", "name", "price", "supplier")


# ---------------------------------------------------------------------------
# Parameters picked from the data
# ---------------------------------------------------------------------------

def first_maker_name(makers: DataFrame) -> str | None:
    """Name of the maker with the smallest id."""
    row = makers.orderBy("id").select("name").first()
    return row[0] if row else None


def first_unique_part_name(parts: DataFrame) -> str | None:
    """Name of the smallest-id part among parts whose name (case ignored) occurs once."""
    unique = (
        parts.groupBy(F.lower("name").alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == 1)
    )
    row = (parts.join(unique, F.lower(parts["name"]) == unique["_key"], "left_semi")
           .orderBy("id").select("name").first())
    return row[0] if row else None


def busiest_state(towns: DataFrame) -> str | None:
    """The state value held by the most towns (ties to the smallest value)."""
    row = (towns.where(F.col("state").isNotNull()).groupBy("state").count()
           .orderBy(F.desc("count"), "state").first())
    return row[0] if row else None


# ---------------------------------------------------------------------------
# Jobs over the input tables
# ---------------------------------------------------------------------------

def employees_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staff row with every column, as stored."""
    return load(spark, data_dir, "staff").select(
        "id", "name", "salary", "manager", "birthyear", "startyear")


def department_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department names, ascending ignoring case."""
    return load(spark, data_dir, "depts").select("name").orderBy(F.lower("name"), "name")


def parts_out_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of parts with a quantity on hand of 0."""
    return load(spark, data_dir, "stock_parts").where(F.col("qoh") == 0).select("name")


def employees_in_salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of staff earning 9000 to 10000 inclusive."""
    return names_in_salary_band(load(spark, data_dir, "staff"), *SALARY_BAND)


def employee_start_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's start year minus birth year."""
    return load(spark, data_dir, "staff").select(
        "id", "name", (F.col("startyear") - F.col("birthyear")).alias("start_age"))


def employees_by_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names containing 'son,' in any case."""
    return names_with_surname_suffix(load(spark, data_dir, "staff"), "son")


def staff_reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's level in the hierarchy, the person at its top, and how many report to them."""
    return reporting_lines(load(spark, data_dir, "staff"), "manager")


def items_from_supplier(spark: SparkSession, data_dir: str, maker_name: str | None = None) -> DataFrame:
    """Items of the makers with a name (default: the smallest-id maker's), by subquery."""
    makers = load(spark, data_dir, "makers")
    name = maker_name if maker_name is not None else first_maker_name(makers)
    return items_of_makers_named(load(spark, data_dir, "catalog_items"), makers, name)


def items_with_supplier(spark: SparkSession, data_dir: str, maker_name: str | None = None) -> DataFrame:
    """Item and maker names for the makers with a name, by join."""
    makers = load(spark, data_dir, "makers")
    name = maker_name if maker_name is not None else first_maker_name(makers)
    return items_with_makers_named(load(spark, data_dir, "catalog_items"), makers, name)


def cities_with_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towns with at least one maker, once each."""
    return towns_with_makers(load(spark, data_dir, "towns"), load(spark, data_dir, "makers"))


def parts_heavier_than(spark: SparkSession, data_dir: str, part_name: str | None = None) -> DataFrame:
    """Parts heavier than the named part (default: first part with a unique name)."""
    parts = load(spark, data_dir, "stock_parts")
    name = part_name if part_name is not None else first_unique_part_name(parts)
    return parts_heavier_than_named(parts, name)


def parts_heavier_than_joined(spark: SparkSession, data_dir: str,
                              part_name: str | None = None) -> DataFrame:
    """Parts heavier than any part with the name, one row per lighter match, by join."""
    parts = load(spark, data_dir, "stock_parts")
    name = part_name if part_name is not None else first_unique_part_name(parts)
    return parts_heavier_than_any_named(parts, name)


def mean_part_weight(spark: SparkSession, data_dir: str, color: str = "black") -> DataFrame:
    """Mean weight of the parts of one colour, case ignored."""
    return mean_weight_of_color(load(spark, data_dir, "stock_parts"), color)


def supplier_shipped_weight(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Shipped weight per maker name for makers in a state (default: the busiest state)."""
    towns = load(spark, data_dir, "towns")
    chosen = state if state is not None else busiest_state(towns)
    return shipped_weight_by_maker(load(spark, data_dir, "part_supply"),
                                   load(spark, data_dir, "makers"), towns,
                                   load(spark, data_dir, "stock_parts"), chosen)


def part_supply_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each part depends on the maker that delivers most of it."""
    return supply_dependence(load(spark, data_dir, "part_supply"), load(spark, data_dir, "makers"),
                             load(spark, data_dir, "stock_parts"))


def items_below_mean_price(spark: SparkSession, data_dir: str, table: str | None = None,
                           replace: bool = False) -> DataFrame:
    """Store the items cheaper than the mean price as a table and read it back."""
    name = table or result_table(spark, "items_below_mean_price")
    return save_table(items_cheaper_than_mean(load(spark, data_dir, "catalog_items")), name,
                      replace=replace)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station codes of the regional list held by several rows, or NULL."""
    return duplicate_keys(load(spark, data_dir, "regional_stations").select("station"),
                          ["station"], "n")


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier ids of catalog items that name no maker, with item counts."""
    return dangling_references(load(spark, data_dir, "catalog_items"), "supplier",
                               load(spark, data_dir, "makers"), "id", "n_rows")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the input tables registered under their names)
# ---------------------------------------------------------------------------

EMPLOYEES_ALL_SQL = "SELECT id, name, salary, manager, birthyear, startyear FROM staff"
DEPARTMENT_NAMES_SQL = "SELECT name FROM depts"
PARTS_OUT_OF_STOCK_SQL = "SELECT name FROM stock_parts WHERE qoh = 0"
EMPLOYEES_IN_SALARY_BAND_SQL = "SELECT name FROM staff WHERE salary BETWEEN 9000 AND 10000"
EMPLOYEE_START_AGE_SQL = "SELECT id, name, startyear - birthyear AS start_age FROM staff"
EMPLOYEES_BY_SURNAME_SQL = "SELECT name FROM staff WHERE contains(lower(name), 'son,')"

# Every pair of an employee and somebody on their chain; reaching oneself again means a circle.
STAFF_REPORTING_LINES_SQL = """
WITH RECURSIVE m AS (SELECT s.id, b.id AS up FROM staff s LEFT JOIN staff b ON b.id = s.manager),
above AS (SELECT id, up FROM m WHERE up IS NOT NULL
          UNION SELECT a.id, m.up FROM above a JOIN m ON m.id = a.up WHERE m.up IS NOT NULL),
circle AS (SELECT id FROM above WHERE id = up),
endless AS (SELECT id FROM circle UNION SELECT a.id FROM above a JOIN circle c ON a.up = c.id),
tops AS (SELECT id FROM m WHERE up IS NULL),
levels AS (SELECT id, count(up) + 1 AS level, max(up) FILTER (WHERE up IN (FROM tops)) AS top FROM above GROUP BY id)
SELECT m.id, CASE WHEN e.id IS NULL THEN CAST(coalesce(l.level, 1) AS INTEGER) END AS level,
       CASE WHEN e.id IS NULL THEN coalesce(l.top, m.id) END AS top_id,
       (SELECT count(*) FROM m d WHERE d.up = m.id AND d.id <> m.id) AS n_direct,
       (SELECT count(*) FROM above a WHERE a.up = m.id AND a.id <> m.id) AS n_reports
FROM m LEFT JOIN endless e ON e.id = m.id LEFT JOIN levels l ON l.id = m.id"""

_FIRST_MAKER = "(SELECT lower(name) FROM makers ORDER BY id LIMIT 1)"
ITEMS_FROM_SUPPLIER_SQL = f"""
SELECT name FROM catalog_items
WHERE supplier IN (SELECT id FROM makers WHERE lower(name) = {_FIRST_MAKER})"""
ITEMS_WITH_SUPPLIER_SQL = f"""
SELECT i.name AS item_name, m.name AS maker_name
FROM catalog_items i JOIN makers m ON i.supplier = m.id WHERE lower(m.name) = {_FIRST_MAKER}"""
CITIES_WITH_SUPPLIERS_SQL = "SELECT id, name FROM towns WHERE id IN (SELECT city FROM makers)"

_UNIQUE_PART = """(SELECT lower(name) FROM stock_parts
  WHERE lower(name) IN (SELECT lower(name) FROM stock_parts GROUP BY 1 HAVING count(*) = 1)
  ORDER BY id LIMIT 1)"""
PARTS_HEAVIER_THAN_SQL = f"""
SELECT name, color FROM stock_parts
WHERE weight > (SELECT weight FROM stock_parts WHERE lower(name) = {_UNIQUE_PART})"""
PARTS_HEAVIER_THAN_JOINED_SQL = f"""
SELECT q.name, q.color FROM stock_parts p JOIN stock_parts q ON q.weight > p.weight
WHERE lower(p.name) = {_UNIQUE_PART}"""
MEAN_PART_WEIGHT_SQL = "SELECT CAST(avg(weight) AS DOUBLE) AS mean_weight FROM stock_parts WHERE lower(color) = 'black'"

_BUSIEST_STATE = """(SELECT lower(state) FROM towns WHERE state IS NOT NULL
  GROUP BY state ORDER BY count(*) DESC, state LIMIT 1)"""
SUPPLIER_SHIPPED_WEIGHT_SQL = f"""
SELECT m.name AS maker_name, CAST(sum(p.weight * s.quan) AS BIGINT) AS total_weight
FROM part_supply s JOIN makers m ON s.supplier = m.id JOIN towns t ON m.city = t.id
JOIN stock_parts p ON s.part = p.id
WHERE lower(t.state) = {_BUSIEST_STATE}
GROUP BY m.name"""
PART_SUPPLY_DEPENDENCE_SQL = """
WITH d AS (SELECT part, supplier, CAST(sum(quan) AS BIGINT) AS quan FROM part_supply
           WHERE quan IS NOT NULL AND supplier IN (SELECT id FROM makers WHERE id IS NOT NULL) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY part ORDER BY quan DESC, supplier) AS place,
                  count(*) OVER (PARTITION BY part) AS n, CAST(sum(quan) OVER (PARTITION BY part) AS BIGINT) AS total FROM d)
SELECT p.id AS part, coalesce(n, 0) AS n_makers, total AS total_quantity, supplier AS main_maker,
       quan / nullif(total, 0) AS main_share
FROM stock_parts p LEFT JOIN ranked r ON r.part = p.id AND r.place = 1"""
ITEMS_BELOW_MEAN_PRICE_SQL = """
SELECT id, name, price, supplier FROM catalog_items
WHERE price < (SELECT avg(price) FROM catalog_items)"""
PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT station, count(*) AS n FROM regional_stations GROUP BY station
HAVING count(*) > 1 OR station IS NULL"""
FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT supplier, count(*) AS n_rows FROM catalog_items
WHERE supplier IS NOT NULL AND supplier NOT IN (SELECT id FROM makers WHERE id IS NOT NULL)
GROUP BY supplier"""
