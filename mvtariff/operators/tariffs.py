"""Tariffs of divisions, and what follows from them.

All places of a division pay the same prices.  What most of them report is the
division's tariff; it corrects single places, tells the division of places that
lack one, prices the use of metered sites and is chained into an index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.months import MONTHS
from ..tables import DEMAND_MEASURES, ENERGY_MEASURES, MEASURES, PRICE
from .panel import PERIOD, PRICE_PANEL_SQL, by_measure, clean_month
from .places import remaining_ids

#: Clock hours of the periods with another price than ``intermedia``.
BASE_HOURS, PEAK_HOURS = (0, 5), (18, 21)


def division_tariffs(panel: DataFrame) -> DataFrame:
    """The price that most places of a division report, per measure and month; in a tie the lowest.

    Missing and zero prices don't count.  ``places`` report a price, ``agreeing``
    of them this one.
    """
    prices = by_measure(panel.where(F.col("division").isNotNull()), ["division", *PERIOD]).where(F.col("value") != 0)
    votes = prices.groupBy("division", "measure", *PERIOD, "value").agg(F.count(F.lit(1)).alias("n"))
    most = F.max_by("value", F.struct("n", -F.col("value")))
    return votes.groupBy("division", "measure", *PERIOD).agg(
        most.cast(PRICE).alias("price"), F.sum("n").alias("places"), F.max("n").alias("agreeing"))


def contradicting_prices(panel: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Prices of single places that differ from their division's."""
    reported = by_measure(panel, ["id_region", "division", *PERIOD]).where(F.col("value") != 0)
    return reported.join(tariffs, ["division", "measure", *PERIOD]).where(F.col("value") != F.col("price")) \
        .select("id_region", *PERIOD, "measure", F.col("value").alias("place_price"), F.col("price").alias("division_price"))


def by_month(tariffs: DataFrame) -> DataFrame:
    """One row of all prices per division and month."""
    return tariffs.groupBy("division", *PERIOD).agg(
        *[F.max(F.when(F.col("measure") == m, F.col("price"))).alias(f"{m}_price") for m in MEASURES])


def corrected_panel(panel: DataFrame, tariffs: DataFrame) -> DataFrame:
    """The panel with the division's price wherever there is one; so correcting it again changes nothing."""
    prices = {m: F.coalesce(f"{m}_price", m).alias(m) for m in MEASURES}
    return panel.join(by_month(tariffs), ["division", *PERIOD], "left") \
        .select(*[prices.get(c, F.col(c)) for c in panel.columns])


def price_history(energy: DataFrame, demand: DataFrame, locations: DataFrame) -> DataFrame:
    """Every price of a place and month with the time span in which it was on record.

    A load replaces the price on record, even by none, and stays until a later
    load has another.  Of loads at the same time the one with the greatest row
    id counts.  Loads are gathered by place and month and sorted by time once, with
    all their prices in one row; they are taken apart when their time spans are known.
    """
    ids, spans = remaining_ids(locations).select("id_region", "merged_id"), []
    by_place = Window.partitionBy("merged_id", *PERIOD).orderBy("loaded_at")
    next_change = "lead(CASE WHEN {}_changed THEN loaded_at END) IGNORE NULLS OVER (PARTITION BY merged_id, anio, month_num ORDER BY loaded_at)"
    for facts, row_id, measures in ((energy, "id_tarifa", ENERGY_MEASURES), (demand, "id_infraestructura", DEMAND_MEASURES)):
        dated = facts.withColumn("month_num", clean_month(F.col("mes"))).where(F.col("month_num").isNotNull())
        last = dated.join(ids, "id_region").select("merged_id", *PERIOD, "loaded_at", row_id, *measures) \
            .repartition("merged_id", *PERIOD).groupBy("merged_id", *PERIOD, "loaded_at") \
            .agg(F.max_by(F.struct(*measures), row_id).alias("last"))
        earlier = last.withColumn("earlier", F.lag(F.struct("last")).over(by_place))
        changes = earlier.withColumns({
            f"{m}_changed": F.col("earlier").isNull() | ~F.col(f"last.{m}").eqNullSafe(F.col(f"earlier.last.{m}")) for m in measures})
        ends = changes.withColumns({f"{m}_until": F.expr(next_change.format(m)) for m in measures})
        prices = F.array(*[F.struct(F.lit(m).alias("measure"), F.col("loaded_at").alias("valid_from"), F.col(f"{m}_until").alias("valid_to"),
                                    F.col(f"last.{m}").alias("price"), F.col(f"{m}_changed").alias("changed")) for m in measures])
        spans.append(ends.select(F.col("merged_id").alias("id_region"), *PERIOD, F.inline(prices)).where("changed").drop("changed"))
    return spans[0].union(spans[1])


def infer_divisions(locations: DataFrame, panel: DataFrame, tariffs: DataFrame) -> DataFrame:
    """The division whose tariff fits the prices of each place without one.

    ``matched`` of the place's ``compared`` prices equal that division's of the
    same month.  The division is NULL if several fit equally well or no more than
    half of the prices match.
    """
    unnamed = locations.where(F.col("division").isNull()) \
        .join(remaining_ids(locations).where("id_region = merged_id").select("id_region"), "id_region", "left_semi").select("id_region")
    own = by_measure(panel.where(F.col("division").isNull()), ["id_region", *PERIOD]).where(F.col("value") != 0)
    compared = own.groupBy("id_region").agg(F.count(F.lit(1)).alias("compared"))
    fits = own.join(tariffs.withColumnRenamed("price", "value"), ["measure", *PERIOD, "value"]) \
        .groupBy("id_region", "division").agg(F.count(F.lit(1)).alias("n"))
    most = Window.partitionBy("id_region")
    best = fits.withColumn("matched", F.max("n").over(most)).where("n = matched") \
        .groupBy("id_region", "matched").agg(F.min("division").alias("division"), F.count(F.lit(1)).alias("equal"))
    told = (F.col("equal") == 1) & (2 * F.col("matched") > F.col("compared"))
    return unnamed.join(compared, "id_region", "left").join(best, "id_region", "left").select(
        "id_region", F.when(told, F.col("division")).alias("division"),
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"), F.coalesce("compared", F.lit(0)).cast("long").alias("compared"))


def with_divisions(locations: DataFrame, found: DataFrame) -> DataFrame:
    """The dimension with the divisions found, for every spelling of a place; all else stays."""
    by_place = found.select(F.col("id_region").alias("merged_id"), F.col("division").alias("found"))
    ids = remaining_ids(locations).select("id_region", "merged_id").join(by_place, "merged_id").select("id_region", "found")
    return locations.join(ids, "id_region", "left").withColumn("division", F.coalesce("division", "found")).select(*locations.columns)


def site_bills(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Monthly bill of each site of ``readings (reading_id, site, ts, kwh)`` at its division's tariff.

    The divisions with a tariff are numbered in order, and a site has the one
    numbered by its own number modulo their count.  Equal rows count once; rows
    without a site or time, or whose use isn't a finite number from 0 up, don't
    count.  A cost is NULL if a price it needs is missing; no use needs none.
    """
    hour, kwh = F.hour("ts"), F.col("kwh")
    valid = readings.select("reading_id", "site", "ts", "kwh").dropDuplicates() \
        .where(F.col("site").isNotNull() & F.col("ts").isNotNull() & (kwh >= 0) & (kwh < float("inf")))
    hourly = valid.groupBy("site", F.date_trunc("hour", "ts").alias("ts")).agg(F.sum("kwh").alias("kwh"))
    kind = F.when(hour.between(*BASE_HOURS), "base").when(hour.between(*PEAK_HOURS), "punta").otherwise("intermedia")
    monthly = hourly.groupBy("site", F.year("ts").alias("anio"), F.month("ts").alias("month_num")).agg(
        *[F.coalesce(F.sum(F.when(kind == m, kwh)), F.lit(0.0)).alias(f"{m}_kwh") for m in ENERGY_MEASURES], F.max("kwh").alias("peak_kw"))
    # Divisions are few and don't grow with the data.
    names = tariffs.agg(F.array_sort(F.collect_set("division")).alias("divisions"))
    named = monthly.crossJoin(F.broadcast(names)).withColumn(
        "division", F.when(F.size("divisions") > 0, F.get("divisions", F.pmod("site", F.size("divisions")).cast("int")))).drop("divisions")

    def cost(use: str, price: Column) -> Column:
        return F.when(F.col(use) == 0, F.lit(0.0)).otherwise(F.col(use) * price.cast("double"))

    energy_cost = sum((cost(f"{m}_kwh", F.col(f"{m}_price")) for m in ENERGY_MEASURES[1:]), cost("base_kwh", F.col("base_price")))
    demand_cost = cost("peak_kw", F.col("distribucion_price") + F.col("capacidad_price"))
    return named.join(by_month(tariffs), ["division", *PERIOD], "left").select(
        "site", *PERIOD, "division", *[f"{m}_kwh" for m in ENERGY_MEASURES], "peak_kw",
        energy_cost.alias("energy_cost"), demand_cost.alias("demand_cost"), (energy_cost + demand_cost).alias("total"))


def tariff_index(tariffs: DataFrame) -> DataFrame:
    """How far each price has risen since its first month, which is 100.

    From month to month the index moves by the geometric mean of the divisions'
    price ratios.  A division without a price keeps its last one, and takes part
    from the month after its first, so its entry never moves the index.
    """
    month = F.col("anio") * 12 + F.col("month_num")
    series = Window.partitionBy("division", "measure").orderBy(month)
    growth = F.log(F.col("price").cast("double")) - F.log(F.lag("price").over(series).cast("double"))
    monthly = tariffs.withColumn("growth", growth).groupBy("measure", *PERIOD).agg(
        F.coalesce(F.sum("growth"), F.lit(0.0)).alias("growth"), F.sum(F.col("growth").isNull().cast("long")).alias("new"))
    # One row per measure and month: bounded by the calendar.
    so_far = Window.partitionBy("measure").orderBy(month)
    known = monthly.withColumn("divisions", F.coalesce(F.sum("new").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    steps = F.when(F.col("divisions") > 0, F.col("growth") / F.col("divisions")).otherwise(F.lit(0.0))
    return known.withColumn("step", steps).select(
        "measure", *PERIOD, (100 * F.exp(F.sum("step").over(so_far))).alias("price_index"), "divisions")


DIVISION_TARIFFS_SQL = "WITH panel AS (" + PRICE_PANEL_SQL + r"""),
votes AS (SELECT division, measure, anio, month_num, value, count(*) AS n
          FROM (UNPIVOT panel ON base, intermedia, punta, distribucion, capacidad INTO NAME measure VALUE value)
          WHERE division IS NOT NULL AND value <> 0 GROUP BY ALL)
SELECT division, measure, anio, month_num, value AS price, sum(n) OVER w AS places, n AS agreeing
FROM votes WINDOW w AS (PARTITION BY division, measure, anio, month_num)
QUALIFY row_number() OVER (PARTITION BY division, measure, anio, month_num ORDER BY n DESC, value) = 1
"""

PRICE_HISTORY_SQL = r"""
WITH p AS (SELECT id_region, [trim(regexp_replace(upper(strip_accents(x)), '\s+', ' ', 'g'))
                              FOR x IN [estado, municipio, division]] AS place FROM locations),
ids AS (SELECT id_region, min(id_region) OVER (PARTITION BY place) AS place_id FROM p),
months AS (SELECT unnest(['""" + "','".join(MONTHS) + r"""', 'SETIEMBRE']) AS name,
                  unnest([1,2,3,4,5,6,7,8,9,10,11,12,9]) AS month_num),
e AS (SELECT place_id, anio, month_num, loaded_at, base, intermedia, punta
      FROM energy_rates JOIN ids USING (id_region) JOIN months ON name = upper(trim(mes))
      QUALIFY row_number() OVER (PARTITION BY place_id, anio, month_num, loaded_at ORDER BY id_tarifa DESC) = 1),
d AS (SELECT place_id, anio, month_num, loaded_at, distribucion, capacidad
      FROM demand_charges JOIN ids USING (id_region) JOIN months ON name = upper(trim(mes))
      QUALIFY row_number() OVER (PARTITION BY place_id, anio, month_num, loaded_at ORDER BY id_infraestructura DESC) = 1),
loads AS (FROM e UNPIVOT INCLUDE NULLS (price FOR measure IN (base, intermedia, punta))
          UNION ALL FROM d UNPIVOT INCLUDE NULLS (price FOR measure IN (distribucion, capacidad))),
changes AS (SELECT * FROM loads
            WINDOW w AS (PARTITION BY place_id, anio, month_num, measure ORDER BY loaded_at)
            QUALIFY row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w)
SELECT place_id AS id_region, anio, month_num, measure, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY place_id, anio, month_num, measure ORDER BY loaded_at) AS valid_to, price
FROM changes
"""

INFER_DIVISIONS_SQL = "WITH tariffs AS (" + DIVISION_TARIFFS_SQL + "), panel AS (" + PRICE_PANEL_SQL + r"""),
p AS (SELECT id_region, division, [trim(regexp_replace(upper(strip_accents(x)), '\s+', ' ', 'g'))
                                   FOR x IN [estado, municipio]] AS place FROM locations WHERE division IS NULL),
unnamed AS (SELECT min(id_region) AS id_region FROM p GROUP BY place),
own AS (SELECT id_region, measure, anio, month_num, value
        FROM (UNPIVOT panel ON base, intermedia, punta, distribucion, capacidad INTO NAME measure VALUE value)
        WHERE division IS NULL AND value <> 0),
fits AS (SELECT id_region, t.division, count(*) AS n FROM own JOIN tariffs t USING (measure, anio, month_num)
         WHERE price = value GROUP BY ALL),
best AS (SELECT id_region, max(n) AS matched, CASE WHEN count(*) FILTER (n = top) = 1 THEN min(division) FILTER (n = top) END AS one
         FROM (SELECT *, max(n) OVER (PARTITION BY id_region) AS top FROM fits) GROUP BY id_region),
counts AS (SELECT id_region, count(*) AS compared FROM own GROUP BY ALL)
SELECT id_region, CASE WHEN 2 * matched > compared THEN one END AS division,
       coalesce(matched, 0) AS matched, coalesce(compared, 0) AS compared
FROM unnamed LEFT JOIN counts USING (id_region) LEFT JOIN best USING (id_region)
"""

TARIFF_INDEX_SQL = "WITH tariffs AS (" + DIVISION_TARIFFS_SQL + r"""),
g AS (SELECT *, ln(price::DOUBLE) - ln(lag(price::DOUBLE) OVER (PARTITION BY division, measure ORDER BY anio, month_num)) AS growth
      FROM tariffs),
m AS (SELECT measure, anio, month_num, coalesce(sum(growth), 0) AS growth, count(*) FILTER (growth IS NULL) AS entered
      FROM g GROUP BY ALL),
n AS (SELECT *, coalesce(sum(entered) OVER (PARTITION BY measure ORDER BY anio, month_num
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS divisions FROM m)
SELECT measure, anio, month_num,
       100 * exp(sum(CASE WHEN divisions > 0 THEN growth / divisions ELSE 0 END)
                 OVER (PARTITION BY measure ORDER BY anio, month_num)) AS price_index, divisions
FROM n
"""
