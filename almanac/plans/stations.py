"""Station-list jobs: names, territories, neighbours, spanning forests, climate types.

Station positions are treated as planar points (latitude, longitude) in
degrees, as the analyses define their distances.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import geo, vectors
from almanac.operators.graph import cut_lineage
from almanac.operators.ml import unit_hash
from almanac.operators.neighbours import nearest_neighbours
from almanac.plans.climate import fit_tmax_gaussian, fit_wet_day_bernoulli
from almanac.plans.ingest import readings, with_valid
from almanac.tables import read_table

# Overseas territories left out of the mainland station list.
TERRITORIES = ["PR", "VI"]
RADIUS = 0.1


def _stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations")


def _points(stations: DataFrame) -> DataFrame:
    return stations.select(F.col("station_id").alias("id"), F.col("latitude").alias("x"),
                           F.col("longitude").alias("y"))


def station_name_words(spark: SparkSession, root: str) -> DataFrame:
    """Station names with their space-separated tokens rejoined by single spaces, and counts.

    Every token is kept, one-letter ones included, with its case.
    """
    named = _stations(spark, root).where(F.col("name").isNotNull())
    tokens = F.filter(F.split(F.col("name"), " "), lambda t: t != "")
    return named.select(
        "station_id",
        F.array_join(tokens, " ").alias("clean_name"),
        F.size(tokens).alias("words"),
        F.aggregate(tokens, F.lit(0), lambda acc, t: acc + F.length(t)).alias("letters"),
        F.size(F.filter(tokens, lambda t: F.length(t) >= 2)).alias("long_words"))


STATION_NAME_WORDS_SQL = """
WITH t AS (SELECT station_id, list_filter(string_split(name, ' '), lambda x: x <> '') AS tokens
           FROM stations WHERE name IS NOT NULL)
SELECT station_id, array_to_string(tokens, ' ') AS clean_name, CAST(len(tokens) AS INTEGER) AS words,
       CAST(coalesce(list_sum(list_transform(tokens, lambda x: length(x))), 0) AS INTEGER) AS letters,
       CAST(len(list_filter(tokens, lambda x: length(x) >= 2)) AS INTEGER) AS long_words
FROM t
"""


def drop_territories(stations: DataFrame, territories=tuple(TERRITORIES)) -> DataFrame:
    """Stations outside the territories; a NULL state keeps its row."""
    return stations.where(~F.coalesce(F.col("state").isin(list(territories)), F.lit(False)))


def drop_territory_stations(spark: SparkSession, root: str) -> DataFrame:
    """The station list without the overseas territories (PR, VI)."""
    return drop_territories(_stations(spark, root))


def write_mainland_stations(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the station list without territories to a new location; the source is untouched."""
    drop_territory_stations(spark, root).write.mode("errorifexists").parquet(out_dir)
    return out_dir


DROP_TERRITORY_STATIONS_SQL = """
SELECT * FROM stations WHERE NOT coalesce(state IN ('PR', 'VI'), false)
"""


def station_pairs_within_radius(spark: SparkSession, root: str, radius: float = RADIUS) -> DataFrame:
    """Every pair of stations at most ``radius`` degrees apart (station_a < station_b)."""
    pairs = geo.pairs_within(_points(_stations(spark, root)), radius)
    return pairs.select(F.col("id_a").alias("station_a"), F.col("id_b").alias("station_b"), "distance")


STATION_PAIRS_WITHIN_RADIUS_SQL = """
SELECT a.station_id AS station_a, b.station_id AS station_b,
       sqrt((a.latitude - b.latitude) ^ 2 + (a.longitude - b.longitude) ^ 2) AS distance
FROM stations a JOIN stations b ON a.station_id < b.station_id
 AND abs(a.latitude - b.latitude) <= 0.1 AND abs(a.longitude - b.longitude) <= 0.1
WHERE sqrt((a.latitude - b.latitude) ^ 2 + (a.longitude - b.longitude) ^ 2) <= 0.1
"""


def station_pairs_haversine(spark: SparkSession, root: str, radius_km: float = 10) -> DataFrame:
    """Every pair of stations at most ``radius_km`` apart along the Earth's surface (station_a < station_b)."""
    points = _stations(spark, root).select(F.col("station_id").alias("id"), "latitude", "longitude")
    return geo.sphere_pairs_within(points, radius_km).select(
        F.col("id_a").alias("station_a"), F.col("id_b").alias("station_b"), "distance_km")


STATION_PAIRS_HAVERSINE_SQL = """
WITH s AS (SELECT station_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stations
           WHERE latitude BETWEEN -90 AND 90 AND isfinite(longitude)),
d AS (SELECT a.station_id AS station_a, b.station_id AS station_b,
             2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ^ 2
                 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2))) AS distance_km
      FROM s a JOIN s b ON a.station_id < b.station_id)
SELECT * FROM d WHERE distance_km <= 10
"""


def station_spanning_forest(spark: SparkSession, root: str, radius: float = RADIUS) -> DataFrame:
    """Minimum spanning forest over station pairs within ``radius``, with each tree's length."""
    pairs = station_pairs_within_radius(spark, root, radius)
    edges = pairs.select(F.col("station_a").alias("a"), F.col("station_b").alias("b"),
                         F.col("distance").alias("w"))
    edges = cut_lineage(edges)
    vertices = (edges.select(F.col("a").alias("id")).unionByName(edges.select(F.col("b").alias("id")))
                .distinct())
    forest, labels = geo.spanning_forest(vertices, edges, with_labels=True)
    # Name each tree by its smallest station (Boruvka labels are arbitrary members).
    names = labels.groupBy("component").agg(F.min("id").alias("name"))
    named = labels.join(names, "component").select("id", F.col("name").alias("component"))
    tagged = forest.join(named.select(F.col("id").alias("a"), "component"), "a")
    lengths = tagged.groupBy("component").agg(F.sum("w").alias("tree_length"))
    return tagged.join(lengths, "component").select(
        F.col("a").alias("station_a"), F.col("b").alias("station_b"), F.col("w").alias("distance"),
        "component", "tree_length")


def fill_station_state(spark: SparkSession, root: str) -> DataFrame:
    """For stations without a state, the state of the nearest station that has one."""
    stations = _stations(spark, root)
    refs = stations.where(F.col("state").isNotNull())
    queries = stations.where(F.col("state").isNull())
    found = geo.nearest(_points(queries).withColumnRenamed("id", "qid"),
                        _points(refs).withColumnRenamed("id", "rid"))
    states = refs.select(F.col("station_id").alias("rid"), "state").dropDuplicates(["rid"])
    return (found.join(states, "rid", "left")
            .select(F.col("qid").alias("station_id"), F.col("rid").alias("nearest_station_id"),
                    "state", "distance"))


FILL_STATION_STATE_SQL = """
WITH q AS (SELECT * FROM stations WHERE state IS NULL),
r AS (SELECT * FROM stations WHERE state IS NOT NULL),
c AS (SELECT q.station_id, r.station_id AS nearest_station_id, r.state,
             sqrt((q.latitude - r.latitude) ^ 2 + (q.longitude - r.longitude) ^ 2) AS distance,
             row_number() OVER (PARTITION BY q.station_id ORDER BY
                 sqrt((q.latitude - r.latitude) ^ 2 + (q.longitude - r.longitude) ^ 2), r.station_id) AS rn
      FROM q LEFT JOIN r ON true)
SELECT station_id, nearest_station_id, state, distance FROM c WHERE rn = 1
"""


# ---------------------------------------------------------------------------
# Climate types by Lloyd's k-means
# ---------------------------------------------------------------------------

def _assign(points: DataFrame, centres: list[list[float]], dims: list[str]) -> DataFrame:
    """Nearest centre per point, ties to the lowest centre number."""
    best = None
    for i, c in enumerate(centres):
        d2 = sum((F.col(d) - F.lit(v)) * (F.col(d) - F.lit(v)) for d, v in zip(dims, c))
        cand = F.struct(d2.alias("d2"), F.lit(i).alias("cluster"))
        best = cand if best is None else F.least(best, cand)
    return points.withColumn("cluster", best["cluster"])


def lloyd(points: DataFrame, id_col: str, dims: list[str], k: int = 4, rounds: int = 10) -> DataFrame:
    """Deterministic k-means: starts from the first k points by id, fixed number of rounds.

    Each round assigns points to the nearest centre (ties to the lowest
    number) and moves every centre to the mean of its points; an empty
    centre stays.  Only the k centres travel to the driver.
    """
    pts = cut_lineage(points.select(id_col, *dims))
    first = pts.orderBy(id_col).limit(k).collect()
    if len(first) < k:
        order = [r[id_col] for r in first]
        return pts.select(id_col, (F.array_position(F.array(*[F.lit(o) for o in order]), F.col(id_col)) - 1)
                          .cast("int").alias("cluster")) if order else pts.select(
            id_col, F.lit(None).cast("int").alias("cluster"))
    centres = [[float(r[d]) for d in dims] for r in first]
    assigned = None
    for _ in range(rounds):
        assigned = _assign(pts, centres, dims)
        means = assigned.groupBy("cluster").agg(*[F.avg(d).alias(d) for d in dims]).collect()
        for r in means:
            centres[r["cluster"]] = [float(r[d]) for d in dims]
    return assigned.select(id_col, F.col("cluster").cast("int").alias("cluster"))


def station_climate_lloyd(spark: SparkSession, root: str, k: int = 4, rounds: int = 10) -> DataFrame:
    """Four climate types of stations by k-means on mean high, low and precipitation."""
    valid = readings(spark, root, ["TMAX", "TMIN", "PRCP"])
    means = (valid.groupBy("station_id")
             .agg(*[F.avg(F.when(F.col("element") == e, F.col("value").cast("double"))).alias(e.lower())
                    for e in ["TMAX", "TMIN", "PRCP"]])
             .where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull() & F.col("prcp").isNotNull()))
    return lloyd(means, "station_id", ["tmax", "tmin", "prcp"], k, rounds)


# ---------------------------------------------------------------------------
# Synthetic daily highs
# ---------------------------------------------------------------------------

def normal_draw(seed: int, *key) -> F.Column:
    """A standard normal number determined by the key columns and the seed (Box-Muller)."""
    u1 = (unit_hash(seed, F.lit(1), *key) * (1 - 2 ** -53)) + 2 ** -54
    u2 = unit_hash(seed, F.lit(2), *key)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2 * math.pi * u2)


def synthesize_normal(params: DataFrame, keys: list[str], m: int, seed: int) -> DataFrame:
    """m draws per parameter row (mean, variance), reproducible for a seed on any partitioning."""
    rows = params.select(*keys, "mean", "variance", F.explode(F.sequence(F.lit(1), F.lit(m))).alias("draw"))
    z = normal_draw(seed, *[F.col(k) for k in keys], F.col("draw"))
    sd = F.sqrt(F.greatest(F.col("variance"), F.lit(0.0)))
    return rows.select(*keys, F.col("draw").cast("int").alias("draw"), (F.col("mean") + sd * z).alias("value"))


def synthesize_tmax(spark: SparkSession, root: str, m: int = 100, seed: int = 2024) -> DataFrame:
    """A synthetic table of daily highs: m normal draws per station and month from their fit."""
    fits = fit_tmax_gaussian(spark, root)
    return synthesize_normal(fits, ["station_id", "month"], m, seed)


def synthesize_wet_weeks(spark: SparkSession, root: str, m: int = 100, seed: int = 2024) -> DataFrame:
    """Synthetic weeks of wet and dry days: m weeks per station, drawn from its fitted chance of rain."""
    weeks = fit_wet_day_bernoulli(spark, root).select(
        "station_id", "p", F.explode(F.sequence(F.lit(1), F.lit(m))).alias("week"))
    days = F.array(*[(unit_hash(seed, "station_id", "week", F.lit(d)) < F.col("p")).cast("int") for d in range(1, 8)])
    drawn = weeks.select("station_id", "week", days.alias("days"))
    return (drawn.select("station_id", "week", F.posexplode("days").alias("at", "wet"),
                         F.aggregate("days", F.lit(0), lambda total, wet: total + wet).alias("wet_days"))
            .select("station_id", "week", (F.col("at") + 1).alias("day"), "wet", "wet_days"))


# ---------------------------------------------------------------------------
# Stations compared with each other
# ---------------------------------------------------------------------------

def neighbour_reading_check(spark: SparkSession, root: str, radius_km: float = 10) -> DataFrame:
    """Every daily high next to the mean of that day's highs nearby, and how far it departs from the station's habit."""
    pairs = station_pairs_haversine(spark, root, radius_km)
    both_ways = pairs.select(F.inline(F.array(
        F.struct(F.col("station_a").alias("station_id"), F.col("station_b").alias("near_id")),
        F.struct(F.col("station_b").alias("station_id"), F.col("station_a").alias("near_id")))))
    highs = cut_lineage(readings(spark, root, ["TMAX"]).select("station_id", "obs_date", "value"))
    # Each reading is sent to the stations near it, and summed up per station and day.
    nearby = (highs.select(F.col("station_id").alias("near_id"), "obs_date", "value").join(both_ways, "near_id")
              .groupBy("station_id", "obs_date").agg(F.count("*").alias("neighbours"), F.avg("value").alias("neighbour_mean")))
    compared = cut_lineage(highs.join(nearby, ["station_id", "obs_date"])
                           .withColumn("difference", F.col("value") - F.col("neighbour_mean")))
    bias = compared.groupBy("station_id").agg(F.avg("difference").alias("station_bias"))
    return compared.join(bias, "station_id").select(
        "station_id", "obs_date", "value", "neighbours", "neighbour_mean", "difference", "station_bias",
        (F.col("difference") - F.col("station_bias")).alias("excess"))


NEIGHBOUR_READING_CHECK_SQL = with_valid(f"""
, p AS ({STATION_PAIRS_HAVERSINE_SQL}),
n AS (SELECT station_a AS a, station_b AS b FROM p UNION ALL SELECT station_b, station_a FROM p),
t AS (SELECT station_id, obs_date, value FROM valid WHERE element = 'TMAX'),
d AS (SELECT x.station_id, x.obs_date, any_value(x.value) AS value, count(*) AS neighbours, avg(y.value) AS neighbour_mean
      FROM t x JOIN n ON n.a = x.station_id JOIN t y ON y.station_id = n.b AND y.obs_date = x.obs_date GROUP BY ALL),
b AS (SELECT station_id, avg(value - neighbour_mean) AS station_bias FROM d GROUP BY ALL)
SELECT d.*, value - neighbour_mean AS difference, station_bias, value - neighbour_mean - station_bias AS excess
FROM d JOIN b USING (station_id)
""")

EARLY, LATE = (2010, 2012), (2016, 2018)


def climate_analogues(spark: SparkSession, root: str) -> DataFrame:
    """For every station, the other one whose present climate is most like the one it is heading for.

    A climate is the mean high and low of each calendar month.  The change
    from the early to the late years is added to the late ones once more.
    """
    valid = readings(spark, root, ["TMAX", "TMIN"], range(EARLY[0], LATE[1] + 1))
    period = F.when(F.col("year").between(*EARLY), "early").when(F.col("year").between(*LATE), "late")
    means = (valid.withColumn("period", period).where("period is not null")
             .groupBy("station_id", "period", "element", F.month("obs_date").alias("month")).agg(F.avg("value").alias("mean")))
    # TMAX sorts before TMIN.
    climates = (means.groupBy("station_id", "period").agg(F.array_sort(F.collect_list(F.struct("element", "month", "mean"))).alias("m"))
                .where(F.size("m") == 24).select("station_id", "period", F.transform("m", lambda x: x["mean"]).alias("climate")))
    climates = cut_lineage(climates)
    late = climates.where("period = 'late'").select("station_id", F.col("climate").alias("late"))
    early = climates.where("period = 'early'").select("station_id", F.col("climate").alias("early"))
    change = vectors.subtract(F.col("late"), F.col("early"))
    heading = cut_lineage(late.join(early, "station_id").select(
        "station_id", vectors.add(F.col("late"), change).alias("projected"), "late"))
    found = nearest_neighbours(heading.select(F.col("station_id").alias("qid"), F.col("projected").alias("vector")),
                               late.select(F.col("station_id").alias("rid"), F.col("late").alias("vector")),
                               tolerance=1e-6, other_only=True)
    return heading.join(found.withColumnRenamed("qid", "station_id"), "station_id", "left").select(
        "station_id", "projected", vectors.distance(F.col("projected"), F.col("late")).alias("change_size"),
        F.col("rid").alias("analogue_id"), "distance")


CLIMATE_ANALOGUES_SQL = with_valid("""
, m AS (SELECT station_id, year >= 2016 AS late, element, month(obs_date) AS month, avg(value) AS mean FROM valid
        WHERE element IN ('TMAX', 'TMIN') AND (year BETWEEN 2010 AND 2012 OR year BETWEEN 2016 AND 2018) GROUP BY ALL),
c AS (SELECT station_id, late, list(mean ORDER BY element, month) AS c FROM m GROUP BY ALL HAVING count(*) = 24),
p AS (SELECT l.station_id, l.c AS now, list_transform(list_zip(l.c, e.c), lambda x: 2 * x[1] - x[2]) AS projected
      FROM c l JOIN c e ON e.station_id = l.station_id AND l.late AND NOT e.late),
d AS (SELECT p.station_id, c.station_id AS other, list_distance(p.projected, c.c) AS far
      FROM p JOIN c ON c.late AND c.station_id <> p.station_id),
b AS (SELECT station_id, min(far) AS distance FROM d GROUP BY ALL),
n AS (SELECT station_id, min(other) AS analogue_id, min(distance) AS distance FROM d JOIN b USING (station_id)
      WHERE far <= distance + 1e-6 GROUP BY ALL)
SELECT station_id, projected, list_distance(projected, now) AS change_size, analogue_id, distance FROM p LEFT JOIN n USING (station_id)
""")
