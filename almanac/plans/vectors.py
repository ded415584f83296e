"""Review of labelled vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import vectors as v
from almanac.operators.graph import cut_lineage
from almanac.operators.neighbours import nearest_neighbours
from almanac.tables import read_table

#: Distances closer than this count as equal.
SAME = 1e-9


def label_distances(embeddings: DataFrame) -> DataFrame:
    """For every vector, the distance to its own label's mean vector and the label whose mean is nearest.

    Vectors of different lengths never mix.  The means of one length (labels
    times elements, whatever the number of vectors) form one row, which each
    vector of that length is measured against in place.  Vectors that are
    NULL, empty or hold non-finite numbers keep their row without figures.
    """
    wide = F.col("embedding").cast("array<double>")
    rows = (embeddings
            .select("vec_id", "label", F.when(v.is_usable(wide), wide).alias("vector"))
            .withColumn("dim", F.when(F.col("vector").isNotNull(), F.size("vector"))))
    centres = (v.mean_vectors(rows.where("vector is not null and label is not null"), ["label", "dim"], "vector")
               .groupBy("dim").agg(F.collect_list(F.struct("label", "vector")).alias("centres")))
    # Most vectors have the same length, so the means are sent to the rows.
    measured = rows.join(F.broadcast(centres), "dim", "left").select(
        "vec_id", "label", "dim", "vector",
        F.get(F.filter("centres", lambda c: c["label"] == F.col("label")), F.lit(0))["vector"].alias("own"),
        F.transform("centres", lambda c: F.struct(c["label"].alias("label"),
                                                  v.distance(F.col("vector"), c["vector"]).alias("distance"))).alias("far"))
    nearest = measured.withColumn("nearest_distance", F.array_min(F.transform("far", lambda c: c["distance"])))
    ties = F.filter("far", lambda c: c["distance"] <= F.col("nearest_distance") + SAME)
    return nearest.select(
        "vec_id", "label", "vector", "dim", v.distance(F.col("vector"), F.col("own")).alias("own_distance"),
        F.array_min(F.transform(ties, lambda c: c["label"])).alias("nearest_label"), "nearest_distance",
        v.is_close(F.col("vector"), F.col("own")).alias("at_centre"))


def embedding_label_check(spark: SparkSession, root: str) -> DataFrame:
    """Vectors next to the mean of their own and of the nearest label, to review doubtful labels."""
    return label_distances(read_table(spark, root, "embeddings")).drop("vector")


EMBEDDING_LABEL_CHECK_SQL = """
WITH e AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
u AS (SELECT vec_id, label, v, len(v) AS dim FROM e
      WHERE len(v) > 0 AND len(list_filter(v, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
m AS (SELECT label, dim, i, avg(v[i]) AS x FROM (SELECT *, unnest(range(1, dim + 1)) AS i FROM u)
      WHERE label IS NOT NULL GROUP BY ALL),
c AS (SELECT label, dim, list(x ORDER BY i) AS centre FROM m GROUP BY ALL),
d AS (SELECT u.vec_id, c.label, c.centre, list_distance(u.v, c.centre) AS far FROM u JOIN c USING (dim)),
b AS (SELECT vec_id, min(far) AS nearest_distance FROM d GROUP BY vec_id),
n AS (SELECT vec_id, min(label) AS nearest_label, any_value(nearest_distance) AS nearest_distance
      FROM d JOIN b USING (vec_id) WHERE far <= nearest_distance + 1e-9 GROUP BY vec_id)
SELECT e.vec_id, e.label, CAST(u.dim AS INTEGER) AS dim, d.far AS own_distance, n.nearest_label, n.nearest_distance,
       list_bool_and(list_transform(list_zip(u.v, d.centre), lambda p: abs(p[1] - p[2]) <= 1e-8)) AS at_centre
FROM e LEFT JOIN u ON u.vec_id = e.vec_id LEFT JOIN d ON d.vec_id = e.vec_id AND d.label = e.label
LEFT JOIN n ON n.vec_id = e.vec_id
"""


def embedding_label_repair(spark: SparkSession, root: str) -> DataFrame:
    """Propose a label for every vector without one or with a doubtful one: that of the nearest trusted vector.

    A label is trusted if no other label's mean vector is nearer.
    """
    checked = cut_lineage(label_distances(read_table(spark, root, "embeddings")).where("vector is not null")
                          .select("vec_id", "label", "vector", F.coalesce(F.col("label") == F.col("nearest_label"), F.lit(False)).alias("trusted")))
    # A vector that is delivered twice is searched for once.
    doubtful = checked.where(~F.col("trusted")).withColumn("qid", F.concat_ws(":", "vec_id", F.xxhash64("vector")))
    trusted = checked.where("trusted").select(F.struct("vec_id", "label").alias("rid"), "vector")
    found = nearest_neighbours(doubtful.select("qid", "vector").dropDuplicates(["qid"]), trusted, SAME)
    return doubtful.join(found, "qid", "left").select(
        "vec_id", "label", F.col("rid.vec_id").alias("nearest_vec_id"), F.col("rid.label").alias("proposed_label"),
        "distance")


EMBEDDING_LABEL_REPAIR_SQL = f"""
WITH checked AS ({EMBEDDING_LABEL_CHECK_SQL}),
v AS (SELECT DISTINCT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
u AS (SELECT c.vec_id, c.label, c.dim, v.v, coalesce(c.label = c.nearest_label, false) AS trusted
      FROM checked c JOIN v USING (vec_id) WHERE c.dim IS NOT NULL),
d AS (SELECT q.vec_id, r.vec_id AS other, r.label AS proposed, list_distance(q.v, r.v) AS far
      FROM u q JOIN u r ON r.trusted AND r.dim = q.dim WHERE NOT q.trusted),
b AS (SELECT vec_id, min(far) AS distance FROM d GROUP BY vec_id),
n AS (SELECT vec_id, min(other) AS nearest_vec_id, arg_min(proposed, other) AS proposed_label, min(distance) AS distance
      FROM d JOIN b USING (vec_id) WHERE far <= distance + 1e-9 GROUP BY vec_id)
SELECT u.vec_id, u.label, nearest_vec_id, proposed_label, distance FROM u LEFT JOIN n USING (vec_id) WHERE NOT u.trusted
"""
