"""Health-survey models and statistics.

Survey rows come from ``ingest.survey_rows`` (fixed-width lines parsed with
the data dictionary).  Every model follows the same protocol: drop rows
without a label, split 80/20 by a seeded hash of ``record_no``, impute NULL
features with training means only, fit with MLlib and score on test rows.
"""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators import ml
from almanac.operators.stats import pearson, rank_auc, weighted_f1
from almanac.plans.ingest import SURVEY_TARGETS, survey_fields, survey_rows
from almanac.tables import read_table

# Answers used as single scores for fair-or-poor health.
AUC_SCORES = ["AGE", "INCOME2", "EXERANY2", "SMOKE100", "SLEPTIM1", "_BMI5"]
# Predictors of physical-health days in the linear model.
LINEAR_FEATURES = ["AGE", "INCOME2", "EXERANY2", "_BMI5", "SMOKE100", "SLEPTIM1"]


def _survey(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    layout = read_table(spark, root, "survey_layout")
    rows = survey_rows(read_table(spark, root, "health_survey"), layout)
    return rows, [name for name, _, _ in survey_fields(layout)]


def _features(fields: list[str]) -> list[str]:
    return [f for f in fields if f not in SURVEY_TARGETS]


def _poor_label(rows: DataFrame) -> DataFrame:
    g = F.col("GENHLTH")
    return rows.withColumn("poor", F.when(g.isin(4.0, 5.0), 1.0).when(g.isNotNull(), 0.0))


# ---------------------------------------------------------------------------
# Splits and encodings
# ---------------------------------------------------------------------------

def survey_train_test_split(spark: SparkSession, root: str, seed: int = ml.SPLIT_SEED,
                            train_fraction: float = 0.8) -> DataFrame:
    """Seeded 80/20 assignment of each record that depends only on its record_no and the seed."""
    survey = read_table(spark, root, "health_survey").select("record_no")
    return ml.hashed_split(survey, ["record_no"], seed, train_fraction)


def genhlth_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """General-health answers as indices by first appearance (record_no order) and one-hot vectors.

    The label lookup has one row per distinct answer; its size is read once
    to fix the vector length.
    """
    rows, _ = _survey(spark, root)
    lookup = genhlth_lookup(rows)
    size = lookup.count()
    coded = rows.select("record_no", F.col("GENHLTH").alias("label")).join(lookup, "label", "left")
    one_hot = F.when(F.col("label_index").isNotNull(),
                     F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                                 lambda i: F.when(i == F.col("label_index"), 1.0).otherwise(0.0))) \
        if size > 0 else F.lit(None).cast("array<double>")
    return coded.select("record_no", "label", "label_index", one_hot.alias("one_hot"))


def genhlth_lookup(rows: DataFrame) -> DataFrame:
    """(label, label_index): distinct answers numbered by their first record_no."""
    first = (rows.where(F.col("GENHLTH").isNotNull())
             .groupBy(F.col("GENHLTH").alias("label")).agg(F.min("record_no").alias("first")))
    return first.select("label", (F.row_number().over(Window.orderBy("first", "label")) - 1)
                        .cast("int").alias("label_index"))


def write_genhlth_lookup(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the label lookup table of ``genhlth_one_hot``."""
    rows, _ = _survey(spark, root)
    genhlth_lookup(rows).write.mode("overwrite").parquet(out_dir)
    return out_dir


# ---------------------------------------------------------------------------
# Correlations and single-answer scores
# ---------------------------------------------------------------------------

def survey_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of fields after filling NULLs with field means.

    Means and ranges come from one aggregate; the filled values are centred
    on those means (so large codes such as dates and sequence numbers do not
    cancel) and MLlib's correlation sums the products in one tree
    aggregate.  Only the field-by-field matrix reaches the driver.
    """
    from pyspark.ml.stat import Correlation

    rows, fields = _survey(spark, root)
    stats = rows.agg(*[F.avg(f).alias(f"m_{f}") for f in fields],
                     *[F.min(f).alias(f"lo_{f}") for f in fields],
                     *[F.max(f).alias(f"hi_{f}") for f in fields]).first()
    means = {f: (stats[f"m_{f}"] if stats[f"m_{f}"] is not None else 0.0) for f in fields}
    constant = {f: stats[f"lo_{f}"] is None or stats[f"lo_{f}"] == stats[f"hi_{f}"] for f in fields}
    centred = rows.select(*[(F.coalesce(F.col(f), F.lit(means[f])) - F.lit(means[f])).alias(f)
                            for f in fields])
    matrix = Correlation.corr(ml.assemble(centred, fields), "features").first()[0].toArray()
    out = []
    for i, a in enumerate(fields):
        for j, b in enumerate(fields):
            r = float(matrix[i, j])
            out.append((a, b, None if constant[a] or constant[b] or r != r else r))
    return spark.createDataFrame(out, "a string, b string, r double")


def survey_feature_ranking(spark: SparkSession, root: str, threshold: float = 0.2) -> DataFrame:
    """Fields ranked by the absolute correlation with GENHLTH (never the target itself)."""
    rows, fields = _survey(spark, root)
    others = [f for f in fields if f != "GENHLTH"]
    long = rows.select("GENHLTH", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("x")) for f in others])).alias("p"))
    long = long.select("p.feature", "p.x", F.col("GENHLTH").alias("y"))
    per = (long.groupBy("feature")
           .agg(F.count(F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), 1)).alias("pairs"),
                *pearson(F.col("x"), F.col("y"), "r")))
    ranked = per.withColumn("abs_r", F.abs("r")).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("abs_r").desc_nulls_last(), "feature")).cast("int"))
    return ranked.select("feature", "pairs", "r", "abs_r", "rank",
                         F.coalesce(F.col("abs_r") >= threshold, F.lit(False)).alias("strong"))


def survey_feature_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of single answers as scores for fair-or-poor health."""
    rows, _ = _survey(spark, root)
    labelled = _poor_label(rows).where(F.col("poor").isNotNull())
    long = labelled.select("poor", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("score")) for f in AUC_SCORES])).alias("p"))
    long = long.select("p.feature", "p.score", "poor").where(F.col("score").isNotNull())
    return rank_auc(long, "poor", "score", ["feature"]).select("feature", "positives", "negatives", "auc")


# ---------------------------------------------------------------------------
# Regression models
# ---------------------------------------------------------------------------

def health_model_report(spark: SparkSession, root: str, seed: int = ml.SPLIT_SEED) -> DataFrame:
    """Regression tree per health target: held-out RMSE and R squared, and the strongest driver."""
    rows, fields = _survey(spark, root)
    # Four models read the same parsed rows; parse them once for this job.
    rows = rows.persist()
    features = _features(fields)
    out = []
    for target in SURVEY_TARGETS:
        train, test = ml.prepared_split(rows, target, features, ["record_no"], seed)
        train = train.cache()
        model = DecisionTreeRegressor(labelCol=target, maxDepth=5, seed=seed).fit(train)
        m = ml.regression_metrics(model.transform(test), target).first()
        top = ml.importances(model, features)[0][0]
        out.append((target, train.count(), int(m["n"]), m["rmse"], m["r2"], top))
        train.unpersist()
    rows.unpersist()
    return spark.createDataFrame(out, "target string, train_rows long, test_rows long, rmse double, "
                                      "r2 double, top_feature string")


def health_gbt_regression(spark: SparkSession, root: str, seed: int = ml.SPLIT_SEED) -> DataFrame:
    """Boosted regression trees (10 rounds, depth 5) for general health, scored on held-out rows."""
    rows, fields = _survey(spark, root)
    features = _features(fields)
    train, test = ml.prepared_split(rows, "GENHLTH", features, ["record_no"], seed)
    train = train.cache()
    model = GBTRegressor(labelCol="GENHLTH", maxIter=10, maxDepth=5, lossType="squared",
                         seed=seed).fit(train)
    m = ml.regression_metrics(model.transform(test), "GENHLTH").first()
    out = [("GENHLTH", train.count(), int(m["n"]), m["rmse"], m["r2"])]
    train.unpersist()
    return spark.createDataFrame(out, "target string, train_rows long, test_rows long, rmse double, r2 double")


def health_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares model of physical-health days on six answers, over complete rows."""
    rows, _ = _survey(spark, root)
    fit = ml.least_squares(rows, "PHYSHLTH", LINEAR_FEATURES)
    coef = fit["coefficients"]
    terms = [("intercept", fit["intercept"])] + [
        (f, None if coef is None else coef[i]) for i, f in enumerate(LINEAR_FEATURES)]
    out = [(t, c, fit["rows"], fit["r2"]) for t, c in terms]
    return spark.createDataFrame(out, "term string, coefficient double, rows long, r2 double")


# ---------------------------------------------------------------------------
# Classifiers
# ---------------------------------------------------------------------------

def _classifier_scores(rows: DataFrame, label: str, features: list[str], estimator,
                       score_index: int | None = 1, seed: int = ml.SPLIT_SEED):
    train, test = ml.prepared_split(rows, label, features, ["record_no"], seed)
    train = train.cache()
    model = estimator.fit(train)
    pred = model.transform(test)
    if score_index is not None:
        # Class probability where the model has one (leaf counts are not
        # comparable across leaves); otherwise the signed margin.
        source = "probability" if "probability" in pred.columns else "rawPrediction"
        pred = pred.withColumn("score", vector_to_array(source)[score_index])
    return train, test, pred


def genhlth_forest_classifier(spark: SparkSession, root: str, seed: int = ml.SPLIT_SEED) -> DataFrame:
    """Random forest (20 trees, depth 5) over the general-health classes, scored by weighted F1."""
    rows, fields = _survey(spark, root)
    features = _features(fields)
    est = RandomForestClassifier(labelCol="GENHLTH", numTrees=20, maxDepth=5, seed=seed)
    train, test, pred = _classifier_scores(rows, "GENHLTH", features, est, None, seed)
    scores = weighted_f1(pred, "GENHLTH", "prediction").first()
    majority = (train.groupBy("GENHLTH").count()
                .orderBy(F.col("count").desc(), "GENHLTH").first()["GENHLTH"])
    test_rows = scores["pairs"]
    share = test.where(F.col("GENHLTH") == majority).count() / test_rows if test_rows else None
    out = [(train.count(), int(test_rows), scores["weighted_f1"], scores["accuracy"], share)]
    train.unpersist()
    return spark.createDataFrame(out, "train_rows long, test_rows long, weighted_f1 double, "
                                      "accuracy double, majority_share double")


def _poor_health(spark: SparkSession, root: str, estimator, with_f1: bool = True) -> DataFrame:
    rows, fields = _survey(spark, root)
    labelled = _poor_label(rows).persist()
    train, test, pred = _classifier_scores(labelled, "poor", _features(fields), estimator)
    # The test predictions feed three metrics; score them once.
    pred = pred.select("poor", "prediction", "score").persist()
    auc = ml.binary_auc(pred, "poor", "score")
    positives = pred.where(F.col("poor") == 1).count()
    scores = weighted_f1(pred, "poor", "prediction").first()
    row = [train.count(), int(scores["pairs"] or 0), positives]
    for frame in (train, pred, labelled):
        frame.unpersist()
    if with_f1:
        return spark.createDataFrame([(*row, scores["weighted_f1"], auc)],
                                     "train_rows long, test_rows long, positives long, "
                                     "weighted_f1 double, auc double")
    return spark.createDataFrame([(*row, auc)], "train_rows long, test_rows long, positives long, auc double")


def poor_health_gbt_classifier(spark: SparkSession, root: str, seed: int = ml.SPLIT_SEED) -> DataFrame:
    """Boosted trees (20 rounds, depth 5) for fair-or-poor health, scored by AUC."""
    est = GBTClassifier(labelCol="poor", maxIter=20, maxDepth=5, seed=seed)
    return _poor_health(spark, root, est, with_f1=False)


def poor_health_tree_classifier(spark: SparkSession, root: str, seed: int = ml.SPLIT_SEED) -> DataFrame:
    """One decision tree (depth 5) for fair-or-poor health, with weighted F1 and AUC."""
    est = DecisionTreeClassifier(labelCol="poor", maxDepth=5, seed=seed)
    return _poor_health(spark, root, est)


def poor_health_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Unregularised logistic regression for fair-or-poor health, with weighted F1 and AUC."""
    est = LogisticRegression(labelCol="poor", regParam=0.0, maxIter=100, standardization=True)
    return _poor_health(spark, root, est)


def poor_health_svm(spark: SparkSession, root: str) -> DataFrame:
    """Linear support vector machine for fair-or-poor health; the score is the signed margin."""
    est = LinearSVC(labelCol="poor", maxIter=100, regParam=0.0, standardization=True)
    return _poor_health(spark, root, est)


# ---------------------------------------------------------------------------
# Distribution fits
# ---------------------------------------------------------------------------

def fit_multinomial(df: DataFrame, col: str, categories, by=(), n: int = 1) -> DataFrame:
    """Multinomial fit per group: p of each category = count / (rows * n), mean n*p, variance n*p*(1-p).

    Counts per category come from one grouped aggregate of conditional
    counts, then one row per category (zero counts included) is produced.
    """
    cats = list(categories)
    counted = df.where(F.col(col).isin(cats))
    agg = counted.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                   *[F.count(F.when(F.col(col) == c, 1)).alias(f"n{i}")
                                     for i, c in enumerate(cats)])
    long = agg.select(*by, "rows", F.explode(F.array(*[
        F.struct(F.lit(c).cast("int").alias("category"), F.col(f"n{i}").alias("count"))
        for i, c in enumerate(cats)])).alias("c"))
    p = F.col("c.count") / (F.col("rows") * n)
    return long.select(*by, F.col("c.category").alias("category"), "rows", F.col("c.count").alias("count"),
                       p.alias("p"), (n * p).alias("mean"), (n * p * (1 - p)).alias("variance"))


def fit_genhlth_multinomial(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each general-health answer (1-5) per state; NULL state is its own group."""
    rows, _ = _survey(spark, root)
    return fit_multinomial(rows, "GENHLTH", [1, 2, 3, 4, 5], ["_STATE"])


#: Synthetic answers are made in pieces of so many, spread over tasks.
ANSWERS_PER_PIECE = 10_000


def synthesize_answers(fit: DataFrame, group: str, seed: int) -> DataFrame:
    """As many drawn answers per group as a multinomial ``fit`` counted, as (group, respondent, category).

    A draw depends only on the seed, the group and the respondent's number.
    It picks a place among the counted answers, ordered by category, so each
    category comes with exactly its fitted chance.
    """
    counts = F.array_sort(F.collect_list(F.struct("category", "count")))
    groups = fit.groupBy(group).agg(F.first("rows").alias("rows"), counts.alias("counts"))
    pieces = groups.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("rows") - 1, F.lit(ANSWERS_PER_PIECE))))
    spread = int(fit.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = pieces.repartition(spread, group, "start").withColumn("respondent", F.explode(F.sequence(
        F.col("start") + 1, F.least(F.col("rows"), F.col("start") + ANSWERS_PER_PIECE))))
    place = F.floor(ml.unit_hash(seed, group, "respondent") * F.col("rows"))
    # Walk the categories, taking each one's count off the place until it falls below zero.
    start = F.struct(place.alias("left"), F.lit(None).cast("int").alias("category"))
    drawn = F.aggregate("counts", start, lambda at, c: F.struct(
        (at["left"] - c["count"]).alias("left"),
        F.coalesce(at["category"], F.when(at["left"] < c["count"], c["category"])).alias("category")))
    return numbered.select(group, "respondent", drawn["category"].alias("category"))


def synthesize_health_answers(spark: SparkSession, root: str, seed: int = 2024) -> DataFrame:
    """Synthetic general-health answers, as many in every state as the survey has."""
    return synthesize_answers(fit_genhlth_multinomial(spark, root), "_STATE", seed)


# ---------------------------------------------------------------------------
# Weighted prevalence
# ---------------------------------------------------------------------------

#: Questions where 1 is yes and 2 is no; general health counts as yes when fair (4) or poor (5).
YES_NO = ["HLTHPLN1", "MEDCOST", "EXERANY2", "SMOKE100", "ASTHMA3", "CVDINFR4"]


def state_health_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Share of yes answers to each health question per state, by the respondents' weights and plainly.

    ``effective_answers`` is the number of equally weighted answers that would
    tell as much.
    """
    rows, fields = _survey(spark, root)
    # A field that the dictionary of this delivery lacks has no answers.
    rows = rows.withColumns({f: F.lit(None).cast("double") for f in ["_STATE", "_LLCPWT", "GENHLTH", *YES_NO] if f not in fields})
    said = [F.struct(F.lit(q).alias("question"), F.when(F.col(q) == 1, 1.0).when(F.col(q) == 2, 0.0).alias("yes")) for q in YES_NO]
    health = F.when(F.col("GENHLTH").isin(4, 5), 1.0).when(F.col("GENHLTH").isin(1, 2, 3), 0.0)
    said.append(F.struct(F.lit("GENHLTH").alias("question"), health.alias("yes")))
    answers = (rows.where(F.col("_STATE").isNotNull() & (F.col("_LLCPWT") > 0))
               .select("_STATE", F.col("_LLCPWT").alias("w"), F.inline(F.array(*said))).where("yes is not null"))
    total = F.sum("w")
    return answers.groupBy("_STATE", "question").agg(
        F.count("*").alias("answers"), (F.sum(F.col("w") * F.col("yes")) / total).alias("prevalence"),
        F.avg("yes").alias("plain_share"), (total * total / F.sum(F.col("w") * F.col("w"))).alias("effective_answers"))


STATE_HEALTH_PREVALENCE_SQL = """
WITH f AS (SELECT name, col, len FROM survey_layout WHERE name IS NOT NULL),
v AS (SELECT record_no, name, try_cast(CASE WHEN length(record) >= col + len - 1 AND NOT contains(substr(record, col, len), ' ')
                                       THEN substr(record, col, len) END AS DOUBLE) AS x
      FROM health_survey, f),
r AS (SELECT record_no, max(x) FILTER (name = '_STATE') AS state, max(x) FILTER (name = '_LLCPWT') AS w FROM v GROUP BY ALL),
a AS (SELECT state, w, name, CASE WHEN name = 'GENHLTH' THEN CASE WHEN x IN (4, 5) THEN 1.0 WHEN x IN (1, 2, 3) THEN 0.0 END
                                  ELSE CASE x WHEN 1 THEN 1.0 WHEN 2 THEN 0.0 END END AS yes
      FROM v JOIN r USING (record_no)
      WHERE name IN ('HLTHPLN1', 'MEDCOST', 'EXERANY2', 'SMOKE100', 'ASTHMA3', 'CVDINFR4', 'GENHLTH') AND state IS NOT NULL AND w > 0)
SELECT state AS _STATE, name AS question, count(*) AS answers, sum(w * yes) / sum(w) AS prevalence, avg(yes) AS plain_share,
       sum(w) ^ 2 / sum(w * w) AS effective_answers
FROM a WHERE yes IS NOT NULL GROUP BY state, name
"""
