"""Credit decisions: profiling of the applications, a binned modelling
table, a reproducible hold-out, four classifiers and their evaluation.

Models are MLlib estimators trained on Spark; only fitted parameters and
bounded summaries (column ranges, scaling constants) reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricforge.functions.columns import pearson
from metricforge.operators.evaluation import confusion_counts, rates_from_counts, roc_auc as auc_of
from metricforge.operators.features import (
    assemble, complete_rows, fit_standardizer, hash_split, right_closed_bins, standardize,
)
from metricforge.operators.indexing import dense_index
from metricforge.operators.linear import centered, gram_sums
from metricforge.operators.profiling import kernel_density
from metricforge.session import job_folder
from metricforge.sources.tables import load

ID_COLUMNS = ["order_id", "client_id", "order_date", "cost_all"]
BINNED = ["age", "month_income", "active_cred_day_overdue", "first_days_quant"]
DROPPED = ["active_cred_max_overdue", "loan_cost_all"]
LABEL = "expert"
FEATURE_COLUMNS = ["gender", "region", "closed_creds", "closed_cred_sum", "active_cred_sum",
                   "active_cred_sum_overdue", "first_loan", "ratio", "age_bin", "month_income_bin",
                   "active_cred_day_overdue_bin", "first_days_quant_bin"]
SEED = 42
TEST_SHARE = 0.25


def _apps(spark, folder):
    return load(spark, folder, "applications")


def _complete(spark, folder) -> DataFrame:
    """Applications without the id columns, rows with no missing measure."""
    return complete_rows(_apps(spark, folder), ID_COLUMNS, key="order_id")


def _with_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("ratio", F.when(F.col("loan_cost_all") != 0, F.col("first_loan") / F.col("loan_cost_all")))


def features_table(complete: DataFrame) -> DataFrame:
    df = right_closed_bins(_with_ratio(complete), BINNED)
    return df.select("order_id", *FEATURE_COLUMNS, LABEL)


def credit_features(spark: SparkSession, folder: str) -> DataFrame:
    """Complete applications with the loan ratio, two collinear or leaking
    columns dropped and four measures binned into five equal-width codes."""
    return features_table(_complete(spark, folder))


def credit_holdout_split(spark: SparkSession, folder: str, test_share: float = TEST_SHARE,
                         seed: int = SEED) -> DataFrame:
    """Seeded 75/25 split of complete applications by a hash of order_id."""
    return _complete(spark, folder).select("order_id", hash_split(["order_id"], seed, test_share).alias("split"))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the applications: type, rows, non-null and distinct
    counts, numeric or text minimum and maximum (NaN counts as NULL).

    The table is turned into (column, value) rows and counted per distinct
    value with map-side combining; a second aggregate per column gives the
    profile, so no per-column distinct set is held in one buffer."""
    df = _apps(spark, folder)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    numeric = {c for c, t in types.items() if t in ("bigint", "int", "double", "float", "smallint", "tinyint")}
    tall = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (finite_nan_null(c) if c in numeric else F.lit(None).cast("double")).alias("num"),
                 (F.col(c).cast("string") if c not in numeric else F.lit(None).cast("string")).alias("txt"))
        for c in df.columns])).alias("v")).select("v.*")
    per_value = tall.groupBy("column_name", "num", "txt").agg(F.count("*").alias("n"))
    present = F.col("num").isNotNull() | F.col("txt").isNotNull()
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(present, F.col("n")).otherwise(0)).alias("non_null"),
        F.count_if(present).alias("distinct_values"), F.min("num").alias("min_num"), F.max("num").alias("max_num"),
        F.min("txt").alias("min_text"), F.max("txt").alias("max_text"))
    type_df = spark.createDataFrame(list(types.items()), "column_name string, data_type string")
    return prof.join(type_df, "column_name").select(
        "column_name", "data_type", F.col("rows").cast("long"), F.col("non_null").cast("long"), "distinct_values",
        "min_num", "max_num", "min_text", "max_text")


def finite_nan_null(c: str):
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """NULL (or NaN) count and percentage (one decimal) per column that has any."""
    df = _apps(spark, folder)
    miss = []
    for f in df.schema.fields:
        c = F.col(f.name)
        cond = c.isNull() | F.isnan(c) if f.dataType.simpleString() in ("double", "float") else c.isNull()
        miss.append(F.count_if(cond).alias(f.name))
    wide = df.agg(F.count("*").alias("_rows"), *miss)
    tall = wide.unpivot("_rows", df.columns, "column_name", "missing")
    return tall.where(F.col("missing") > 0).select(
        "column_name", "missing", F.bround(F.lit(100.0) * F.col("missing") / F.col("_rows"), 1).alias("pct"))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each credit decision among complete applications (3 decimals)."""
    c = _complete(spark, folder).groupBy(LABEL).agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return c.select(LABEL, "rows", F.bround(F.lit(100.0) * F.col("rows") / total, 3).alias("pct"))


def label_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of credit decisions by gender among complete applications."""
    return _complete(spark, folder).groupBy(LABEL, "gender").agg(F.count("*").alias("rows"))


def credit_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of credit measures over
    complete rows (NULL for constant columns).  One distributed pass sums
    the cross products; the (columns x columns) matrix is finished on the
    driver."""
    df = _complete(spark, folder).drop("order_id")
    cols = df.columns
    g = gram_sums(df, cols, cols[:1])
    n, _, _, sxx, _ = centered(g)
    d = np.sqrt(np.clip(np.diag(sxx), 0, None))
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ok = d[i] > 0 and d[j] > 0 and sxx[i, i] > 1e-12 * max(1.0, abs(g["xx"][i, i])) \
                and sxx[j, j] > 1e-12 * max(1.0, abs(g["xx"][j, j]))
            r = float(min(1.0, max(-1.0, sxx[i, j] / (d[i] * d[j])))) if ok else None
            rows.append((a, b, r))
    return spark.createDataFrame(rows, "col_a string, col_b string, r double")


def credit_target_correlations(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """The ``k`` measures most negatively and most positively correlated with
    the decision (the decision itself excluded)."""
    df = _with_ratio(_complete(spark, folder)).drop("order_id", *DROPPED)
    cols = [c for c in df.columns if c != LABEL]
    wide = df.agg(*[pearson(c, LABEL).alias(c) for c in cols])
    tall = wide.unpivot([], cols, "column_name", "r").where(F.col("r").isNotNull())
    low = F.row_number().over(Window.orderBy(F.col("r").asc(), "column_name"))
    high = F.row_number().over(Window.orderBy(F.col("r").desc(), "column_name"))
    ranked = tall.select("column_name", "r", low.alias("lo"), high.alias("hi"))
    return (ranked.where(F.col("lo") <= k).select(F.lit("lowest").alias("side"), F.col("lo").alias("rank"),
                                                   "column_name", "r")
            .unionByName(ranked.where(F.col("hi") <= k).select(F.lit("highest").alias("side"),
                                                                F.col("hi").alias("rank"), "column_name", "r")))


def feature_density(spark: SparkSession, folder: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density (Scott-style bandwidth) of four applicant
    measures per decision class, on a 100-point grid shared by the classes."""
    df = _complete(spark, folder)
    tall = df.select(F.col(LABEL).alias("expert"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in BINNED])).alias("f")
    ).select("f.feature", "expert", "f.v")
    return kernel_density(tall, ["feature"], ["expert"], "v", points).select(
        "feature", "expert", "point", "x", "density")


# --------------------------------------------------------------------------- models

def modelling_split(spark: SparkSession, folder: str, seed: int = SEED):
    """Standardised train and test tables with a feature vector.

    Scaling constants are fitted on training rows only.  A missing loan ratio
    (no loan cost) becomes 0 after scaling, i.e. the training mean."""
    feats = features_table(_complete(spark, folder)).withColumn(
        "split", hash_split(["order_id"], seed, TEST_SHARE))
    train = feats.where(F.col("split") == "train")
    stats = fit_standardizer(train, FEATURE_COLUMNS)
    scaled = standardize(feats, stats).fillna(0.0, subset=["ratio"])
    scaled = assemble(scaled, FEATURE_COLUMNS).withColumn("label", F.col(LABEL).cast("double")).checkpoint()
    return scaled.where(F.col("split") == "train"), scaled.where(F.col("split") == "test")


def _scored(pred: DataFrame, score, prediction=None) -> DataFrame:
    prediction = prediction if prediction is not None else F.when(score >= 0.5, 1.0).otherwise(0.0)
    return pred.select("order_id", F.col(LABEL).alias("expert"), score.alias("score"), prediction.alias("prediction"))


def _prob1():
    return vector_to_array(F.col("probability"))[1]


def fit_logistic(train: DataFrame):
    """L2 logistic regression with C = 1: MLlib's mean loss with
    regParam = 1 / n has the same minimiser; the intercept is not penalised."""
    n = train.count()
    return LogisticRegression(regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
                              maxIter=500, tol=1e-12).fit(train)


def fit_boosted(train: DataFrame, seed: int = SEED):
    """100 depth-3 trees on the log-loss with learning rate 0.1."""
    return GBTClassifier(maxIter=100, maxDepth=3, stepSize=0.1, seed=seed, lossType="logistic").fit(train)


def fit_forest(train: DataFrame, seed: int = SEED, depth: int = 9, min_split: int = 8, impurity: str = "gini"):
    """100 bootstrap trees; a node needs ``min_split`` rows to split, which
    MLlib expresses as children of at least ``ceil(min_split / 2)`` rows."""
    return RandomForestClassifier(numTrees=100, maxDepth=depth, impurity=impurity,
                                  minInstancesPerNode=max(1, math.ceil(min_split / 2)),
                                  featureSubsetStrategy="sqrt", bootstrap=True, seed=seed).fit(train)


# Rows projected at once: each becomes hundreds of doubles, held several times over.
PROJECTED_ROWS = 500


class FourierSvm:
    """RBF-kernel support-vector classifier through random Fourier features
    (Rahimi and Recht, 2007) and a linear SVM with C = 1.

    z(x) = sqrt(2 / D) cos(W x + b), W ~ N(0, 2 gamma), b ~ U(0, 2 pi)
    approximates exp(-gamma ||x - x'||^2); the projection runs per Arrow
    batch inside tasks.
    """

    def __init__(self, components: int = 400, seed: int = SEED):
        self.components, self.seed = components, seed

    def fit(self, train: DataFrame):
        p = len(FEATURE_COLUMNS)
        arr = vector_to_array(F.col("features"))
        stats = train.select(F.explode(arr).alias("x")).agg(F.var_pop("x").alias("v")).first()
        gamma = 1.0 / (p * (stats["v"] or 1.0))
        rng = np.random.default_rng(self.seed)
        self.w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(p, self.components))
        self.b = rng.uniform(0.0, 2.0 * math.pi, size=self.components)
        n = train.count()
        projected = self.project(train).checkpoint()
        self.svm = LinearSVC(regParam=1.0 / max(n, 1), maxIter=200, tol=1e-7, standardization=False) \
            .fit(projected)
        return self

    def save(self, spark: SparkSession, path: str) -> None:
        """Keep the linear model and the random projection that feeds it."""
        self.svm.write().overwrite().save(f"{path}/linear_svc")
        spark.createDataFrame([(self.w.ravel().tolist(), list(self.w.shape), self.b.tolist())],
                              "w array<double>, shape array<int>, b array<double>") \
            .write.mode("overwrite").parquet(f"{path}/projection")

    def project(self, df: DataFrame) -> DataFrame:
        w, b, d = self.w, self.b, self.components
        keep = [c for c in df.columns if c != "features"]
        base = df.select(*keep, vector_to_array(F.col("features")).alias("_x"))
        schema = T.StructType(base.schema.fields + [T.StructField("_z", T.ArrayType(T.DoubleType()))])

        def rff(batches):
            for pdf in batches:
                for start in range(0, len(pdf), PROJECTED_ROWS):
                    part = pdf.iloc[start:start + PROJECTED_ROWS]
                    z = math.sqrt(2.0 / d) * np.cos(np.vstack(part["_x"].to_numpy()) @ w + b)
                    yield part.assign(_z=list(z))

        out = base.mapInPandas(rff, schema)
        return out.withColumn("features", array_to_vector("_z")).drop("_x", "_z")

    def transform(self, df: DataFrame) -> DataFrame:
        return self.svm.transform(self.project(df))


def _logistic_scores(train, test):
    return _scored(fit_logistic(train).transform(test), _prob1())


def _boosted_scores(train, test, seed=SEED):
    pred = fit_boosted(train, seed).transform(test)
    return _scored(pred, _prob1(), F.col("prediction"))


def _svm_scores(train, test, seed=SEED):
    pred = FourierSvm(seed=seed).fit(train).transform(test)
    margin = vector_to_array(F.col("rawPrediction"))[1]
    return _scored(pred, margin, F.when(margin > 0, 1.0).otherwise(0.0))


def _forest_scores(train, test, seed=SEED):
    return _scored(fit_forest(train, seed).transform(test), _prob1())


def credit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """L2-regularised logistic regression scored on the hold-out."""
    return _logistic_scores(*modelling_split(spark, folder))


def credit_boosted_trees(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Gradient-boosted trees scored on the hold-out."""
    return _boosted_scores(*modelling_split(spark, folder), seed=seed)


def credit_kernel_svm(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Radial-kernel support-vector classifier, ranked by margin on the hold-out."""
    return _svm_scores(*modelling_split(spark, folder), seed=seed)


def credit_forest(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Random forest classifier scored on the hold-out."""
    return _forest_scores(*modelling_split(spark, folder), seed=seed)


def credit_scoring(spark: SparkSession, folder: str, seed: int = SEED, model_path: str | None = None) -> DataFrame:
    """Four classifiers trained on one shared hold-out, compared by confusion
    counts, accuracy, F1 of the declined class and ROC AUC.  The fitted
    logistic, boosted and forest models are saved for scoring."""
    train, test = modelling_split(spark, folder, seed)
    path = model_path or job_folder(spark, "models/credit")
    lr, gbt, rf = fit_logistic(train), fit_boosted(train, seed), fit_forest(train, seed)
    for name, m in (("logistic", lr), ("boosted_trees", gbt), ("forest", rf)):
        m.write().overwrite().save(f"{path}/{name}")
    svm = FourierSvm(seed=seed).fit(train)
    svm.save(spark, f"{path}/kernel_svm")
    margin = vector_to_array(F.col("rawPrediction"))[1]
    scored = {
        "logistic": _scored(lr.transform(test), _prob1()),
        "boosted_trees": _scored(gbt.transform(test), _prob1(), F.col("prediction")),
        "kernel_svm": _scored(svm.transform(test), margin, F.when(margin > 0, 1.0).otherwise(0.0)),
        "forest": _scored(rf.transform(test), _prob1()),
    }
    out = None
    for name, s in scored.items():
        s = s.withColumnRenamed("expert", "label").checkpoint()
        c = confusion_counts(s).select(F.lit(name).alias("model"), "tn", "fp", "fn", "tp",
                                       *[x for x in rates_from_counts()])
        a = auc_of(s).select("auc")
        row = c.withColumn("_k", F.lit(1)).join(a.withColumn("_k", F.lit(1)), "_k").drop("_k")
        row = row.select("model", "tn", "fp", "fn", "tp", "accuracy", "f1", "auc")
        out = row if out is None else out.unionByName(row)
    return out


def forest_nodes(model, spark: SparkSession, path: str) -> list[dict[str, np.ndarray]]:
    """The nodes of a fitted forest of limited depth, by tree: rows, share of
    class 1, split feature, threshold and both children (-1 in leaves).

    The model is saved to ``path``, where its table of nodes is read."""
    model.write().save(path)
    node = F.col("nodeData")
    stats = node["impurityStats"]
    nodes = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), node["id"].alias("id"), node["rawCount"].alias("rows"),
        (stats[1] / (stats[0] + stats[1])).alias("share"), node["split"]["featureIndex"].alias("feature"),
        F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
        node["leftChild"].alias("left"), node["rightChild"].alias("right")).toPandas()
    return [{c: g[c].to_numpy() for c in g.columns} for _, g in nodes.fillna(0).sort_values("id").groupby("tree")]


def stopped_votes(x: np.ndarray, trees: list[dict[str, np.ndarray]], min_splits: list[int],
                  depths: list[int]) -> np.ndarray:
    """Mean class-1 share [min_split, depth, row] of the nodes that rows reach
    if nodes at that depth, or with fewer rows than ``min_split``, don't split."""
    rows, limit = np.arange(len(x)), np.array(depths)[:, None]
    votes = np.zeros((len(min_splits), len(depths), len(x)))
    for t in trees:
        way = [np.zeros(len(x), np.int64)]
        for _ in range(max(depths)):
            at = way[-1]
            below = np.where(x[rows, t["feature"][at]] <= t["threshold"][at], t["left"][at], t["right"][at])
            way.append(np.where(t["left"][at] >= 0, below, at))
        way = np.array(way)
        share, size = t["share"][way], t["rows"][way[:-1]]
        for i, m in enumerate(min_splits):
            votes[i] += share[np.minimum(limit, (size >= m).sum(axis=0)), rows]
    return votes / len(trees)


def credit_forest_grid_search(spark: SparkSession, folder: str, seed: int = SEED,
                              min_splits=range(2, 10), depths=range(2, 10),
                              criteria=("gini", "entropy")) -> DataFrame:
    """Random-forest settings compared by three-fold cross-validated accuracy
    on the training rows; folds are stratified by the decision.

    Trees grow from the top, so a forest of the greatest depth holds those of
    every setting: one fit per criterion and fold serves them all, and each
    setting stops at its own depth and node size.
    """
    min_splits, depths = list(min_splits), list(depths)
    train, _ = modelling_split(spark, folder, seed)
    ordered = train.withColumn("_h", F.xxhash64(F.lit(seed), F.col("order_id")))
    ordered = ordered.repartitionByRange("_h").sortWithinPartitions("_h")
    folded = dense_index(ordered, LABEL, "_i").withColumn("fold", (F.col("_i") % 3).cast("int")).drop("_i", "_h")
    folded = folded.checkpoint()
    path = job_folder(spark, "models/credit-grid", fresh=True)

    def accuracy(criterion: str, fold: int) -> pd.DataFrame:
        model = RandomForestClassifier(numTrees=100, featureSubsetStrategy="sqrt", bootstrap=True, seed=seed,
                                       maxDepth=max(depths), impurity=criterion).fit(folded.where(F.col("fold") != fold))
        trees = spark.sparkContext.broadcast(forest_nodes(model, spark, f"{path}/{criterion}-{fold}"))

        def score(batches):
            for pdf in batches:
                if len(pdf):
                    votes = stopped_votes(np.vstack(pdf["x"].to_numpy()), trees.value, min_splits, depths)
                    right = ((votes > 0.5) == (pdf["label"].to_numpy() == 1)).sum(axis=2)
                    yield pd.DataFrame([(m, d, right[i, j], len(pdf)) for i, m in enumerate(min_splits)
                                        for j, d in enumerate(depths)], columns=["min_split", "max_depth", "hits", "n"])

        held = folded.where(F.col("fold") == fold).select(vector_to_array("features").alias("x"), "label")
        hits = held.mapInPandas(score, "min_split int, max_depth int, hits long, n long")
        return hits.groupBy("min_split", "max_depth", F.lit(criterion).alias("criterion")).agg(
            (F.sum("hits") / F.sum("n")).alias("accuracy")).toPandas()

    # one row per setting and fold
    every = pd.concat([accuracy(c, fold) for c in criteria for fold in range(3)])
    out = every.groupby(["min_split", "max_depth", "criterion"])["accuracy"].mean().rename("mean_accuracy").reset_index()
    rank = out.assign(worse=-out["mean_accuracy"], other=out["criterion"] != "gini")
    out["best"] = out.index == rank.sort_values(["worse", "max_depth", "min_split", "other"]).index[0]
    return spark.createDataFrame(out, "min_split int, max_depth int, criterion string, mean_accuracy double, "
                                      "best boolean")
