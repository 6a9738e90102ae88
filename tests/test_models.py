"""Models against closed forms, brute force and the held-out quality bars."""

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from metricforge.plans import credit


def test_holdout_split_is_stable(spark, sf001):
    a = credit.credit_holdout_split(spark, sf001)
    b = credit.credit_holdout_split(spark, sf001).withColumnRenamed("split", "s2")
    assert a.join(b, "order_id").where("split <> s2").count() == 0
    other_seed = credit.credit_holdout_split(spark, sf001, seed=7).withColumnRenamed("split", "s3")
    assert a.join(other_seed, "order_id").where("split <> s3").count() > 0


def test_credit_models_clear_quality_bar(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    out = credit.credit_scoring(spark, folder).toPandas()
    test = credit.credit_holdout_split(spark, folder).where("split = 'test'").count()
    labels = credit._complete(spark, folder).join(
        credit.credit_holdout_split(spark, folder).where("split = 'test'"), "order_id")
    majority = labels.groupBy("expert").count().agg(F.max("count")).first()[0] / test
    assert len(out) == 4
    for _, r in out.iterrows():
        assert r.tn + r.fp + r.fn + r.tp == test
        assert r.auc >= 0.8, r.model
        assert r.accuracy >= majority, r.model


def test_logistic_matches_newton_minimiser(spark, sf001):
    train, test = credit.modelling_split(spark, sf001)
    tr = train.select("order_id", "label", *credit.FEATURE_COLUMNS).toPandas()
    te = test.select("order_id", *credit.FEATURE_COLUMNS).toPandas().sort_values("order_id")
    x = np.hstack([np.ones((len(tr), 1)), tr[credit.FEATURE_COLUMNS].to_numpy(float)])
    y = tr["label"].to_numpy(float)
    w = np.zeros(x.shape[1])
    penalty = np.eye(x.shape[1])
    penalty[0, 0] = 0.0  # the intercept is not penalised
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) + penalty @ w
        hess = x.T @ (x * (p * (1 - p))[:, None]) + penalty
        w -= np.linalg.solve(hess, grad)
    xt = np.hstack([np.ones((len(te), 1)), te[credit.FEATURE_COLUMNS].to_numpy(float)])
    exact = 1 / (1 + np.exp(-xt @ w))
    got = credit.credit_logistic(spark, sf001).toPandas().sort_values("order_id")
    assert np.max(np.abs(got["score"].to_numpy() - exact)) < 1e-4


def test_holdout_share_and_label_balance(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    split = credit.credit_holdout_split(spark, folder)
    labels = credit._complete(spark, folder).select("order_id", "expert").join(split, "order_id").toPandas()
    share = (labels.split == "test").mean()
    assert abs(share - 0.25) <= 0.02
    by = labels.groupby("split")["expert"].mean()
    assert abs(by["test"] - by["train"]) <= 0.02


def test_grid_search_scores_every_setting(spark, sf001):
    got = credit.credit_forest_grid_search(spark, sf001).toPandas()
    assert len(got) == 128 and got.best.sum() == 1
    assert got.mean_accuracy.between(0, 1).all()
    first = got.assign(other=got.criterion != "gini", worse=-got.mean_accuracy).sort_values(
        ["worse", "max_depth", "min_split", "other"]).iloc[0]
    assert first.best


def test_stopped_forest_votes_like_the_model(spark, sf001, tmp_folder):
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import vector_to_array

    train, test = credit.modelling_split(spark, sf001)
    model = RandomForestClassifier(numTrees=20, maxDepth=5, seed=1).fit(train)
    trees = credit.forest_nodes(model, spark, tmp_folder + "/forest")
    pdf = model.transform(test).select(vector_to_array("features").alias("x"),
                                       vector_to_array("probability")[1].alias("p")).toPandas()
    x = np.vstack(pdf.x.to_numpy())
    votes = credit.stopped_votes(x, trees, [2, 10**9], [1, 5])
    assert np.allclose(votes[0, 1], pdf.p)
    # no node is large enough to split: every row gets the mean of the roots
    assert np.allclose(votes[1], np.mean([t["share"][0] for t in trees]))


def test_kernel_projection_makes_few_rows_at_once(spark, monkeypatch):
    model = credit.FourierSvm(components=8)
    model.w, model.b = np.full((3, 8), 0.5), np.arange(8.0)
    df = spark.createDataFrame([(i, Vectors.dense([float(i), 1.0, 2.0])) for i in range(20)], ["order_id", "features"])
    steps, run = [], type(df).mapInPandas
    monkeypatch.setattr(type(df), "mapInPandas", lambda self, f, schema: steps.append(f) or run(self, f, schema))
    got = {r["order_id"]: r["features"].toArray() for r in model.project(df).collect()}
    for i in range(20):
        assert np.allclose(got[i], 0.5 * np.cos(0.5 * (i + 3) + np.arange(8.0)))
    parts = list(steps[0]([pd.DataFrame({"order_id": range(1200), "_x": [np.ones(3)] * 1200})]))
    assert max(map(len, parts)) <= 500
    assert [i for part in parts for i in part["order_id"]] == list(range(1200))
