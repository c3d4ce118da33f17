import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators import segmentation as seg


def customers(spark, points):
    rows = [(i + 1, *map(float, p)) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "CustomerID long, ScaledRecency double, ScaledFrequency double, ScaledMonetary double")


def rfm_of(features):
    return features.selectExpr("CustomerID", "cast(ScaledRecency * 10 as int) Recency", "1L Frequency", "1.0D Monetary")


def test_a_few_far_customers_among_many_are_found(spark):
    rng = np.random.default_rng(1)
    points = np.vstack([rng.normal(size=(25_000, 3)), rng.normal(size=(6, 3)) * 0.1 + 400])
    features = customers(spark, points)
    out = seg.kmeans_segments(features, rfm_of(features), k=2, starts=4).toPandas()
    far = out[out["CustomerID"] > 25_000]
    assert set(far["Segment"]) == {1} and (out["Segment"] == 1).sum() == 6
    parts = points[:25_000], points[25_000:]
    assert out["Inertia"].iloc[0] == pytest.approx(sum(((p - p.mean(axis=0)) ** 2).sum() for p in parts), rel=1e-9)


def test_every_customer_is_nearest_to_its_own_mean(spark):
    points = np.random.default_rng(2).normal(size=(700, 3))
    features = customers(spark, points)
    out = seg.kmeans_segments(features, rfm_of(features), k=4, starts=3).toPandas().sort_values("CustomerID")
    labels = out["Segment"].to_numpy()
    means = np.array([points[labels == k].mean(axis=0) for k in range(4)])
    distances = ((points[:, None] - means) ** 2).sum(axis=2)
    assert (distances[np.arange(700), labels] <= distances.min(axis=1) + 1e-9).all()


def silhouette_of(points, labels):
    distance = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    scores = []
    for i, own in enumerate(labels):
        same = (labels == own) & (np.arange(len(labels)) != i)
        if not same.any():
            scores.append(0.0)
            continue
        a = distance[i, same].mean()
        b = min(distance[i, labels == k].mean() for k in set(labels) - {own})
        scores.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return np.mean(scores)


def test_silhouette_with_a_label_of_one_member(spark):
    points = np.array([[0, 0, 0], [1, 0, 0], [9, 9, 9]])
    labels = np.array([0, 0, 1])
    features = customers(spark, points)
    table = spark.createDataFrame([(i + 1, int(k)) for i, k in enumerate(labels)], "CustomerID long, Segment int")
    row = seg.silhouette(features, table).first()
    assert row["Silhouette"] == pytest.approx(silhouette_of(points, labels))


def test_sweep_finds_the_planted_number_of_groups(spark):
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(size=(40, 3)) * 0.3 + c for c in ([0, 0, 0], [8, 0, 0], [0, 8, 8])])
    rows = seg.kmeans_sweep(customers(spark, points), ks=(2, 3, 4), starts=5, block_size=50).collect()
    assert [r["k"] for r in rows if r["IsBest"]] == [3]
    assert rows[1]["Silhouette"] == pytest.approx(silhouette_of(points, np.repeat([0, 1, 2], 40)))
    assert rows[0]["Inertia"] > rows[1]["Inertia"] > rows[2]["Inertia"]


def test_silhouette_of_many_strips_shuffles_no_distances(spark):
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(150, 3)), 2, axis=0)  # every customer has an equal one
    labels = np.arange(300) % 7
    rows = [(i, *map(float, p), int(label)) for i, (p, label) in enumerate(zip(points, labels))]
    table = spark.createDataFrame(rows, "CustomerID bigint, ScaledRecency double, ScaledFrequency double, ScaledMonetary double, Segment int")
    both = seg.silhouettes(table.withColumn("Half", table.Segment % 2), ["Segment", "Half"], block_size=40).orderBy("labelling").collect()
    assert both[0]["Silhouette"] == pytest.approx(silhouette_of(points, labels))
    assert both[1]["Silhouette"] == pytest.approx(silhouette_of(points, labels % 2))


def test_a_strip_of_customers_gives_one_sum_for_each_labelling():
    points, labels = np.random.default_rng(6).normal(size=(30, 3)), np.repeat([0, 4, 9], 10)
    everyone = pd.DataFrame(points, columns=seg.FEATURES).assign(_l0=labels, _side=1)
    score = seg._strip_scorer(["_l0"], [everyone.groupby("_l0")["_side"].sum()])
    strips = [list(score(iter([everyone[at::2].assign(_side=0), everyone]))) for at in (0, 1)]
    assert [len(s) for s in strips] == [1, 1]
    assert sum(s[0]["total"][0] for s in strips) / 30 == pytest.approx(silhouette_of(points, labels))
