import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(4)) == 0
    judged = quality.judge_documents(documents, labels.where(~held_out), "source", "lang")
    marked = labels.where(held_out).select("doc_id", F.col("quality").alias("good"), "toxic")
    found = judged.join(marked, "doc_id").toPandas()
    good, harmful = found["good"] == 1, found["toxic"] == 1
    print(found.groupby(["good", "toxic"])["kept"].agg(["mean", "size"]))
    assert found.loc[good & ~harmful, "kept"].mean() > 0.97
    assert found.loc[~good, "kept"].mean() < 0.05
    assert found.loc[good & harmful, "kept"].mean() < 0.2  # some labels are wrong


def test_shares_of_small_groups_lean_towards_their_host(spark):
    rng = np.random.default_rng(3)
    rows = []
    for host in range(30):
        share = rng.beta(2, 2)
        for path in range(4):
            rows += [(f"h{host}", f"h{host}/{path}", float(rng.random() < share)) for _ in range(3 if path else 80)]
    rows += [(None, None, 1.0), ("alone", "alone/1", 0.0)]
    space = quality.Workspace(spark, "test")
    out = quality.place_shares(spark.createDataFrame(rows, "host string, path string, chance double"), space).toPandas()
    usual = sum(r[2] for r in rows) / len(rows)
    assert len(out) == 122
    assert out["usual"].iloc[0] == pytest.approx(usual)
    alone = out[out["of_host"] == "alone"].iloc[0]
    assert 0 < alone["host_share"] < usual
    large = out[out["number"] == 80]
    assert np.abs(large["host_share"] - large["good"] / 80).max() < 0.1


def test_odd_rows_and_no_labels(spark):
    schema = "doc_id long, text string, source string, lang string, kept int"
    rows = [(1, None, None, None, 5), (1, "", "a", "x", 5), (None, "word " * 50_000, "a", None, 5), (2, "A text.", "a", "x", 5)]
    documents = spark.createDataFrame(rows + rows[-1:], schema)
    labels = spark.createDataFrame([(1, None, 0), (9, 1, 0)], "doc_id long, quality int, toxic int")
    assert quality.judge_documents(documents, labels, "source", "lang").where("kept").count() == 5
    kept = quality.keep_good_documents(documents, labels, "source", "lang")
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows, rows[-1]], key=str)
    assert quality.judge_documents(documents.limit(0), labels, "source", "lang").collect() == []
