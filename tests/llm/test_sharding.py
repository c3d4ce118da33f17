import zlib

import pytest

from ledgerlens.llm import sharding


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "é" * (i * 37 % 90)) for i in range(3000)] + [(None, None), (None, "x"), (5, "again"), (5, "again")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, shard int")
    out = sharding.shard_documents(docs, 7, slots=512).collect()
    expected = [(d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in rows]
    assert sorted(((r["doc_id"], r["size"], r["text_crc32"]) for r in out), key=str) == sorted(expected, key=str)
    held, places = [0] * 7, [[] for _ in range(7)]
    for r in out:
        held[r["shard"]] += r["size"]
        places[r["shard"]].append(r["slot"])
    assert max(held) - min(held) < 0.01 * sum(held)
    assert all(sorted(p) == list(range(len(p))) for p in places)
    assert sharding.shard_documents(docs.limit(0), 7).collect() == []


def test_a_lasting_map_keeps_most_documents_in_place(spark, tmp_path):
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('x', cast(id * 37 % 90 AS int)) AS text")
    folder, runs = str(tmp_path / "map"), []
    for number, shards in [(3000, 7), (4000, 7), (4000, 8)]:
        out = sharding.shard_documents(docs.where(f"doc_id < {number}"), shards, 512, folder).collect()
        runs.append({r["doc_id"]: r["shard"] for r in out})
        assert set(runs[-1].values()) == set(range(shards))
    for before, after in zip(runs, runs[1:]):
        assert sum(after[d] != shard for d, shard in before.items()) < 0.25 * len(before)
    assert sharding.stored_versions(spark, folder) == (3, 3)
    with pytest.raises(ValueError):
        sharding.shard_documents(docs, 8, 256, folder)


def test_an_edited_map_moves_few_slots():
    totals = {s: 100 + s % 13 for s in range(512)}
    before = sharding.first_map(totals, 8, 512)
    assert sharding.rebalanced_map(before, totals, 8) == before
    for shards in (7, 9):
        after = sharding.rebalanced_map(before, totals, shards)
        held = [sum(totals[s] for s in after if after[s] == k) for k in range(shards)]
        assert max(held) - min(held) <= 13 + 100
        assert sum(before[s] != after[s] for s in before) <= 512 / min(8, shards) + 8
