import pytest

from ledgerlens.llm import mixing


def water_filled(sizes, weights, epochs):
    targets, left, free = {}, sum(sizes.values()), dict(weights)
    while free:
        level = left / sum(free.values())
        high = [s for s in free if free[s] * level > epochs * sizes[s]]
        if not high:
            return targets | {s: w * level for s, w in free.items()}
        for s in high:
            targets[s] = epochs * sizes[s]
            left -= targets[s]
            del free[s]
    return targets


def test_targets_and_taken_words(spark):
    numbers = {"B": 40, "a": 300, "b": 900, "é": 5, None: 60}
    rows = [(len(numbers) * i + k, " ".join(["w"] * (1 + i % 7)), s, 3) for k, (s, n) in enumerate(numbers.items()) for i in range(n)]
    rows += [(90_000, None, "a", 3), (90_001, " \t", "empty", 3), (None, "x\u00a0y z", "a", 3), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    out = mixing.mix_sizes(docs, [5, 2, 1], 3).collect()
    assert sorted(map(tuple, out), key=str) == sorted(map(tuple, mixing.mix_sizes(docs.repartition(5), [5, 2, 1], 3).collect()), key=str)

    sizes, taken = {}, {}
    for r in out:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        assert r["taken"] == r["size"] * r["copies"] <= 3 * r["size"]
    assert sum(sizes.values()) == sum(len((r[1] or "").encode().split()) for r in rows)
    order = sorted(s for s in sizes if s is not None) + [None]
    targets = water_filled(sizes, {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}, 3)
    assert {r["source"]: r["source_size"] for r in out} == sizes
    for r in out:
        assert r["target"] == pytest.approx(targets[r["source"]])
    assert all(abs(taken[s] - targets[s]) <= 8 for s in sizes)

    mixed = mixing.mix_documents(docs, [5, 2, 1], 3)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] for r in out)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sizes(docs, [1], 3).collect() == mixing.mix_documents(docs, [1], 3).collect() == []


def test_no_document_is_repeated_more_often_than_allowed(spark):
    rows = [(i, "" if i % 2 else "one two three", "small") for i in range(60)] + [(100 + i, "word " * 50, "large") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix_sizes(docs, [1, 50], 3).collect()}
    assert max(copies.values()) == 3 and {copies[i] for i in range(60)} == {3}
