import random

import pytest

from ledgerlens.llm import near_copies


def similarity(one, other):
    return len(one & other) / len(one | other) if one or other else 0


def expected_groups(rows):
    """Smallest id that links lead to, from comparing every two texts."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        width = min(5, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if similarity(one, sets[j]) >= 0.75 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {}
    for g, (doc_id, _) in zip(group, rows):
        if doc_id is not None:
            ids[g] = min(ids.get(g, doc_id), doc_id)
    return sorted(((d, len(s), ids.get(g, d)) for (d, _), s, g in zip(rows, sets, group)), key=str)


def variants(rng, base, number, edits):
    out = []
    for _ in range(number):
        words = list(base)
        for _ in range(edits):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("edits, bits", [(2, 32), (5, 32), (5, 12)])
def test_groups_match_comparing_every_two(spark, monkeypatch, edits, bits):
    """With 12 bits, chance gives many sets false links that are closer than their true ones."""
    monkeypatch.setattr(near_copies, "SHORT_BITS", bits)
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 40_000)
    rng = random.Random(edits)
    texts = []
    for g in range(4):
        base = [f"w{rng.randrange(4000)}" for _ in range(160)]
        texts += variants(rng, base, 25, edits) + [" ".join(base)] * (g % 2)
    shared = [f"common{i}" for i in range(60)]
    texts += [" ".join(shared + [f"own{rng.random()}" for _ in range(60)]) for _ in range(30)]
    texts += [None, "", " \t\n", "one two", "One  TWO", "one two three", "É a b c d e", "é a b c d e", "x" * 100_000]
    rng.shuffle(texts)
    rows = [(i + 10, t) for i, t in enumerate(texts)] + [(10, texts[0]), (11, "another text with an id in use"), (None, texts[3])]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n_shingles int")
    out = near_copies.near_copies(docs).collect()
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in out), key=str) == expected_groups(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in out)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(5, text), (5, text), (3, text + " end"), (None, text), (5, "other words"), (9, None), (8, ""), (None, "lone")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    expected = [(3, text + " end"), (5, "other words"), (9, None), (8, ""), (None, "lone")]
    assert sorted((tuple(r)[:2] for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies.near_copies(docs).collect() == near_copies.without_near_copies(docs).collect() == []
