from hashlib import sha256

import pytest

from ledgerlens.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests):
    """Root of a plain tree, and for each leaf its (before, after) siblings."""
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([h("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    paths = []
    for i in range(len(digests)):
        path = []
        for nodes in levels[:-1]:
            run = i // 3 * 3
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 3])))
            i //= 3
        paths.append(path)
    return levels[-1][0], paths


def expected(rows, received):
    changed = {r[0]: leaf(r) for r in received}
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, upper = tree([t[0] for t in trees])
    out = []
    for g, (subroot, paths), over in zip(groups, trees, upper):
        for row, path in zip(g, paths):
            folded = changed.get(row[0], leaf(row))
            for before, after in path + over:
                folded = h(before + folded + after)
            proof = h("".join(before + after for before, after in path + over))
            out.append((row[0], leaf(row), subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(m, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(m, "BLOCK_NODES", 3**levels)
    rows = [(i * 7 % 211, f"s{i % 3}" if i % 11 else "s0", "en", i, f"line {i}\nend\n") for i in range(211)]
    rows += [(300, None, None, None, None), (301, "é", "", 0, ""), (302, "z", "de", 5, "größe" * 30_000), (303, "\U0001f600", "x", 1, "a\nb"), (None, "s1", "en", 3, "a\nb")]
    received = [(*r[:4], r[4].replace("\n", "") if r[4] and (r[0] or 0) % 2 else r[4]) for r in rows if r[0] != 8]
    as_table = lambda some: spark.createDataFrame([(*r, "clash") for r in some], SCHEMA)
    out = sorted((tuple(r) for r in m.verify_rows(as_table(rows), as_table(received)).collect()), key=str)
    assert out == expected(rows, received)
    assert {r[0] for r in out if not r[6]} == {r[0] for r in rows if r[4] and "\n" in r[4] and (r[0] or 0) % 2}


def test_one_row_repeated_rows_and_none(spark):
    row = (1, "a", "en", 2, "a\n")
    assert m.verify_rows(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], SCHEMA)).collect() == []
    for rows in ([row], [row] * 5):
        table = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
        out = sorted(tuple(r) for r in m.verify_rows(table, table).collect())
        assert out == sorted(expected(rows, rows)) and all(r[6] for r in out)
