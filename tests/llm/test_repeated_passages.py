import random
import re

import numpy as np

from ledgerlens.llm import repeated_passages as rp


SENTENCE_END = re.compile(r"[.!?]+\s+|[。！？]+\s*|\n\s*")


def sentences(text):
    """Bounds of all parts, and their words with single blanks between them."""
    bounds = rp.Sentences(text).bounds.tolist()
    return bounds, [" ".join(text[a:b].split()) for a, b in zip(bounds, bounds[1:])]


def sentence_runs(parts, least):
    words = np.cumsum([0, *(len(p.split()) for p in parts)])
    return [(int(i), int(j)) for i, j in zip(*rp.sentence_runs(words, least))]


def test_equal_words_have_equal_names():
    rng = random.Random(1)
    words = [rng.choice(["a", "b", "ab", "é", "\U0001f600", "x" * 5000]) for _ in range(400)]
    text = rp.Sentences("\n".join(words))
    assert len(text.bounds) == 401
    seen = {}
    for i in range(0, 400, 3):
        for size in (1, 2, 3, 7):
            last = min(399, i + size - 1)
            name = tuple(text.names(np.array([i]), np.array([last]))[0])
            assert seen.setdefault(name, words[i : last + 1]) == words[i : last + 1]
    assert len(seen) == len({tuple(w) for w in seen.values()})


def test_parts_end_with_their_sentence():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice([*"ab.!?。！\n  ", "3.5", " word", "... "]) for _ in range(60))
        parts, ends = rp.Sentences(text), [m.end() for m in SENTENCE_END.finditer(text)]
        assert {e for e in ends if e < len(text)} <= set(parts.bounds.tolist())
        inner = parts.bounds[:-1]
        assert np.array_equal(parts.sentence[:-1], np.searchsorted(ends, inner, side="right"))


def test_sentences_tile_the_text():
    for text in ["", "a", "One. Two!  Three?\nFour\n\nFive.", "Ein 3.5 kg. \n ", "一。二！三", "..."]:
        bounds, parts = sentences(text)
        assert "".join(text[a:b] for a, b in zip(bounds, bounds[1:])) == text
        assert len(parts) == len(bounds) - 1


def test_runs_match_trying_every_end():
    rng = random.Random(2)
    for _ in range(200):
        sizes = [rng.choice([0, 1, 3, 8, 25]) for _ in range(rng.randrange(12))]
        parts = [" ".join("w" * n) for n in sizes]
        runs = set()
        for i in range(len(sizes)):
            ends = [j for j in range(i, len(sizes)) if sum(sizes[i : j + 1]) >= 20]
            starts = [j for j in range(i + 1) if sum(sizes[j : i + 1]) >= 20]
            if sizes[i] and ends:
                runs.add((i, ends[0]))
            if sizes[i] and starts:
                runs.add((starts[-1], i))
        assert sentence_runs(parts, 20) == sorted(runs)


def prose(rng, number):
    return " ".join(f"{' '.join(f'w{rng.randrange(9999)}' for _ in range(9))}." for _ in range(number))


def test_later_repeats_go_and_the_rest_stays(spark):
    rng = random.Random(4)
    passage = prose(rng, 6)
    own = [prose(rng, 5) for _ in range(12)]
    texts = {i: f"{own[i]}\n{passage}\n{own[i + 6]}" for i in range(3, 6)}
    texts |= {6: own[0], 7: None, 8: "", 9: "Short one. Short one. Short one.", 10: passage}
    rows = [(i, t, "x", 5) for i, t in texts.items()] + [(10, passage, "y", 5), (None, "No id. " + own[1], "z", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, repeated_runs int")
    out = rp.remove_repeated_passages(docs)
    assert out.columns == ["doc_id", "text", "runs", "repeated_runs"]
    got = sorted(((r["doc_id"], r["text"], r["runs"]) for r in out.collect()), key=str)
    expected = {i: t for i, t in texts.items()}
    expected[4], expected[5], expected[10] = f"{own[4]}\n{own[10]}", f"{own[5]}\n{own[11]}", ""
    wanted = [(i, t, "x") for i, t in expected.items()] + [(10, "", "y"), (None, "No id. " + own[1], "z")]
    assert got == sorted(wanted, key=str)


def unmarked(rng, number):
    return " ".join(f"w{rng.randrange(9999)}" for _ in range(number))


def test_equal_stretches_share_a_run_whatever_surrounds_them():
    rng = random.Random(5)
    for _ in range(500):
        passage, found = unmarked(rng, 51), []
        for _ in range(2):
            _, parts = sentences(f"{unmarked(rng, rng.randrange(40))} {passage} {unmarked(rng, rng.randrange(40))}")
            found.append({" ".join(parts[i : j + 1]) for i, j in sentence_runs(parts, 20)})
        assert found[0] & found[1]


def test_a_passage_inside_unmarked_text_goes(spark):
    rng = random.Random(6)
    passage, own = unmarked(rng, 60), [unmarked(rng, 300) for _ in range(4)]
    docs = spark.createDataFrame([(i, f"{own[i]} {passage} {own[i + 2]}") for i in range(2)], "doc_id long, text string")
    first, second = (r["text"] for r in rp.remove_repeated_passages(docs).orderBy("doc_id").collect())
    assert first == f"{own[0]} {passage} {own[2]}"
    assert second.startswith(own[1]) and second.endswith(own[3])
    assert len(second.split()) - 600 <= 60 - 20


def first_come(texts):
    """Plain removal: sentence runs are looked up in a dict of those seen before, in order of the ids."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        text = texts[doc_id]
        bounds, parts = sentences(text)
        ends, gone, number = [m.end() for m in SENTENCE_END.finditer(text)], set(), 0
        runs = [(i, j, " ".join(parts[i : j + 1])) for i, j in sentence_runs(parts, 20)]
        again = []
        for i, j, words in runs:
            if words in seen:
                again.append((i, j))
            seen.add(words)
        covered = {k for i, j in again for k in range(i, j + 1)}
        for start in (k for k in covered if k - 1 not in covered):
            stretch = [start]
            while stretch[-1] + 1 in covered:
                stretch.append(stretch[-1] + 1)
            inside = any(bounds[stretch[0]] < end <= bounds[stretch[-1]] for end in ends)
            if inside or sum(len(parts[k].split()) for k in stretch) >= 30:
                gone |= set(stretch)
        out[doc_id] = ("".join(text[bounds[k] : bounds[k + 1]] for k in range(len(parts)) if k not in gone), sum(i in gone for i, _ in again))
    return out


def test_equals_plain_removal(spark, monkeypatch):
    monkeypatch.setattr(rp, "RUNS_AT_ONCE", 50)
    monkeypatch.setattr(rp, "TEXTS_AT_ONCE", 3)
    rng = random.Random(7)
    pool = [prose(rng, rng.randrange(1, 8)) for _ in range(12)] + [unmarked(rng, n) for n in (15, 23, 45, 200)]
    texts = {i: " ".join(rng.choice([prose(rng, 2), unmarked(rng, 9), *rng.sample(pool, 3)]) for _ in range(8)) for i in range(60)}
    texts[99] = " ".join(texts.values()) * 3
    docs = spark.createDataFrame(sorted(texts.items()), "doc_id long, text string").repartition(5)
    out = {r["doc_id"]: (r["text"], r["repeated_runs"]) for r in rp.remove_repeated_passages(docs).collect()}
    assert out == first_come(texts)


def test_a_common_sentence_stays(spark):
    rng = random.Random(8)
    common = f"{unmarked(rng, 23)}."
    docs = spark.createDataFrame([(i, f"{prose(rng, 4)} {common} {prose(rng, 4)}") for i in range(4)], "doc_id long, text string")
    assert sorted(map(tuple, rp.remove_repeated_passages(docs).drop("repeated_runs").collect())) == sorted(map(tuple, docs.collect()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert rp.remove_repeated_passages(docs).collect() == []
