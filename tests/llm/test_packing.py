import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return packing.vocabulary_file()


def sequences(rows):
    placed = {}
    for r in rows:
        placed.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    return placed


def assert_gapless(placed, most):
    for pieces in placed.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= most


def test_encoder_matches_the_published_tokenizer(vocabulary):
    published = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json"))
    with open(vocabulary, "rb") as file:
        encoder = packing.encoder(file.read())
    special = ["<|endoftext|> ok", "a <|endoftext|> b", "x  <|endoftext|>\n <|endoftext|><|endoftext|", "<|endoftext|>"]
    for text in ["", " ", "a  b\n\n c", "It's 42², naïve\t\r\n", "語 😀 ​\x00", "x" * 5000, *special]:
        assert encoder.encode(text, allowed_special="all") == published.encode(text, add_special_tokens=False).ids


def test_pieces_and_sequences(spark, vocabulary):
    long_text = "word " * 300
    texts = [None, "", "a b c", "a b c", "one two three four five", long_text, "tail " * 40, "a <|endoftext|> b"] + ["x y"] * 30
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(2, "a b c", "again"), (None, "no key", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    out = packing.pack_documents(docs, vocabulary, most=64).collect()
    assert_gapless(sequences(out), 64)

    with open(vocabulary, "rb") as file:
        encode = packing.encoder(file.read()).encode
    expected = []
    for doc_id, text, _ in rows:
        ids = np.array([*encode(text or "", allowed_special="all"), 0], "<u4")
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
    got = [(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in out]
    assert sorted(got, key=str) == sorted(expected, key=str)
    total = sum(r["length"] for r in out)
    assert len(sequences(out)) <= -(-total // 64) + 1


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, vocabulary).collect() == []


def test_plan_is_as_good_as_placing_every_piece():
    rng = np.random.default_rng(3)
    for most in (10, 97, 2048):
        lengths = np.minimum(most, 1 + rng.exponential(most / 4, 3000).astype(int))
        counts = {int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True))}
        used = {}
        for length, first_rank, slots, per, first_sequence, first_offset in packing.best_fit_runs(counts, most):
            for at in range(slots):
                used.setdefault(first_sequence + at // per, []).append((first_offset + at % per * length, length))
        assert_gapless(used, most)
        assert sum(map(len, used.values())) == 3000
        rooms = []  # best fit, piece by piece
        for length in sorted(lengths, reverse=True):
            fitting = [r for r in rooms if r >= length]
            room = min(fitting) if fitting else most
            if fitting:
                rooms.remove(room)
            rooms.append(room - length)
        assert len(used) == len(rooms)
