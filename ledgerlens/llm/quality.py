"""Which documents are fit for training, judged by their text and by where they stand.

A text gives two kinds of evidence: how it is written (the mix of letters, marks
and blanks, and how much it repeats itself), and whether it uses words that
labelled harmful texts use far more often than others. Both are learned from a
bounded number of labelled documents.

Where a document stands adds to that. The share of good documents of a host is
shrunk towards that of the whole collection, and the share of a path towards its
host's: the fewer documents, the stronger the pull, with a strength estimated
from how much groups really differ. Only sums for each group are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.row_filter import split_rows
from ledgerlens.session import Workspace

#: Labelled documents that the text model is fitted on at most.
MOST_LABELLED = 10_000
WORD_SLOTS = 2**20
#: A word counts as if seen this often more, at the usual share of harmful texts.
WORD_PRIOR = 3.0
#: Standard deviations by which a word's share of harmful texts must be sure.
CERTAINTY = 1.64

MARKS = [b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"]
MARKS += [b" ", b"\n\r\t\x0b\x0c", b".,;:", b"!?", b"'\"()-", b"|"]
KINDS = len(MARKS) + 1

FEATURE_SCHEMA = "style array<double>, words array<int>, good int, harmful int"
EVIDENCE_SCHEMA = "good double, harmful double"


def mark_kinds() -> np.ndarray:
    """Kind of each byte; 0 for marks that belong to no kind."""
    kinds = np.zeros(256, np.int64)
    for kind, marks in enumerate(MARKS, 1):
        kinds[list(marks)] = kind
    return kinds


def text_features(text: str | None, kinds: np.ndarray, blanks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """How a text is written, and the slots of its distinct words."""
    raw = (text or "").encode()
    marks = kinds[np.frombuffer(raw, np.uint8)]
    pairs = np.bincount(marks[:-1] * KINDS + marks[1:], minlength=KINDS**2) / max(1, len(raw))
    words = raw.lower().translate(blanks).split()
    distinct, number = set(words), max(1, len(words))
    again = sum(map(bytes.__eq__, words, words[1:]))
    slots = np.fromiter(map(xxhash.xxh32_intdigest, distinct), np.int64, len(distinct)) % WORD_SLOTS
    rest = [len(distinct) / number, again / number, np.log2(number + 1) / 10]
    return np.append(np.sqrt(pairs), rest), np.unique(slots).astype(np.int32)


def word_blanks() -> bytes:
    """Turns ASCII marks into blanks."""
    return bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@dataclass
class TextModel:
    """Weights for how a text is written, and the log odds that words add to being harmful."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    words: np.ndarray
    harmful_odds: float

    def evidence(self, texts: pd.Series) -> pd.DataFrame:
        """Log odds that each text is good, and that it is harmful."""
        kinds, blanks = mark_kinds(), word_blanks()
        out = np.empty((len(texts), 2))
        for i, text in enumerate(texts):
            style, slots = text_features(text, kinds, blanks)
            out[i, 0] = (style - self.mean) / self.spread @ self.weights[1:] + self.weights[0]
            out[i, 1] = self.harmful_odds + self.words[slots].sum()
        return pd.DataFrame(out, columns=["good", "harmful"])


def log_odds(share):
    return np.log(share / (1 - share))


def style_weights(style: np.ndarray, good: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton's method, the constant first."""
    rows = np.hstack([np.ones((len(style), 1)), style])
    weights, penalty = np.zeros(rows.shape[1]), np.full(rows.shape[1], ridge * len(rows))
    for _ in range(1000):  # converges in about ten steps
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - good) + penalty * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            return weights
    raise ArithmeticError("the weights of the text model do not settle")


def word_odds(words: pd.Series, harmful: np.ndarray, usual: float) -> np.ndarray:
    """What each word slot surely adds to the log odds of being harmful; mostly 0."""
    seen, bad = np.zeros(WORD_SLOTS), np.zeros(WORD_SLOTS)
    for slots, is_harmful in zip(words, harmful):
        seen[slots] += 1
        bad[slots] += is_harmful
    share = (bad + WORD_PRIOR * usual) / (seen + WORD_PRIOR)
    sure = share - CERTAINTY * np.sqrt(share * (1 - share) / (seen + WORD_PRIOR))
    odds = log_odds(np.maximum(sure, 1e-6)) - log_odds(usual)
    return np.where(odds >= 1, odds, 0).astype(np.float32)


def fit_text_model(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> TextModel:
    """Fit the text model on ``most`` labelled documents, chosen by a hash of their ids."""

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds, blanks = mark_kinds(), word_blanks()
        for batch in batches:
            found = [text_features(text, kinds, blanks) for text in batch["text"]]
            yield pd.DataFrame(
                {"style": [s for s, _ in found], "words": [w for _, w in found], "good": batch["quality"], "harmful": batch["toxic"]}
            )

    usable = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
    chosen = usable.select("doc_id", "quality", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "toxic").limit(most)
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality", "toxic")
    sample = rows.mapInPandas(features, FEATURE_SCHEMA).toPandas()
    if sample.empty:
        zeros = np.zeros(KINDS**2 + 3)
        return TextModel(zeros, zeros + 1, np.zeros(len(zeros) + 1), np.zeros(WORD_SLOTS, np.float32), -1.0)
    style = np.stack(sample["style"].to_numpy())
    mean, spread = style.mean(axis=0), style.std(axis=0) + 1e-3
    harmful = sample["harmful"].to_numpy(float)
    usual = (harmful.sum() + 1) / (len(harmful) + 2)
    weights = style_weights((style - mean) / spread, sample["good"].to_numpy(float))
    return TextModel(mean, spread, weights, word_odds(sample["words"], harmful, usual), log_odds(usual))


def text_evidence(text: Column, model: TextModel, space: Workspace) -> Column:
    """The model's evidence for a text column, as a struct of log odds."""
    shared = space.spark.sparkContext.broadcast(model)  # fixed size: one number for each word slot

    @F.pandas_udf(EVIDENCE_SCHEMA)
    def judge(texts: pd.Series) -> pd.DataFrame:
        return shared.value.evidence(texts)

    return judge(text)


def shrunk_shares(groups: DataFrame, towards: str) -> DataFrame:
    """Add ``share``: each group's good share, shrunk towards column ``towards``.

    ``groups`` has ``good`` (sum of chances) and ``number``. The strength of
    the pull, in documents, comes from how much more the shares of groups vary
    than chance alone would make them.
    """
    gap = F.col("good") / F.col("number") - F.col(towards)
    chance = F.col(towards) * (1 - F.col(towards))
    spread = groups.agg(
        F.sum(F.col("number") * gap * gap).alias("found"),
        F.sum(chance).alias("by_chance"),
        F.sum(F.col("number") * chance).alias("scale"),
    ).first()
    real = max(0.0, (spread["found"] or 0) - (spread["by_chance"] or 0))
    strength = min(1e6, max(1.0, (spread["scale"] or 1) / real)) if real else 1e6
    return groups.withColumn("strength", F.lit(strength)).withColumn(
        "share", (F.col("good") + strength * F.col(towards)) / (F.col("number") + strength)
    )


def place_shares(evidence: DataFrame, space: Workspace) -> DataFrame:
    """Good shares of all hosts and paths of ``evidence(host, path, chance)``."""
    paths = space.write("paths", evidence.groupBy("host", "path").agg(F.sum("chance").alias("good"), F.count(F.lit(1)).alias("number")))
    whole = paths.agg(F.sum("good"), F.sum("number")).first()
    usual = min(0.999, max(0.001, whole[0] / whole[1])) if whole[1] else 0.5
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("number").alias("number"))
    hosts = shrunk_shares(space.write("hosts", hosts).withColumn("usual", F.lit(usual)), "usual")
    hosts = hosts.select(F.col("host").alias("of_host"), F.col("share").alias("host_share"))
    joined = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).drop("of_host")
    shares = shrunk_shares(space.write("paths_of_hosts", joined), "host_share").withColumn("usual", F.lit(usual))
    return space.write(
        "shares",
        shares.select(
            F.col("host").alias("of_host"), F.col("path").alias("of_path"), "good", "number", "strength", "host_share", "usual"
        ),
    )


def _odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _judged(rows: DataFrame, shares: DataFrame) -> DataFrame:
    """Join the shares, stored and so broadcast only while small, and decide.

    A document's own chance is taken out of its path's share first, so that no
    evidence counts twice.
    """
    chance = 1 / (1 + F.exp(-F.col("evidence.good")))
    others = (F.col("good") - chance + F.col("strength") * F.col("host_share")) / (F.col("number") - 1 + F.col("strength"))
    others = F.least(F.lit(0.999), F.greatest(F.lit(0.001), others))
    here = F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path"))
    return (
        rows.join(shares, here)
        .withColumn("path_share", others)
        .withColumn("quality", 1 / (1 + F.exp(-F.col("evidence.good") - _odds(F.col("path_share")) + _odds(F.col("usual")))))
        .withColumn("harm", 1 / (1 + F.exp(-F.col("evidence.harmful"))))
        .withColumn("kept", (F.col("quality") >= 0.5) & (F.col("harm") < 0.5))
    )


def judge_documents(documents: DataFrame, labels: DataFrame, host: str, path: str) -> DataFrame:
    """Judge every document by its text and by its host and path.

    ``documents`` has ``doc_id``, ``text`` and the columns named by ``host``
    and ``path``, of which each path belongs to one host; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic`` as 0 or 1. Returns ``doc_id, quality,
    harm, host_share, path_share, kept``: the chances that the document is good
    and that it is harmful, the shares of good documents around it, and whether
    it is likely good and not harmful.

    A null text is judged as an empty one. A null host or path is a group of
    its own. Rows that repeat are judged each. Without usable labels every text is
    as likely good as not, and kept. An empty table gives no rows.
    """
    space = Workspace(documents.sparkSession, "quality")
    evidence = text_evidence(F.col("text"), fit_text_model(documents, labels), space)
    rows = space.write(
        "evidence", documents.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"), evidence.alias("evidence"))
    )
    shares = place_shares(rows.withColumn("chance", 1 / (1 + F.exp(-F.col("evidence.good")))), space)
    return _judged(rows, shares).select("doc_id", "quality", "harm", "host_share", "path_share", "kept")


def keep_good_documents(documents: DataFrame, labels: DataFrame, host: str, path: str) -> DataFrame:
    """The rows of ``documents`` that :func:`judge_documents` keeps, columns as they were."""
    space = Workspace(documents.sparkSession, "quality")
    evidence = text_evidence(F.col("text"), fit_text_model(documents, labels), space)
    key = F.xxhash64("doc_id", "text", host, path).alias("row_key")
    rows = documents.select("doc_id", key, F.col(host).alias("host"), F.col(path).alias("path"), evidence.alias("evidence"))
    rows = space.write("evidence", rows)
    shares = place_shares(rows.withColumn("chance", 1 / (1 + F.exp(-F.col("evidence.good")))), space)
    judged = _judged(rows, shares).where(~F.coalesce("kept", F.lit(False)))
    rejected = space.write("rejected", judged.select(F.col("row_key").alias("of_row"), F.col("doc_id").alias("of_document")).distinct())
    texts = documents.select(F.struct("*").alias("document"), key)
    held, others = split_rows(texts, rejected.select(F.col("of_row").alias("row_key")), space)
    same = (F.col("row_key") == F.col("of_row")) & F.col("document.doc_id").eqNullSafe(F.col("of_document"))
    kept = held.join(rejected, same, "left_anti").unionByName(others)
    return kept.select(*[F.col("document")[c].alias(c) for c in documents.columns])
