"""Toxicity by weak supervision: many weak voters, a label model, and a linear classifier on its posterior."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import filtered, per_text, saved, sliced

#: Common insults, which vote from the start; the other voters are found in labelled texts.
LEXICON = """
idiot moron imbecile stupid dumb fool loser scum trash garbage pathetic worthless disgusting clown jerk creep freak vermin filth
trottel dummkopf arschloch abschaum versager widerlich wertlos ekelhaft
imbécile crétin connard minable dégoûtant débile ordure
idiota imbécil estúpido basura asqueroso patético inútil escoria
""".split()

#: Lengths of word beginnings that can be patterns; they catch the inflected and compound forms of a word.
STEMS = (4, 5)
_BARE = bytes.maketrans(b".,;:!?\"'()-*_", b" " * 13)


def traits(text: bytes | None) -> set[str]:
    """The words of a text in lower case and, ending in ~, their beginnings."""
    own = set((text or b"").translate(_BARE).decode().lower().split())
    return own | {f"{w[:n]}~" for w in own for n in STEMS if len(w) > n}


#: Each makes another order of the same hashes.
_ORDERS = np.random.default_rng(0).integers(0, 1 << 63, (5, 1)).astype(np.uint64)


def _sketch(text: bytes | None) -> list[int]:
    """The first of the text's word triples in several orders; most near copies share all of them, and other texts hardly ever do."""
    own = (text or b"").split()
    triples = {b" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))}
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, triples), np.uint64, len(triples)) >> np.uint64(1)
    return (hashes ^ _ORDERS).min(axis=1).tolist()


def without_copies(texts: DataFrame) -> DataFrame:
    """(_value, _label) of labelled texts, near copies once: with the highest label, and a text that has it."""
    sketched = per_text(texts, "_value", ["_label", "_value"], "_sketch array<long>", lambda: lambda t: (_sketch(t),))
    return sketched.groupBy("_sketch").agg(F.min_by("_value", F.struct(-F.col("_label"), "_value")).alias("_value"), F.max("_label").alias("_label"))


@dataclass(frozen=True)
class Classifier:
    """Weights of traits; the score of a text is the logistic function of their sum and the bias."""

    weights: dict[str, float]
    bias: float

    def score(self, text: bytes | None) -> float:
        total = self.bias + sum(self.weights[t] for t in self.weights.keys() & traits(text))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def label_posterior(votes: np.ndarray, start: np.ndarray, rounds: int = 5, alike: int = 25) -> np.ndarray:
    """How likely each row is positive, by a generative model of its votes alone.

    Each class casts every vote at its own rate, which gives a voter's accuracy: a
    vote weighs the logarithm of the ratio of both rates.  Voters that are
    correlated within the classes share one weight, so that those which say the
    same thing again count about once.  The summed weight of a row has a histogram in each
    class, in steps of about `alike` rows.  Rates, correlations and histograms are
    estimated in turn with the posterior.  Its first guess `start` tells the
    classes apart and must not be one of the votes.
    """
    posterior = start.astype(np.float32)
    together = (votes.T @ votes).astype(float) / len(votes)
    steps = max(2, len(votes) // alike)
    for _ in range(rounds):
        positive = float(posterior.sum())
        sizes = np.array([len(votes) - positive, positive])
        rates = (np.stack([(1 - posterior) @ votes, posterior @ votes]) + 0.01) / (sizes[:, None] + 1)
        covariance = together - (rates.T * (sizes / len(votes))) @ rates
        spread = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
        correlation = np.clip(covariance / spread / spread[:, None], 0, 1)
        np.fill_diagonal(correlation, 1)
        total = votes @ (np.log(rates[1] / rates[0]) / correlation.sum(axis=0)).astype(votes.dtype)
        step = np.searchsorted(np.unique(np.quantile(total, np.arange(1, steps) / steps)), total)
        shares = np.bincount(step, posterior) / np.maximum(np.bincount(step), 1)
        posterior = np.maximum.accumulate(shares).astype(np.float32)[step]  # more weight is never less likely
    return posterior


def linear_classifier(rows: np.ndarray, columns: np.ndarray, n_columns: int, target: np.ndarray, penalty: float = 1.0, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on rows that hold the given columns, towards soft labels, by accelerated gradient descent."""
    n = len(target)
    seen = np.bincount(columns, minlength=n_columns) + penalty
    weights, bias, ahead, ahead_bias = np.zeros(n_columns), 0.0, np.zeros(n_columns), 0.0
    widest = max(1, np.bincount(rows, minlength=n).max(initial=1)) + 1
    for step in range(steps):
        logit = ahead_bias + np.bincount(rows, ahead[columns], n)
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target
        slope = np.bincount(columns, error[rows], n_columns) + penalty * ahead
        new, new_bias = ahead - 4 * slope / seen / widest, ahead_bias - 4 * error.sum() / n / widest
        push = step / (step + 3)
        ahead, ahead_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def _counts(texts: DataFrame, names: list[str]) -> np.ndarray:
    """How many texts, and how many positive ones, hold each named trait; each task adds up its own."""
    place = {t: i for i, t in enumerate(names)}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, len(place)), np.int64)
        for part, values in sliced(batches, "_value"):
            for value, label in zip(values, part.column(0).to_pylist()):
                held = [place[t] for t in place.keys() & traits(value)]
                seen[0, held] += 1
                seen[1, held] += label
        yield pa.RecordBatch.from_arrays([pa.array([seen.tobytes()], pa.binary())], names=["seen"])

    total = np.zeros((2, len(place)), np.int64)
    for row in texts.select("_label", "_value").mapInArrow(count, "seen binary").toLocalIterator():
        total += np.frombuffer(row["seen"], np.int64).reshape(2, -1)
    return total


def _held(texts: DataFrame, names: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The labels of all texts, and the pairs of a text's number and the place of a named trait that it holds."""
    place = {t: i for i, t in enumerate(names)}
    make = lambda: lambda t: (np.array(sorted(place[x] for x in place.keys() & traits(t)), np.int32).tobytes(),)
    found = per_text(texts, "_value", ["_label"], "held binary", make).toPandas()
    sizes = found["held"].map(len).to_numpy(np.int64) // 4
    return found["_label"].to_numpy(np.float32), np.repeat(np.arange(len(found), dtype=np.int32), sizes), np.frombuffer(b"".join(found["held"]), np.int32)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 20_000, least: int = 5) -> Classifier:
    """A classifier from at most `sample` labelled texts, drawn by a hash of their keys.

    Near copies of a text count once.  The given labels, which can be wrong, only
    choose the voters and start the label model: every trait of at least `least`
    positive texts that is clearly more frequent in those votes, beside the
    lexicon, and the votes alone decide which texts count as positive.  Null
    labels and keys are left out.  Without texts of both classes, only the
    lexicon speaks.
    """
    drawn = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    drawn = drawn.dropDuplicates(["_key"]).orderBy(F.xxhash64("_key"), "_key").limit(sample)
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_value")).join(F.broadcast(drawn), "_key")
    texts = saved(without_copies(saved(texts, "labelled")), "labelled_once")

    sizes = texts.agg(F.count(F.lit(1)).alias("all"), F.sum("_label").alias("positive")).first()
    if not sizes["positive"] or sizes["positive"] == sizes["all"]:
        return Classifier(dict.fromkeys(LEXICON, 4.0), -3.0)
    found = per_text(texts.where("_label = 1"), "_value", ["_label"], "trait array<string>", lambda: lambda t: (sorted(traits(t)),))
    often = found.select(F.explode("trait").alias("trait")).groupBy("trait").count().where(F.col("count") >= least)
    names = sorted({r["trait"] for r in often.select("trait").collect()} | set(LEXICON))

    total, positive = _counts(texts, names)
    share = sizes["positive"] / sizes["all"]
    marks = (positive - total * share) / np.sqrt(total * share * (1 - share) + 1)
    telling = [names[i] for i in np.flatnonzero((marks > 4) & (positive > 0.5 * total) | np.isin(names, LEXICON) & (total > 0))]
    if not telling:
        return Classifier(dict.fromkeys(LEXICON, 4.0), -3.0)
    given, rows, columns = _held(texts, telling)
    votes = np.zeros((len(given), len(telling)), np.float32)
    votes[rows, columns] = 1
    posterior = label_posterior(votes, given)
    weights, bias = linear_classifier(rows, columns, len(telling), posterior)
    return Classifier({t: float(w) for t, w in zip(telling, weights)}, float(bias))


def scored(docs: DataFrame, classifier: Classifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score, predicted): how likely each whole text is toxic, one row per row; null is like an empty text."""

    def make() -> Callable:
        def one(value: bytes | None) -> tuple[float, int]:
            score = classifier.score(value)
            return score, int(score >= 0.5)

        return one

    return per_text(docs, text, [key], "score double, predicted int", make)


def clean_documents(docs: DataFrame, classifier: Classifier, text: str = "text") -> DataFrame:
    """The documents whose score is under 0.5, with all their columns."""
    return filtered(docs, text, lambda: lambda value: classifier.score(value) < 0.5)


def fold(key: str, folds: int):
    """The fold of a key: the CRC-32 of its text modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A score for every row of the table documents; labels of every fifth fold are held out from training."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    classifier = train(docs, labels.where(fold("doc_id", 5) != 0))
    return scored(docs, classifier).withColumn("held_out", fold("doc_id", 5) == 0).select("doc_id", "held_out", "score", "predicted")
