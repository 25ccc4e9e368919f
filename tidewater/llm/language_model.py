"""Document scores under a hierarchical Pitman-Yor language model, sampled in parallel by context."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import saved, sliced, words

SAMPLES = 3
BURN_IN = 3
STRENGTH = 1.0

#: So many of the most frequent words, and of pairs of words, are looked up in memory, the others by a join.
FREQUENT = 100_000
FREQUENT_PAIRS = 1_000_000

#: Restaurants are seated together for about so many characters of text.
GROUP_CHARS = 1 << 24

_END = b""  # no word is empty
_START = np.uint64(1)  # the context of a text's first token


class Numbers(dict):
    """The number of each word, a hash."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = xxhash.xxh64_intdigest(word)
        return number

    def of(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of a text's tokens, its end included, and the context of each: the word before."""
        if len(self) > 500_000:
            self.clear()
        own = [*words(text.lower() if text else None), _END]
        numbers = np.fromiter(map(self.__getitem__, own), np.uint64, len(own))
        return numbers, np.concatenate((np.full(1, _START), numbers[:-1]))


def _pair(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for a word in its context; ``_pair_column`` gives the same."""
    return context << np.uint64(1) ^ word


def _pair_column() -> Column:
    return F.shiftleft("context", 1).bitwiseXOR(F.col("word"))


def _summed(context: np.ndarray, word: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair once with its count, ordered by context."""
    pairs = _pair(context, word)
    order = np.argsort(pairs)
    pairs = pairs[order]
    starts = np.flatnonzero(np.concatenate((np.ones(1, bool), pairs[1:] != pairs[:-1])))
    times = np.diff(starts, append=len(pairs)) if n is None else np.add.reduceat(n[order], starts)
    context, word = context[order[starts]], word[order[starts]]
    order = np.argsort(context, kind="stable")
    return context[order], word[order], times[order]


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word follows each other word."""
    known, pending, size = Numbers(), [], 0

    def summed() -> pa.RecordBatch:
        numbers, contexts = (np.concatenate(c) for c in zip(*pending))
        context, word, times = _summed(contexts, numbers)
        return pa.RecordBatch.from_arrays([pa.array(context.view(np.int64)), pa.array(word.view(np.int64)), pa.array(times)], names=["context", "word", "n"])

    for _, texts in sliced(batches, "text"):
        for text in texts:
            pending.append(known.of(text))
            size += len(pending[-1][0])
        if size > 4_000_000:
            yield summed()
            pending, size = [], 0
    if pending:
        yield summed()


def seated(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that are taken when each dish's customers sit down one after another.

    A customer opens a table in proportion to `opening`, or joins one in
    proportion to its customers less the discount.  Of long queues, customers
    sit down in groups of up to a sixteenth of those who already sit.
    customers is in falling order.
    """
    tables, sitting = np.ones(len(customers)), 1
    while active := int(np.searchsorted(-customers, -sitting, "left")):
        group = np.minimum(max(1, sitting // 16), customers[:active] - sitting)
        chance = opening[:active] / (opening[:active] + sitting - discount * tables[:active])
        tables[:active] += rng.binomial(group, chance) if sitting >= 32 else rng.random(active) < chance
        sitting += max(1, sitting // 16)
    return tables


def _discount(counts: np.ndarray) -> float:
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return float(np.clip(once / max(1, once + 2 * twice), 0.05, 0.95))


def _sampled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seatings of all restaurants of a partition, as a row for each dish and one for each restaurant.

    Every word is a restaurant as a context, with the words that follow it as
    dishes; its tables are the customers of one parent that all share.  A sweep
    seats the customers of each dish anew, given the parent's customers from all
    other restaurants.  How often dishes are served in the parent is taken from the
    partition's restaurants, a random share of all.
    """
    held = [[c.to_numpy() for c in b.columns] for b in batches if b.num_rows]
    if not held:
        return
    context, word, n = (np.concatenate(c) for c in zip(*held))
    del held
    context, word, n = _summed(context.view(np.uint64), word.view(np.uint64), n)
    order = np.lexsort((word, context, -n))
    context, word, n = context[order], word[order], n[order]
    contexts, place = np.unique(context, return_inverse=True)
    dish = np.unique(word, return_inverse=True)[1]
    rng, discount = np.random.default_rng(int(contexts[0])), _discount(n)
    several = int(np.searchsorted(-n, -1, "left"))  # a single customer has a table of their own
    tables, mean = np.ones(len(n)), np.zeros(len(n))
    for sweep in range(BURN_IN + SAMPLES):
        parent, own = np.bincount(dish, tables), STRENGTH + discount * np.bincount(place, tables)
        others = parent[dish[:several]] - tables[:several] + 1 - _discount(parent)
        tables[:several] = seated(n[:several], own[place[:several]] * others / (STRENGTH + tables.sum()), discount, rng)
        if sweep >= BURN_IN:
            mean += tables / SAMPLES
    back = STRENGTH + discount * np.bincount(place, mean)
    share = (n - discount * mean) / back[place]
    order = np.argsort(place, kind="stable")
    single = lambda values: pa.array(values.astype(np.float32))
    yield pa.RecordBatch.from_arrays([pa.array(context[order].view(np.int64)), pa.array(word[order].view(np.int64)), pa.array(n[order]),
                                      single(mean[order]), single(share[order]), pa.nulls(len(n), pa.float64())], names=_SEATS_NAMES)
    none, zero = pa.nulls(len(contexts), pa.int64()), np.zeros(len(contexts))
    left = np.log10(back / (STRENGTH + np.bincount(place, n)))
    yield pa.RecordBatch.from_arrays([none, pa.array(contexts.view(np.int64)), pa.array(zero.astype(np.int64)), single(zero), single(zero), pa.array(left)], names=_SEATS_NAMES)


#: share: what a dish's customers weigh against all that its restaurant leaves to the parent.
#: left: log10 of what a restaurant leaves to the parent, in the row of the restaurant, which has no context.
_SEATS = "context long, word long, n long, tables float, share float, left double"
_SEATS_NAMES = [c.split()[0] for c in _SEATS.split(", ")]


def _frequent(rows: DataFrame, most: int) -> DataFrame:
    """The rows with the largest n, at most so many; of equal ones all or none."""
    times = sorted(rows.groupBy("n").count().collect(), reverse=True)
    fit = np.searchsorted(np.cumsum([r["count"] for r in times]), most, "right")
    return rows.where(F.col("n") >= times[fit - 1]["n"]) if fit else rows.limit(0)


def score(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of docs: key, n_tokens, n_known, train_tokens, base_score and score.

    learn: which documents the model is made of; null counts as false.  Tokens are
    the words, A-Z taken as a-z, and one end; a null text is just the end.  score is
    the log10 probability of the tokens, each given the word before, by the mean of
    the sampled seatings.  Words that are not in the training texts share what the
    model leaves to new words, so that the probabilities of all known words and of a
    new one add up to one.  base_score takes words as independent, with one added to
    each count.

    A word's probability is what its context leaves to the parent times the word's
    share there, and more if the two words are known as a pair.  So a score is a
    sum over words and one over known pairs.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    training = texts.where("learn").select("text")
    groups = 1 + (training.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARS
    counts = training.mapInArrow(_counted, "context long, word long, n long")
    seats = saved(counts.repartition(groups, "context").mapInArrow(_sampled, _SEATS), "seating")
    by_word = saved(seats.groupBy("word").agg(F.sum("n").alias("n"), F.sum("tables").alias("tables"), F.max("left").alias("left")), "words")
    known, start = by_word.where("n > 0"), by_word.where((F.col("n") == 0)).first()
    total = known.agg(*[F.coalesce(c, F.lit(0)).alias(a) for a, c in {
        "tokens": F.sum("n"), "types": F.count("n"), "tables": F.sum("tables"), "once": F.count_if(F.round("tables") == 1), "twice": F.count_if(F.round("tables") == 2)}.items()]).first()
    discount = float(np.clip(total["once"] / max(1, total["once"] + 2 * total["twice"]), 0.05, 0.95))
    every = STRENGTH + total["tables"]
    base, unknown = float(np.log10(total["tokens"] + total["types"] + 1)), float(np.log10((STRENGTH + discount * total["types"]) / every))
    known = known.select("word", "n", F.log10((F.col("tables") - discount) / every).alias("parent"), F.coalesce("left", F.lit(0.0)).alias("left"))
    pairs = seats.where("context is not null").select(_pair_column().alias("pair"), "word", "n", "share")
    more = F.log10(1 + F.col("share") / F.pow(F.lit(10.0), F.col("parent")))

    frequent = _frequent(known, FREQUENT).toArrow().sort_by("word")
    together = _frequent(pairs, FREQUENT_PAIRS).join(known.select("word", "parent"), "word").select("pair", more.cast("float").alias("more")).toArrow().sort_by("pair")
    shared = docs.sparkSession.sparkContext.broadcast((
        frequent["word"].to_numpy(), np.log10(frequent["n"].to_numpy() + 1) - base, frequent["parent"].to_numpy(), frequent["left"].to_numpy(), together["pair"].to_numpy(), together["more"].to_numpy()))
    first = start["left"] if start else 0.0

    def looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, base, parent, left, couples, more = shared.value
        known = Numbers()

        def places(among: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            place = np.minimum(np.searchsorted(among, wanted), max(0, len(among) - 1))
            return place, among[place] == wanted if len(among) else np.zeros(len(wanted), bool)

        for part, values in sliced(batches, "text"):
            tokens = [known.of(value) for value in values]
            sizes = np.array([len(own) for own, _ in tokens])
            own, context = (np.concatenate(c) for c in zip(*tokens))
            text, pair, own = np.repeat(np.arange(len(sizes)), sizes), _pair(context, own).view(np.int64), own.view(np.int64)
            place, found = places(numbers, own)
            couple, joined = places(couples, pair)
            joined &= found
            single = found & ~joined
            sums = lambda which, values: np.bincount(text[which], values, len(sizes))
            lists = lambda which, values: pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(np.bincount(text[which], minlength=len(sizes))))).astype(np.int32)), pa.array(values))
            at = place[found]
            score = first + sums(found, parent[at] + left[at]) + sums(joined, more[couple[joined]])
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(sizes), pa.array(np.bincount(text[found], minlength=len(sizes))), pa.array(sums(found, base[at]), pa.float64()), pa.array(score, pa.float64()),
                lists(~found, own[~found]), lists(~found, pair[~found]), lists(single, pair[single]), lists(single, parent[place[single]].astype(np.float32)),
            ], names=["key", "n_tokens", "found", "base", "score", "rare", "rare_pairs", "pairs", "parents"])

    kind = texts.schema["key"].dataType.simpleString()
    looked = texts.select("key", "text").mapInArrow(looked_up, f"key {kind}, n_tokens long, found long, base double, score double, rare array<long>, rare_pairs array<long>, pairs array<long>, parents array<float>")
    looked = saved(looked.withColumn("row", F.monotonically_increasing_id()), "frequent_words")

    tokens = lambda a, b: looked.select("row", F.explode(F.arrays_zip(a, b)).alias("token")).select("row", f"token.{a}", f"token.{b}")
    rare = tokens("rare", "rare_pairs").withColumnsRenamed({"rare": "word", "rare_pairs": "pair"}).join(known, "word", "left").select(
        "row", "pair", F.coalesce("parent", F.lit(unknown)).cast("float").alias("parent"), F.col("n").isNotNull().cast("int").alias("known"),
        (F.log10(F.coalesce("n", F.lit(0)) + 1) - base).alias("base"), (F.coalesce("parent", F.lit(unknown)) + F.coalesce("left", F.lit(0.0))).alias("alone"))
    others = tokens("pairs", "parents").select("row", F.col("pairs").alias("pair"), F.col("parents").alias("parent"), F.lit(0).alias("known"), F.lit(0.0).alias("base"), F.lit(0.0).alias("alone"))
    sums = rare.unionByName(others).join(pairs.select("pair", "share"), "pair", "left").groupBy("row").agg(
        F.sum("known").alias("rare_known"), F.sum("base").alias("rare_base"), F.sum(F.col("alone") + F.coalesce(more, F.lit(0.0))).alias("rare_score"))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return looked.join(sums, "row", "left").select(
        F.col("key").alias(key), "n_tokens", plus("found", "rare_known").alias("n_known"), F.lit(int(total["tokens"])).cast("long").alias("train_tokens"),
        plus("base", "rare_base").alias("base_score"), plus("score", "rare_score").alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every row of the table documents, by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 7 == 2
    return score(docs, ~held_out("doc_id")).withColumn("held_out", held_out("doc_id")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
