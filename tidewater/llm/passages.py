"""Removal of passages that occur more than once in a corpus, found with suffix automata."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import per_text, saved, sliced, words

#: Words of the short runs by whose least hash windows are dealt out.
RUN = 8

#: Words of reference passages that one automaton holds at most, but for a larger single group.
SHARD_WORDS = 100_000

#: Groups with more different passages than this are counted window by window instead.
GROUP_PASSAGES = 1_000

_RANDOM = np.random.default_rng(1).integers(0, 1 << 63, RUN + 1).astype(np.uint64) | np.uint64(1)
_BASE = int(_RANDOM[RUN])
_STRETCH = "least long, digest long, row long, start int, n int, twice boolean"


class Hashes(dict):
    """The hash of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, own: list[bytes]) -> np.ndarray:
        if len(self) > 500_000:
            self.clear()
        return np.fromiter(map(self.__getitem__, own), np.uint64, len(own))


def stretches(hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(least, digest, start, n, twice): runs of n windows from word `start` on whose least hash of a short run of words is the same.

    Equal windows have equal least hashes wherever they stand, so only stretches
    with the same one can hold equal windows, and a stretch can repeat one of its
    own windows only if it has that hash twice.  digest covers all words of the stretch.
    """
    n = len(hashes) - window + 1
    if n < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)
    runs = sum(hashes[i : len(hashes) - RUN + 1 + i] * _RANDOM[i] for i in range(RUN))
    runs = (runs ^ (runs >> np.uint64(31))) * _RANDOM[0]
    runs ^= runs >> np.uint64(29)
    least, width = runs, 1
    while width < window - RUN + 1:
        step = min(width, window - RUN + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    start = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    count = np.diff(np.append(start, n))
    power, back = (_powers(base, len(hashes)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * power)))
    end = start + count + window - 1
    digest = (sums[end] - sums[start]) * back[start] + end.astype(np.uint64) - start.astype(np.uint64)
    values, times = np.unique(runs, return_counts=True)
    twice = np.isin(least[start], values[times > 1])
    for i in np.flatnonzero(twice):
        twice[i] = np.count_nonzero(runs[start[i] : end[i] - RUN + 1] == least[start[i]]) > 1
    return least[start], digest, start, count, twice


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class SuffixAutomaton:
    """All runs of words in some passages, with how often each occurs."""

    def __init__(self, passages: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, count = [-1], [0], [0]
        for passage in passages:
            state = 0
            for word in passage:
                state = self._extended(state, word, count)
                count[state] += 1
        for state in sorted(range(1, len(count)), key=self.length.__getitem__, reverse=True):
            count[self.link[state]] += count[state]
        self.count = count
        self.repeated = [0] * len(count)  # length of the longest ending of a state's runs that occurs twice
        for state in sorted(range(1, len(count)), key=self.length.__getitem__):
            self.repeated[state] = self.length[state] if count[state] > 1 else self.repeated[self.link[state]]

    def _new(self, length: int, link: int, following: dict[bytes, int], count: list[int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        count.append(0)
        return len(count) - 1

    def _split(self, state: int, word: bytes, target: int, count: list[int]) -> int:
        """The state for the runs of `target` that end runs of `state`, apart from its longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]), count)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extended(self, state: int, word: bytes, count: list[int]) -> int:
        if (known := self.next[state].get(word)) is not None:
            return self._split(state, word, known, count)
        new = self._new(self.length[state] + 1, 0, {}, count)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word], count)
        return new

    def matches(self, passage: list[bytes]) -> Iterator[int]:
        """For each word of one of the passages, the length of the longest run ending there that occurs twice or more."""
        state = 0
        for i, word in enumerate(passage, 1):
            state = self.next[state][word]
            yield i if self.count[state] > 1 else self.repeated[state]


def _repeats_in_shards(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of passages that come sorted by group; whole groups share an automaton."""

    def searched(shard: list[tuple]) -> pa.RecordBatch:
        automaton = SuffixAutomaton([own for _, _, _, own in shard])
        rows = [(row, start + i - window + 1) for row, start, asked, own in shard if asked for i, n in enumerate(automaton.matches(own)) if n >= window]
        return pa.RecordBatch.from_arrays([pa.array([r for r, _ in rows], pa.int64()), pa.array([s for _, s in rows], pa.int32())], names=["row", "start"])

    shard, size, group = [], 0, None
    for batch in batches:
        for least, row, start, asked, passage in zip(*(c.to_pylist() for c in batch.columns)):
            if least != group and size > SHARD_WORDS:
                yield searched(shard)
                shard, size = [], 0
            group = least
            shard.append((row, start, asked, words(passage)))
            size += len(shard[-1][3])
    if shard:
        yield searched(shard)


def _windows(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Every window of the passages, by a digest."""
    for batch in batches:
        for _, row, start, _, passage in zip(*(c.to_pylist() for c in batch.columns)):
            own = words(passage)
            digests = [xxhash.xxh128_digest(b" ".join(own[i : i + window])) for i in range(len(own) - window + 1)]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(np.full(len(digests), row)), pa.array(np.arange(start, start + len(digests), dtype=np.int32))], names=["digest", "row", "start"])


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(row, start, n): the n windows from word `start` on of each row that start anywhere else too.  docs: (row, text).

    Windows are dealt out in stretches that can only match inside their group.
    Equal stretches settle most windows by their number.  Different stretches of
    a group are reference passages: one copy of each goes, with whole groups
    to a shard, into a suffix automaton that they are then matched against.  Groups of very many
    different passages are spread over all tasks and counted by window.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Hashes()
        for part, texts in sliced(batches, "text"):
            found = [stretches(known.of(words(t)), window) for t in texts]
            least, digest, start, n, twice = (np.concatenate(c) for c in zip(*found))
            row = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (least.view(np.int64), digest.view(np.int64), row, start.astype(np.int32), n.astype(np.int32), twice)], names=["least", "digest", "row", "start", "n", "twice"])

    every = saved(docs.select("row", "text").mapInArrow(cut, _STRETCH), "stretches")
    kinds = every.groupBy("least", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "n")).alias("first"), F.max("twice").alias("twice"))
    groups = kinds.groupBy("least").agg(F.count(F.lit(1)).alias("kinds"), F.sum("copies").alias("total"), F.max("twice").alias("any_twice")).where("total > 1 or any_twice")
    kinds = saved(kinds.join(groups, "least"), "repeated_stretches")
    settled = every.join(kinds.where("copies > 1").select("least", "digest"), ["least", "digest"]).select("row", "start", "n")

    asked = kinds.where("kinds > 1 or copies = 1 and twice").select("first.*", "least", (F.col("copies") == 1).alias("asked"), (F.col("kinds") > GROUP_PASSAGES).alias("many"))
    wanted = asked.groupBy("row").agg(F.collect_list(F.struct("least", "start", "n", "asked", "many")).alias("wanted"))

    def lifted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in sliced(batches, "text"):
            rows = []
            for row, text, own_wanted in zip(part.column(0).to_pylist(), texts, part.column(2).to_pylist()):
                own = words(text)
                rows += [w | {"row": row, "passage": b" ".join(own[w["start"] : w["start"] + w["n"] + window - 1])} for w in own_wanted]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("least", pa.int64()), ("row", pa.int64()), ("start", pa.int32()), ("asked", pa.bool_()), ("passage", pa.binary()), ("many", pa.bool_())]))

    passages = saved(docs.select("row", "text").join(wanted, "row").mapInArrow(lifted, "least long, row long, start int, asked boolean, passage binary, many boolean"), "passages").distinct()
    few = passages.where("not many").drop("many").repartition("least").sortWithinPartitions("least", "row", "start")
    matched = few.mapInArrow(lambda b: _repeats_in_shards(b, window), "row long, start int")
    single = passages.where("many").drop("many").mapInArrow(lambda b: _windows(b, window), "digest binary, row long, start int")
    counted = single.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return settled.unionByName(matched.unionByName(single.join(counted, "digest").select("row", "start")).withColumn("n", F.lit(1)))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35, also: tuple[str, ...] = ()) -> DataFrame:
    """(key, columns named in also, n_words, n_removed, kept): every text without the words of windows that occur anywhere else, too.

    A window is `window` words in a row; all of its occurrences go, the first
    included, and windows are judged on the texts as given.  kept holds the other
    words, joined by one space.  Null, empty and short texts lose nothing; repeated
    rows are copies of each other.  One row per row of docs.
    """
    rows = docs.select(F.struct(key, *also).alias("_key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))
    found = repeated_windows(rows.select("row", "text"), window).groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("_spans"))

    def make() -> Callable:
        def one(value: bytes | None, spans: list[dict] | None) -> tuple[int, int, str]:
            own = words(value)
            if not spans:
                return len(own), 0, b" ".join(own).decode()
            edges = np.zeros(len(own) + 1, np.int64)
            start, n = (np.array([s[c] for s in spans]) for c in ("start", "n"))
            np.add.at(edges, start, 1)
            np.add.at(edges, start + n + window - 1, -1)
            kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
            return len(own), len(own) - len(kept), b" ".join([own[i] for i in kept.tolist()]).decode()

        return one

    joined = rows.join(found, "row", "left")
    return per_text(joined, "text", ["_key"], "n_words long, n_removed long, kept string", make, also="_spans").select("_key.*", "n_words", "n_removed", "kept")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the table documents without passages that repeat, with a digest in place of the text."""
    kept = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
