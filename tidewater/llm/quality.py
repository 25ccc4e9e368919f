"""Quality rules: how far a document's characters and common words lie from those of its language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import filtered, per_text, saved, sliced, words

#: Character classes of the histograms; every character beyond ASCII counts as a letter.
CLASSES = ["white space", "letter", "capital", "digit", "punctuation", "symbol"]
SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"
_PUNCTUATION = b".,;:!?\"'()-"
_WINDOW = 8
_PLACES = np.random.default_rng(0).integers(0, 1 << 63, _WINDOW).astype(np.uint64) | np.uint64(1)
_BARE = bytes.maketrans(_PUNCTUATION[:-1], b" " * (len(_PUNCTUATION) - 1))


@dataclass(frozen=True)
class Limits:
    """When a document is rejected.

    The distance of a small sample from its own source falls with the root of its
    size, so the limit for words is `words + words_noise / sqrt(number of words)`.
    Documents under `min_words` are judged by the counts alone.
    """

    characters: float = 0.27
    words: float = 0.25
    words_noise: float = 1.4
    min_words: int = 50


def _class_of(byte: int) -> int | None:
    if 128 <= byte < 192:
        return None  # goes on with a character that has been counted
    char = bytes([byte])
    for i, own in enumerate((_SPACE, None, None, b"0123456789", _PUNCTUATION)):
        if own and char in own:
            return i
    return 1 if byte >= 192 or char.islower() else 2 if char.isupper() else 5


_BY_CLASS = np.zeros((256, len(CLASSES)), np.int64)
for _b in range(256):
    if (_c := _class_of(_b)) is not None:
        _BY_CLASS[_b, _c] = 1


def byte_counts(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256)


def common_form(text: bytes) -> list[bytes]:
    """The words in lower case and without punctuation, to count common ones."""
    return text.lower().translate(_BARE).split()


def repeated_words(own: list[bytes]) -> int:
    """Words inside eight-word windows that occur twice or more in the text."""
    n = len(own) - _WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, own), np.int64, len(own)).view(np.uint64)
    windows = sum(hashes[i : i + n] * _PLACES[i] for i in range(_WINDOW))
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[place] > 1)
    edges = np.zeros(len(own) + 1, np.int64)
    edges[starts] += 1
    edges[starts + _WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """The Jensen-Shannon distance of two distributions, from 0 to 1."""
    middle = (p + q) / 2
    terms = [np.sum(x[x > 0] * np.log2(x[x > 0] / middle[x > 0])) for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(terms) / 2)))


@dataclass(frozen=True)
class Reference:
    """What texts of one language are like: shares of its common words, then of all others; shares of the classes."""

    common: list[bytes]
    words: np.ndarray
    classes: np.ndarray


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang", share: float = 0.002, least: int = 5000) -> dict[str, Reference]:
    """The reference of every language with at least `least` words, over all its texts.

    A word is common if it makes up at least `share` of its language's words, so
    a language has at most 1 / share of them.  Fewer than `least` words give no
    stable shares, however small or large the corpus is.  Documents with a null or
    blank language are in no reference.  Counts are exact: a word that is common
    overall is common in some blocks of text, which a first pass finds, and a
    second pass counts those words everywhere.
    """
    texts = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("_text")).where(F.trim("lang") != "")

    def often(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[str, Counter] = {}

        def flushed(own: str) -> pa.RecordBatch:
            block = blocks.pop(own)
            total = block.total()
            return _counts({own: {w: n for w, n in block.items() if 2 * n >= share * total} | {_TOTAL: total}})

        for part, values in sliced(batches, "_text"):
            for own, value in zip(part.column(0).to_pylist(), values, strict=True):
                block = blocks.setdefault(own, Counter())
                block.update(common_form(value or b""))
                if len(block) > BLOCK_WORDS:
                    yield flushed(own)
        for own in list(blocks):
            yield flushed(own)

    found = saved(_summed(texts.mapInArrow(often, _COUNTED)), "common_words")
    sizes = found.where((F.col("word") == _TOTAL.decode()) & (F.col("n") >= least)).select("lang", F.col("n").alias("_total"))
    likely: dict[str, list[bytes]] = {}
    for r in found.join(sizes, "lang").where(F.col("n") >= F.col("_total") * (share / 2)).collect():
        likely.setdefault(r["lang"], []).append(r["word"].encode())
    if not likely:
        return {}

    def exactly(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {k: np.zeros(len(own) + len(CLASSES), np.int64) for k, own in likely.items()}
        for part, values in sliced(batches, "_text"):
            for own, value in zip(part.column(0).to_pylist(), values, strict=True):
                if own not in likely:
                    continue
                seen = Counter(common_form(value or b""))
                seen[_TOTAL] = seen.total()
                sums[own] += np.concatenate(([seen[w] for w in likely[own]], byte_counts(value or b"") @ _BY_CLASS))
        yield _counts({k: dict(zip([*likely[k], *(f" {c}".encode() for c in CLASSES)], v.tolist())) for k, v in sums.items()})

    exact: dict[str, dict[bytes, int]] = {}
    for r in _summed(texts.mapInArrow(exactly, _COUNTED)).collect():
        exact.setdefault(r["lang"], {})[r["word"].encode()] = r["n"]
    return {k: _reference(own, share) for k, own in exact.items()}


#: Entries among counts of words that can't be words, as they hold a space.
_TOTAL = b" all words"
_COUNTED = "lang string, word string, n long"

#: Distinct words of one language that a task counts before it reports the frequent ones.
BLOCK_WORDS = 200_000


def _counts(by_lang: dict[str, dict[bytes, int]]) -> pa.RecordBatch:
    rows = [{"lang": k, "word": w.decode(), "n": n} for k, own in by_lang.items() for w, n in own.items()]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())]))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _reference(counts: dict[bytes, int], share: float) -> Reference:
    total = max(1, counts.pop(_TOTAL))
    classes = np.array([counts.pop(f" {c}".encode()) for c in CLASSES], float)
    common = sorted(w for w, n in counts.items() if n >= share * total)
    shares = np.array([counts[w] / total for w in common])
    return Reference(common, np.append(shares, max(0.0, 1 - shares.sum())), classes / max(1, classes.sum()))


def _word_distance(seen: Counter, reference: Reference) -> float:
    common, total = np.array([seen[w] for w in reference.common], float), max(1, seen.total())
    return distance(np.append(common, total - common.sum()) / total, reference.words)


def verdict(references: dict[str, Reference], limits: Limits = Limits()) -> Callable[[bytes | None, str | None], tuple]:
    """A function from a text and its language to the columns of judge, in their order."""

    def one(value: bytes | None, own_lang: str | None) -> tuple:
        value = value or b""
        own, count = words(value), byte_counts(value)
        n, repeated = len(own), repeated_words(own)
        classes = count @ _BY_CLASS
        lines = [line for line in value.split(b"\n") if line.split()]
        failed = n < 20 or 100 * repeated > 30 * n
        counts = (n, int(classes[1:].sum()), int(count[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated, failed)
        likely = [references[own_lang]] if own_lang in references else [] if (own_lang or "").strip(" ") else references.values()
        if not n or not likely:
            return *counts, None, None, not failed
        seen = Counter(common_form(value))
        by_word, reference = min(((_word_distance(seen, r), r) for r in likely), key=lambda found: found[0])
        by_class = distance(classes / classes.sum(), reference.classes)
        near = n < limits.min_words or by_class <= limits.characters and by_word <= limits.words + limits.words_noise / np.sqrt(n)
        return *counts, by_class, by_word, bool(not failed and near)

    return one


def judge(docs: DataFrame, references: dict[str, Reference], key: str = "doc_id", text: str = "text", lang: str = "lang", limits: Limits = Limits()) -> DataFrame:
    """Counts, distances and verdict of every document, one row per row of docs.

    Columns: the key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 20 words, or over 30 % of them in repeated windows),
    char_distance and word_distance (null without words or reference), and kept.
    A null text is like an empty one, which fails.  A document with a null or blank
    language is compared with the reference whose words are nearest; one in a
    language without a reference is judged by the counts alone.
    """

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, char_distance double, word_distance double, kept boolean"
    return per_text(docs, text, [key], schema, lambda: verdict(references, limits), also=lang)


def good_documents(docs: DataFrame, references: dict[str, Reference], text: str = "text", lang: str = "lang", limits: Limits = Limits()) -> DataFrame:
    """The documents that judge keeps, with all their columns."""

    def make() -> Callable:
        one = verdict(references, limits)
        return lambda value, own_lang: one(value, own_lang)[-1]

    return filtered(docs, text, make, also=lang)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every row of the table documents, against references made of the same table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return judge(docs, language_references(docs))
