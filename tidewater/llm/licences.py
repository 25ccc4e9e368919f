"""Licence scans: texts in a canonical form, looked up by digest among known licence texts."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import saved

#: Spellings that licence guidelines treat as equal, applied after punctuation has become spaces.
EQUIVALENT = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "favour": "favor",
    "https ": "http ",
    "per cent": "percent",
}

#: A line that names who holds the copyright since when, which differs between copies of a licence.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(copyright|\(c\)|©)[ \t]*(\(c\)|©|by\b|\d{4}|[<\[{])[^\n]*$"

#: What a line that names licences by their SPDX identifiers begins with, in canonical form.
IDENTIFIER = "spdx license identifier "

#: Where the appendix on how to use a licence begins, which copies may leave out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

TEXTS = Path(__file__).parent / "licence_texts"


def _one_spelling(plain: Column) -> Column:
    for old, new in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(old), F.lit(new))
    return plain


def canonical_lines(text: Column) -> Column:
    """The text's lines that hold letters or digits: lower case, single spaces for all else, one spelling, no copyright lines."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(_one_spelling(plain), "\n"), lambda line: F.trim(line)), lambda line: line != "")


def joined(lines: Column) -> Column:
    """The lines as one, where spellings of two words can have been on two lines."""
    return _one_spelling(F.array_join(lines, " "))


def digest(lines: Column) -> Column:
    return F.sha2(joined(lines), 256)


def known_licences(spark: SparkSession, folder: Path = TEXTS) -> DataFrame:
    """(digest, length, licence) of the canonical texts in a folder.

    full.txt holds short licences under == NAME, entire/NAME.txt a long one each,
    with or without its appendix, and notices.txt one a line after NAME:.
    identifiers.txt lists SPDX identifiers; lines that state one have no length,
    and the name of the licence without -only or -or-later.
    """
    full = [part.split("\n", 1) for part in ("\n" + (folder / "full.txt").read_text()).split("\n== ")[1:]]
    notices = [line.split(": ", 1) for line in (folder / "notices.txt").read_text().splitlines() if line]
    for path in sorted((folder / "entire").glob("*.txt")):
        text = path.read_text()
        terms, end, _ = text.partition(END_OF_TERMS)
        full += [[path.stem, text], [path.stem, terms + end], [path.stem, terms]] if end else [[path.stem, text]]
    identifiers = [(i.removesuffix("-only").removesuffix("-or-later"), IDENTIFIER + i, True) for i in (folder / "identifiers.txt").read_text().split()]
    texts = spark.createDataFrame([*((*text, False) for text in full + notices), *identifiers], "licence string, text string, identifier boolean")
    lines = canonical_lines(F.col("text"))
    named = texts.select(digest(lines).alias("digest"), F.when(~F.col("identifier"), F.length(joined(lines))).alias("length"), "licence")
    return named.groupBy("digest", "length").agg(F.min("licence").alias("licence"))


def _identified(lines: Column) -> Column:
    """A line for each licence in the SPDX expressions among the lines, without exceptions to it."""
    stated = F.transform(F.filter(lines, lambda line: line.startswith(IDENTIFIER)), lambda line: F.replace(line, F.lit(IDENTIFIER), F.lit("")))
    parts = F.flatten(F.transform(stated, lambda line: F.split(line, r" (?:or(?! later\b)|and) ")))
    return F.transform(parts, lambda part: F.concat(F.lit(IDENTIFIER), F.regexp_replace(part, " with .*", "")))


def licence_scan(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text_digest, licence, notices): which known text each document is, and which its lines are.

    licence is set if the entire document is a known text, whatever its line
    breaks; notices lists, by name, the licences whose known texts are entire
    lines of it or that its SPDX-License-Identifier lines state.  One row per row of docs; null, empty and blank texts match
    nothing and have the digest of an empty text.  Rows that share a text share
    its findings, so neither null nor repeated keys mix documents up.  known is
    a list of licences, not of documents, and small enough to send everywhere.
    Only lines as long as a known text are looked up, as no others can be equal.
    """
    known = known.select(F.col("digest").alias("_digest"), F.col("licence").alias("_licence"), "length")
    lengths = [r["length"] for r in known.select("length").where("length is not null").distinct().collect()]
    # The array of one keeps Spark from writing the long expression out for each of its uses.
    lines = docs.select(F.col(key), F.explode(F.array(canonical_lines(F.coalesce(F.col(text), F.lit(""))))).alias("_lines"))
    likely = F.filter("_lines", lambda line: F.length(line).isin(lengths))
    found = saved(lines.select(F.col(key), digest(F.col("_lines")).alias("text_digest"), F.concat(likely, _identified(F.col("_lines"))).alias("_likely")), "licence_digests")

    known = F.broadcast(known.drop("length"))
    single = found.select("text_digest", F.explode("_likely").alias("_line")).withColumn("_digest", F.sha2("_line", 256))
    notices = single.join(known, "_digest").groupBy("text_digest").agg(F.sort_array(F.collect_set("_licence")).alias("notices"))
    matched = found.join(known, F.col("text_digest") == F.col("_digest"), "left")
    return matched.join(notices, "text_digest", "left").select(
        key, "text_digest", F.col("_licence").alias("licence"), F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The known licences in every row of the table documents."""
    return licence_scan(spark.read.parquet(f"{root}/documents.parquet"), known_licences(spark))
