"""Licence scans against the same normal form in plain Python, and on rewritten licences."""

import hashlib
import textwrap

import regex

from tidewater.llm import licences


def plain_lines(text):
    text = regex.sub(licences.COPYRIGHT_LINE, "", (text or "").lower())
    text = regex.sub(r"[^\p{L}\p{N}\n]+", " ", text)
    for old, new in licences.EQUIVALENT.items():
        text = text.replace(old, new)
    return [line.strip(" ") for line in text.split("\n") if line.strip(" ")]


def test_rewritten_licences_match(spark, docs):
    mit = (licences.TEXTS / "full.txt").read_text().split("== ")[1].split("\n", 1)[1]
    rewritten = "The... \n".replace("The... ", "") + "Copyright (c) 1999-2031 Some One <x@example.org>\n\n" + mit.upper().replace(" ", "\n   ").replace(",", " ;")
    rows = [
        (1, mit), (2, rewritten), (3, mit + " And more."), (4, "A story.\n  *Released under the MIT Licence*\nthe end\nLicensed under CC BY-NC 4.0"),
        (5, None), (6, ""), (7, " \n"), (1, mit), (None, "released under the mit license"), (8, "x " * 50000), (9, "Not released under the MIT License."),
    ]
    got = licences.licence_scan(docs(rows), licences.known_licences(spark)).collect()
    want = {1: ("MIT", []), 2: ("MIT", []), 3: (None, []), 4: (None, ["CC-BY-NC-4.0", "MIT"]), None: ("MIT", ["MIT"]), 5: (None, []), 6: (None, []), 7: (None, []), 8: (None, []), 9: (None, [])}
    assert sorted(map(str, ((r.doc_id, r.text_digest, r.licence, r.notices) for r in got))) == sorted(
        str((i, hashlib.sha256(" ".join(plain_lines(t)).encode()).hexdigest(), *want[i])) for i, t in rows)
    assert licences.licence_scan(docs([]), licences.known_licences(spark)).collect() == []


def test_entire_long_licences_and_identifiers(spark, docs):
    entire = {path.stem: path.read_text() for path in (licences.TEXTS / "entire").glob("*.txt")}
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "GFDL-1.3", "Apache-2.0", "MPL-2.0", "CC0-1.0"} <= entire.keys()
    names = sorted(entire)
    narrow = lambda text: "\n".join(line if regex.search(licences.COPYRIGHT_LINE, line.lower()) else textwrap.fill(line, 40, break_long_words=False) for line in text.splitlines())
    rows = [(i, narrow(entire[name])) for i, name in enumerate(names)]
    want = {i: (name, []) for i, name in enumerate(names)}
    stated = [
        ("GPL-3.0", None, entire["GPL-3.0"].split("How to Apply These Terms")[0]), ("MIT", ["MIT"], "// SPDX-License-Identifier: MIT"),
        (None, ["Apache-2.0", "GPL-2.0"], "x = 1\n# SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR Apache-2.0)\n"), (None, [], "SPDX-License-Identifier: LicenseRef-Mine"),
    ]
    rows += [(100 + i, text) for i, (_, _, text) in enumerate(stated)]
    want |= {100 + i: (name, notices or []) for i, (name, notices, _) in enumerate(stated)}
    got = {r.doc_id: (r.licence, r.notices) for r in licences.licence_scan(docs(rows), licences.known_licences(spark)).collect()}
    assert {i: found[0] for i, found in got.items()} == {i: found[0] for i, found in want.items()}
    assert {i: found[1] for i, found in got.items() if i > 100} == {i: found[1] for i, found in want.items() if i > 100}


def test_known_texts_differ(spark):
    known = licences.known_licences(spark).collect()
    assert {"MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Zlib", "Apache-2.0"} <= {r.licence for r in known}
    assert hashlib.sha256(b"").hexdigest() not in {r.digest for r in known}


def test_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    got = {r.doc_id: r for r in licences.document_licences(spark, sf0001).collect()}
    assert len(got) == len(docs)
    for r in docs:
        assert ("MIT" in got[r.doc_id].notices) == any(x in ("released under the mit license", "licensed under the mit license") for x in plain_lines(r.text))
