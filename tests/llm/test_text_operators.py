"""Small made-up texts and pages for the operators that work on single documents."""

import gzip
import hashlib
import math
import os
import random
import re
import textwrap
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campanile.llm import language_model
from campanile.llm.byte_pairs import VOCABULARY_FILE, encode_texts, load_tokenizer
from campanile.llm.language_model import score_texts
from campanile.llm.languages import identify_languages, train_language_model
from campanile.llm.licence_texts import LICENCE_TEXTS
from campanile.llm.licences import NOTICE_WORD, known_notices, scan_licences
from campanile.llm.main_content import FRAMES, WORD, extract_main_text, learn_weights, main_text
from campanile.llm.quality import score_quality, train_quality_model
from campanile.llm.web_archives import (RECORD_SCHEMA, archived_payloads, convert_archives, read_arc, read_warc,
                                        to_warc_records, unread_archives, write_warc)

ODD_TEXTS = [None, "", " ", "a", "Hello, the WORLD's é <|endoftext|> 12", "ΑΣ ΟΔΟΣ", "a\x1cb", "中文🙂", "a" * 3000]


def test_encoding_equals_the_tokenizers_library(spark):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    random.seed(5)
    texts = ODD_TEXTS + ["".join(random.choices("aabeht 'sSΣİé\x1c\x85 中1٣½🙂-_.,!\n<|>", k=random.randint(0, 60)))
                         for _ in range(500)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for row in encode_texts(docs, load_tokenizer(), decode=True).collect():
        ids = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == known.decode(ids, skip_special_tokens=False)


def test_scores_count_all_training_tokens(spark):
    texts = [(1, "A b a", True), (2, "a b", True), (3, "b c", False), (4, None, False), (5, "", None)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(texts, "doc_id long, text string, train boolean")).collect()}
    counts = Counter(["a", "b", "a", None, "a", "b", None])
    for doc_id, words in ((3, ["b", "c", None]), (4, [None]), (5, [None]), (1, ["a", "b", "a", None])):
        row = got[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), 7)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (7 + 4)) for w in words))
        assert row.score < 0


def test_scores_follow_passages_longer_than_word_pairs(spark):
    # Made-up passages: only the third word back tells which word comes next.
    texts = ["red b c rarest", "blue b c common"] * 2000
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(-1, "red b c rarest", False), (-2, "red b c common", False)]
    got = {r.doc_id: r.score for r in score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, train boolean")).where("doc_id < 0").collect()}
    assert got[-1] > 2 * math.log10(0.5) and got[-2] < got[-1] - 1.5


def test_arcs_take_less_room_than_their_hashes():
    # Made-up words, drawn as unevenly as those of a natural text.
    words = np.minimum(np.random.default_rng(2).zipf(1.3, 100_000), 30_000).tolist()
    table = pa.table({"text": [" ".join(map(str, words))], "train": [True]})
    hashes, uses = np.unique(language_model._tokens(table.select(["text"]).to_batches())[0], return_counts=True)
    hashes, uses = hashes[uses > 1], uses[uses > 1]
    common = language_model.CommonWords(hashes, np.argsort(np.argsort(-uses)).astype(np.uint32) + np.uint32(1))
    arcs, room, found = language_model._arcs(table, common, 4), 0, []
    for a, b in zip(arcs.first, arcs.first[1:]):
        found.append(language_model._arc_hashes(arcs.before[a:b], arcs.word[a:b], np.bincount(arcs.length[a:b], minlength=4)))
        room += len(language_model._squeezed(arcs.before[a:b], rising=True)) + len(language_model._squeezed(arcs.word[a:b]))
    line = [None, *words, None]
    runs = {(*line[i:i + n],) for n in range(1, 5) for i in range(n == 1, len(line) - n + 1)}
    found = np.unique(np.concatenate(found))
    assert len(found) == len(arcs.word) == len(runs)
    assert room < 0.8 * len(language_model._squeezed(found, rising=True))


def test_language_and_quality_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    train, test = docs.where("doc_id % 3 > 0"), docs.where("doc_id % 3 = 0")
    found = identify_languages(test, train_language_model(train)).join(test.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = score_quality(test, train_quality_model(train, labels)).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in scored) >= 0.93 * len(scored)


def test_texts_without_letters_have_no_language(spark, sf001):
    model = train_language_model(spark.read.parquet(f"{sf001}/documents.parquet"), max_rows=100)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?")], "doc_id long, text string")
    assert {tuple(r) for r in identify_languages(docs, model).collect()} == {(i, "und", 0.0, False) for i in (1, 2, 3)}


def test_main_text_leaves_out_what_is_beside_it(spark):
    page = ("<title>T</title><header>Made-up site</header><div id=menu><ul><li><a href=1>One</a></ul></div><article><h1>A &amp; b</h1>"
            "<p>First <i>par</i>t\n here.<div class=ad>Buy this invented thing</div><p>End.</article>"
            "<div class=comments><p>A long made-up reader comment that nobody asked for</div>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<nav>x"), (4, "w", "plain")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages, learn_weights(pages)).collect()}
    assert got == {1: "A & b\n\nFirst part here.\n\nEnd.", 2: "", 3: "", 4: "plain"}


def test_main_text_is_kept_within_elements_named_like_side_elements(spark):
    # Made-up pages.
    text, comment = (" ".join(f"{w}{i}" for i in range(30)) for w in ("word", "reply"))
    rest = f"<div class=comments><article><p>{comment} {comment}</p></article></div>"
    htmls = [f'<div class="page has-sidebar"><nav>Home</nav><article><p>{text}</p></article>{rest}</div>',
             f'<form id="aspnetForm"><div class=menu>Home</div><main><p>{text}</p></main></form>',
             f'<form id="aspnetForm"><div class="with-menu"><nav>Home</nav><p>{text}</p>{rest}</div></form>',
             f"<p>{text}</p><div class=comments>{comment}</div>"]
    pages = spark.createDataFrame([(i, "u", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages, learn_weights(pages)).collect()} == dict.fromkeys(range(4), text)


def test_main_text_keeps_a_short_list_at_the_end_of_an_article():
    page = "<p>Site</p><article><p>Some made-up words of text</p><ul><li>One</li><li>Two</li></ul></article><p>More</p>"
    assert main_text(page, FRAMES | {WORD: 1.0}) == "Some made-up words of text\n\nOne\n\nTwo"


def test_main_text_of_loose_markup():
    weights = FRAMES | {WORD: 1.0}
    # Made-up pages.
    words = lambda n, w: " ".join(f"{w}{i}" for i in range(n))
    assert main_text(f"<article><p>{words(20, 'a')}</p></article><div>{words(30, 'b')}</div>", weights) == words(20, "a")
    assert main_text(f"<div>{words(900, 'b')}</div><article>{words(20, 'a')}</article>", weights) == words(900, "b")
    assert main_text("<article><p>One two</p><img alt=it's src=x><p>three four</p><p>it's five</p></article>", weights) == \
        "One two\n\nthree four\n\nit's five"
    assert main_text('<article><p title="x>text one</p><p>text two</p></article>', weights) == "text one\n\ntext two"
    assert main_text('<article><p title="x>text one</p><a href="y">text two</a></article>', weights) == "text one\n\ntext two"
    assert main_text('<article><p title="a > b" class=\'c\'>text</p></article>', weights) == "text"
    assert main_text("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", weights) == "So x=2 holds."
    assert (main_text("", weights), main_text("<", weights)) == ("", "<")


def test_unclosed_tags_take_linear_time():
    for tag in ("<p ", "<script ", "<!x", "<a b=\"", "<a b='c", "</p", "<form "):
        began = time.process_time()
        main_text(tag * (1_000_000 // len(tag)), FRAMES | {WORD: 1.0})
        assert time.process_time() - began < 30, tag


def test_licences_match_as_whole_texts(spark):
    mit = "Copyright (c) 2020 Made Up Person\n" + LICENCE_TEXTS["MIT"].replace("SOFTWARE", "Software,")
    docs = spark.createDataFrame([(1, mit), (2, "Text.\nLicenced under the apache licence version 2.0"), (3, None),
                                  (4, mit + " And more."), (5, "")], "doc_id long, text string")
    got = {r.doc_id: (r.licence, r.notices) for r in scan_licences(docs).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["Apache-2.0"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_full_licences_match_with_and_without_headings(spark):
    gpl, apache = LICENCE_TEXTS["GPL-2.0-only"], LICENCE_TEXTS["Apache-2.0"]
    # Made-up copyright lines.
    texts = [("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 Made Up Person\n\n" + LICENCE_TEXTS["MIT"]),
             ("Apache-2.0", "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n" + apache),
             ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Made Up Person")),
             ("Apache-2.0", apache.partition("END OF TERMS")[0]),
             ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nCopyright (C) 1989, 1991 Free Software "
              "Foundation, Inc.,\n51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA\n" + gpl)]
    texts += LICENCE_TEXTS.items()
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.licence for r in scan_licences(docs).collect()} == {i: name for i, (name, _) in enumerate(texts)}
    assert {"BSD-3-Clause", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= LICENCE_TEXTS.keys()


def test_notices_name_licences_by_identifier_or_standard_header(spark):
    names = ["BSD-3-Clause", "ISC", "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1-or-later", "Apache-2.0", "CC0-1.0", "Zlib"]
    texts = [(name, f"// SPDX-License-Identifier: {name}\ncode") for name in names] + [
        ("GPL-2.0-or-later", "/* SPDX-License-Identifier: GPL-2.0+ */"), ("GPL-2.0-only", "# SPDX-License-Identifier: GPL-2.0"),
        ("Apache-2.0", '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file'),
        ("MPL-2.0", " * This Source Code Form is subject to the terms of the Mozilla Public\n"
                    " * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can"),
        ("GPL-3.0-or-later", " * it under the terms of the GNU General Public License as published by\n"
                             " * the Free Software Foundation, either version 3 of the License, or\n * (at your option)")]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.notices for r in scan_licences(docs).collect()} == {i: [name] for i, (name, _) in enumerate(texts)}


def test_licences_match_in_the_forms_that_projects_give_them(spark):
    bsd, mit = LICENCE_TEXTS["BSD-3-Clause"], LICENCE_TEXTS["MIT"]
    # Made-up holders.
    named = bsd.replace("the copyright holder nor", "Made Up Labs, Inc. nor").replace(
        "THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "MADE UP LABS").replace("SHALL THE COPYRIGHT HOLDER OR", "SHALL MADE UP LABS OR")
    texts = [("BSD-3-Clause", re.sub(r"(?m)^\d\.", "*", bsd)), ("BSD-3-Clause", re.sub(r"(?m)^(\d)\.", r"(\1)", bsd)),
             ("BSD-3-Clause", named), ("BSD-3-Clause", textwrap.fill(named, 60)),
             ("MIT", "MIT License\n\nCopyright Made Up Person\n\n" + mit), ("MIT", "Copyright Made Up Person\n" + mit),
             ("MIT", "\n\n".join(textwrap.fill(part, 30) for part in mit.split("\n\n"))),
             (None, "Licensed under the MIT license."), (None, bsd.replace("without specific prior", "with"))]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.licence for r in scan_licences(docs).collect()} == {i: name for i, (name, _) in enumerate(texts)}


def test_notices_come_from_expressions_but_not_from_instructions(spark):
    texts = [(["Apache-2.0", "MIT"], "x\n// SPDX-License-Identifier: MIT OR Apache-2.0"),
             (["GPL-2.0-or-later", "ISC", "MIT"],
              "/* SPDX-License-Identifier: (MIT AND ISC) OR GPL-2.0+ WITH Classpath-exception-2.0 */"),
             ([], "SPDX-License-Identifier: see the MIT file"), (["MIT"], "Licensed under the MIT license."),
             *(([], LICENCE_TEXTS[name]) for name in ("GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "Apache-2.0", "MPL-2.0")),
             (["MIT"], LICENCE_TEXTS["GPL-2.0-only"] + "\nLicensed under MIT")]
    docs = spark.createDataFrame([(i, t, "x") for i, (_, t) in enumerate(texts)], "doc_id long, text string, licence string")
    assert {r.doc_id: r.notices for r in scan_licences(docs).collect()} == {i: names for i, (names, _) in enumerate(texts)}
    odd = docs.where("doc_id = 3").select(F.lit(None).cast("long").alias("doc_id"), "text")
    assert [r.notices for r in scan_licences(odd.union(odd)).collect()] == [["MIT"], ["MIT"]]
    assert scan_licences(docs.limit(0)).collect() == []


def test_every_known_notice_holds_a_notice_word(spark, monkeypatch):
    monkeypatch.setattr("campanile.llm.licences.digest", lambda text: text)
    notices = [r.digest for r in known_notices(spark).collect()]
    assert len(notices) > 300 and all(re.search(NOTICE_WORD, n) for n in notices)


def test_archives_convert_and_read_back(spark, tmp_path):
    # Made-up captures in both versions of the format; bytes need not be text.
    def archive(version: int, fields: str, records: list[tuple[str, bytes]]) -> bytes:
        about = f"{version} 0 test\n{fields}\n".encode()
        out = f"filedesc://x 0.0.0.0 20240101000000 text/plain {len(about)}\n".encode() + about
        for url, payload in records:
            body = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + payload
            middle = "" if version == 1 else " 200 - - 0 x"
            out += f"\n{url} 192.0.2.1 20240102030405 text/html{middle} {len(body)}\n".encode() + body
        return out + b"\n"

    same, other = b"\xff\x00\r\n\r\nWARC/1.0\r\n" * 20, b"short"
    v1 = archive(1, "URL IP-address Archive-date Content-type Archive-length", [("http://b/", same), ("http://c/", other)])
    v2 = archive(2, "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
                 [("http://a/", same), ("http://d/", other), ("http://e/", b"")])
    archives = spark.createDataFrame([("one", bytearray(v1)), ("two", bytearray(gzip.compress(v2))), ("none", None),
                                      ("bad", bytearray(b"no archive"))], "archive string, content binary")
    path = str(tmp_path / "warc")
    convert_archives(archives, path, first=F.col("url"))
    got = {r.key: tuple(r)[1:] for r in archived_payloads(read_warc(spark, path), F.col("url")).collect()}
    digest = {p: hashlib.sha256(p).hexdigest() for p in (same, other, b"")}
    assert got == {"http://a/": (len(same), digest[same], "response", None),
                   "http://b/": (len(same), digest[same], "revisit", "http://a/"),
                   "http://c/": (5, digest[other], "response", None), "http://d/": (5, digest[other], "response", None),
                   "http://e/": (0, digest[b""], "response", None)}


def test_warc_files_have_a_member_per_record_and_a_size_limit(spark, tmp_path):
    random.seed(3)
    payloads = [b"", b"\0" * 17_000_000, *(random.randbytes(1000) for _ in range(60))]
    records = spark.createDataFrame(
        [("made-up", i, f"http://{i}/", None, "text/html", "", bytearray(p)) for i, p in enumerate(payloads)], RECORD_SCHEMA)
    path = str(tmp_path / "warc")
    write_warc(to_warc_records(records.coalesce(1), F.col("offset")), path, file_bytes=32_000)
    members = []
    files = [f.read_bytes() for f in (tmp_path / "warc").glob("part-*")]
    for rest in files:
        while rest:
            unpack = zlib.decompressobj(31)
            members.append(unpack.decompress(rest))
            assert unpack.eof
            rest = unpack.unused_data
    assert len(files) > 2 and max(map(len, files)) < 32_000 + 17_000
    records = [m for m in members if m]
    assert len(records) == len(payloads) and len(members) <= len(payloads) + 1
    assert all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") and m.count(b"WARC-Type") == 1 for m in records)
    assert sorted(bytes(r.payload) for r in read_warc(spark, path).select("payload").collect()) == sorted(payloads)
    empty = str(tmp_path / "empty")
    write_warc(to_warc_records(spark.createDataFrame([], RECORD_SCHEMA), F.col("offset")), empty)
    assert read_warc(spark, empty).collect() == []


def test_archives_are_read_past_unusual_header_lines(spark):
    # Made-up captures; the last header of the second archive is deliberately broken.
    about = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    start = b"filedesc://x 0.0.0.0 20240101000000 text/plain %d\n" % len(about) + about
    when = "192.0.2.1 20240102030405"
    lines = [f"http://a/b c {when} text/html", f"http://b/ {when} text/html; charset=utf-8", f"http://c/ {when}",
             f"http://d/ e {when} text/html; charset=utf-8", f"http://f/ {when} text/html"]
    whole = start + b"".join(f"\n{line} 4\n".encode() + b"body" for line in lines)
    archives = spark.createDataFrame([("whole", bytearray(whole)), ("cut", bytearray(whole + b"\nhttp://g/ no length\nbody"))],
                                     "archive string, content binary")
    got = read_arc(archives).where("archive = 'whole'").orderBy("offset").collect()
    assert [(r.url, r.content_type) for r in got] == [
        ("http://a/b c", "text/html"), ("http://b/", "text/html; charset=utf-8"), ("http://c/", ""),
        ("http://d/ e", "text/html; charset=utf-8"), ("http://f/", "text/html")]
    assert {r.date for r in got} == {"2024-01-02T03:04:05Z"} and {bytes(r.payload) for r in got} == {b"body"}
    assert [tuple(r) for r in unread_archives(archives).collect()] == [("cut", len(whole) + 1, 24)]
