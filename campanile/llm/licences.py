"""Recognise licence texts and licence notices by canonical digests.

A text is brought to a canonical form, hashed, and joined with the digests of known texts, so
only whole texts match and the comparison costs one hash join. All steps are Spark functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campanile.llm.licence_texts import (ADDRESS, ADDRESSED, EQUIVALENT_WORDS, HEADER_LINES, HOLDER_PHRASES, INSTRUCTIONS,
                                         LICENCE_HEADINGS, LICENCE_NAMES, LICENCE_TEXTS, NOTICE_OPENINGS, OLD_ADDRESS,
                                         TERMS_END)
from campanile.sources.tables import read_table

_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}(©]*(?:(?:copyright\b|\(c\)|©)[^\n]*(?:\d{4}|\(c\)|©)|all rights reserved)[^\n]*$"
# A paragraph's first line that names a holder without a year. Wrapped terms can start a line with the same word, but
# not a paragraph that goes on with an empty line or with the terms.
_UNDATED_COPYRIGHT = (r"(?m)^(?<=\A|\n[ \t\r]{0,20}\n)[ \t#*/;-]{0,20}copyright [^\n]{1,100}$"
                      r"(?=\s{0,20}\z|[ \t\r]{0,20}\n[ \t\r]{0,20}(?:\n|permission |redistribution |all rights ))")
_EQUIVALENT = r"\b(?:" + "|".join(EQUIVALENT_WORDS) + r")\b"
# The number or letter of a list's item, wherever the text is wrapped.
_ITEM_NUMBER = r"(?<!\S)\(?(?:\d{1,2}|[a-z])[.)](?=\s)"
# Every known notice holds one of these words.
NOTICE_WORD = "(?i)under|licen[cs]e"
_SPDX_ID = r"\(*[A-Za-z0-9.+-]+\)*"
_SPDX_EXPRESSION = rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:OR|AND|WITH)[ \t]+{_SPDX_ID})*)"


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines and punctuation, one spelling per word, single spaces."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _COPYRIGHT_LINE, " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    spelled = text
    for word, same in EQUIVALENT_WORDS.items():
        spelled = F.regexp_replace(spelled, rf"\b{word}\b", same)
    text = F.when(text.rlike(_EQUIVALENT), spelled).otherwise(text)
    return F.regexp_replace(text, r"\bthe (?=\w)", "")


def digest(text: Column) -> Column:
    return F.sha2(canonical(text).cast("binary"), 256)


def text_digest(text: Column) -> Column:
    """Digest of a whole text that is the same for numbered and bulleted lists and for any named holder."""
    text = F.lower(F.coalesce(text, F.lit("")))
    text = canonical(F.regexp_replace(F.regexp_replace(text, _UNDATED_COPYRIGHT, " "), _ITEM_NUMBER, " "))
    named = text
    for before, after in HOLDER_PHRASES:
        named = F.regexp_replace(named, rf"\b{before} (?:\S+ ){{1,12}}?{after}\b", f"{before} {after}")
    return F.sha2(F.when(text.contains(HOLDER_PHRASES[0][1]), named).otherwise(text).cast("binary"), 256)


def _rows(spark: SparkSession, rows: list[tuple], *names: str) -> DataFrame:
    return spark.range(1).select(F.inline(F.array(*(F.struct(*(
        (F.array(*map(F.lit, x)) if isinstance(x, list) else F.lit(x)).alias(n) for x, n in zip(row, names))) for row in rows))))


def _whole_texts(spark: SparkSession) -> DataFrame:
    """(text, licence) of all known licences in the forms that they are passed on in.

    A text may have a heading, an older address of its publisher, secure or plain links, and
    instructions for use after its terms, with the copyright line in them filled in or not.
    """
    rows = []
    for licence, text in LICENCE_TEXTS.items():
        headings = ["", *LICENCE_HEADINGS[licence]]
        if licence in ADDRESSED:
            headings = [f"{h}\n{address}" for h in headings for address in ("", re.search(ADDRESS, text)[0])]
        terms, end, _ = text.partition(TERMS_END)
        texts = [text, re.sub(r"Copyright \[yyyy\].*", "", text), *([terms, terms + end] if end else [])]
        rows.append((licence, headings, list(dict.fromkeys(texts))))
    texts = (_rows(spark, rows, "licence", "headings", "texts").select("licence", "headings", F.explode("texts").alias("body"))
             .select("licence", "body", F.explode("headings").alias("heading"))
             .select("licence", F.concat_ws("\n", "heading", "body").alias("text")))
    for old, new in ((ADDRESS, OLD_ADDRESS), ("https://", "http://"), ("http://", "https://")):
        texts = texts.select("licence", F.explode(F.array_distinct(F.array(
            "text", F.regexp_replace("text", old, new)))).alias("text"))
    return texts.select("text", "licence")


def known_texts(spark: SparkSession) -> DataFrame:
    """(digest, licence) of all known licence texts; their number is fixed."""
    return (_whole_texts(spark).groupBy(text_digest(F.col("text")).alias("digest"))
            .agg(F.min("licence").alias("licence")))


def known_notices(spark: SparkSession) -> DataFrame:
    """(digest, licence) of all known notices; their number is fixed."""
    notices = [(f"{opening} {name}", licence) for licence, names in LICENCE_NAMES.items() for name in names
               for opening in NOTICE_OPENINGS]
    notices += [(line, licence) for licence, lines in HEADER_LINES.items() for line in lines]
    return (_rows(spark, notices, "text", "licence")
            .groupBy(digest(F.col("text")).alias("digest")).agg(F.min("licence").alias("licence")))


def _notice_lines(text: Column) -> Column:
    """The lines of a text that can be notices, and one for each identifier of its SPDX expressions.

    A GNU header's line has its version, and a plus sign is spelled out. The example notices in a
    licence's instructions for use are left out.
    """
    applied = text
    for start, end in INSTRUCTIONS:
        applied = F.regexp_replace(applied, rf"(?s){start}.{{0,3000}}?{end}", " ")
    text = F.when(text.rlike("|".join(start for start, _ in INSTRUCTIONS)), applied).otherwise(text)
    text = F.regexp_replace(text, r"(Public License[^\n]{0,20} as published by)[^\p{L}\n]*\n[^\p{L}\n]*", "$1 ")
    text = F.regexp_replace(text, r"(GPL-?v?\d(?:\.\d)?)\+", "$1-or-later")
    # An exception after WITH has a name of its own, which is no licence.
    expressions = F.regexp_extract_all(text, F.lit(_SPDX_EXPRESSION), F.lit(1))
    named = F.transform(F.split(F.array_join(expressions, " OR "), r"[ \t()]+"), lambda x: F.concat(
        F.lit("SPDX-License-Identifier: "), x))
    return F.concat(F.split(text, r"\n"), F.when(text.contains("SPDX-License-Identifier:"), named).otherwise(F.array()))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Find documents (doc_id, text) that are a known licence, or hold a known notice as a line.

    Returns a row per input row: doc_id, text_digest (of the canonical text), licence (that the
    whole text is, else null) and notices (the sorted distinct licences that whole lines or SPDX
    expressions name; none for the examples in a licence's own instructions). Null counts as an
    empty text; texts without letters or digits match nothing. Texts of any length are read
    whole. Rows that share a doc_id, null included, share their notices. An empty table gives no
    rows. Other columns are ignored.
    """
    # Two fixed lists of some hundred rows.
    texts, names = F.broadcast(known_texts(docs.sparkSession)), F.broadcast(known_notices(docs.sparkSession))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = (docs.where(F.col("text").rlike(NOTICE_WORD))
             .select("doc_id", F.explode(_notice_lines(F.col("text"))).alias("line")).where(F.col("line").rlike(NOTICE_WORD)))
    notices = (lines.join(names, digest(F.col("line")) == names["digest"])
               .groupBy(F.col("doc_id").alias("named_id")).agg(F.sort_array(F.collect_set("licence")).alias("notices")))
    whole = docs.select("doc_id", text_digest(F.col("text")).alias("text_digest"))
    return (whole.join(texts, whole["text_digest"] == texts["digest"], "left").drop("digest")
            .join(notices, F.col("doc_id").eqNullSafe(F.col("named_id")), "left")
            .select("doc_id", "text_digest", "licence",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def run_scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licence notices in all ``documents``."""
    return scan_licences(read_table(spark, folder, "documents"))
