"""Licences recognised by the digest of their canonical text.

Copies of a licence differ in case, punctuation, line breaks, copyright lines and spelling.
A text is brought to one canonical form, and its digest is looked up among those of the
known licences and of the usual notices. Whole texts are compared, so a licence
with a changed clause is not taken for the original.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelens.llm.license_texts import LICENSES, NOTICES

#: Spellings that count as equal in licence texts, as pattern and common form; words are parted by single spaces.
EQUIVALENT = {
    r"\blicence": "license", r"\bsub licens": "sublicens", r"\bnon commercial": "noncommercial", r"\bcopyright holder": "copyright owner",
    r"\b(organi|authori|recogni)s": "$1z", r"\bjudgement": "judgment", r"\bmerchantibility": "merchantability", r"\bper cent\b": "percent",
    r"\bhttps": "http", r"\bgnu library general": "gnu lesser general",
    # Addresses of the Free Software Foundation, which later copies replace by links.
    r" (51 franklin st(reet)?|59 temple place|675 mass ave)( fifth floor| suite 330)? (boston|cambridge) ma \d{5}( \d{4})?( usa)?\b": "",
    r" http fsf org\b": "", r"\bwrite to the free software foundation inc\b": "see http www gnu org licenses",
    r"\bgnu org philosophy why not lgpl": "gnu org licenses why not lgpl",
}

#: What follows the word copyright, or (c), at the start of a line that belongs to a licence's terms.
TERMS = (r"[^a-z0-9\n]*(notice|owner|holder|license|law|line|disclaimer|interest|permission|statement|treat|doctrine|patent|resulting|"
         r"like|also|those|the software|(and|on|are|if|or|of)\b)")
COPYRIGHT_LINE = rf"(?m)^[^a-z0-9\n]*(copyright\b(?!{TERMS})|\(c\)(?! +(you|under|representations)\b)|©|all rights reserved)[^\n]*$"

#: Ends of sentences and paragraphs; the point in "v. 2.0" ends none.
SENTENCE_END = r"[.!?]\s++(?![^\p{L}\p{N}]*[0-9])|\n[^\p{L}\p{N}\n]*\n"
NAMES_LICENSE = "licen[cs]e|public domain|copyleft"


def canonical(text: Column) -> Column:
    """Lower-cased words of a licence text without copyright lines, punctuation and spelling variants."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for variant, common in EQUIVALENT.items():
        text = F.regexp_replace(text, variant, common)
    return text


def known_digests(spark: SparkSession) -> DataFrame:
    """(digest, license, whole) of every known licence text and notice; one small row each."""
    rows = [(text, name, whole) for whole, texts in ((True, LICENSES), (False, NOTICES)) for text, name in texts]
    known = spark.createDataFrame(pa.table(dict(zip(("text", "license", "whole"), map(list, zip(*rows))))))
    return known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license", "whole").dropDuplicates(["digest"])


def license_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest, license, notices) for every row of ``docs``.

    ``license`` names the licence whose text the whole document is, or null. ``notices``
    lists, in order and once each, the licences that single lines or sentences of the document
    name in a known form of words.

    Null, empty and blank texts have no licence. Null ids and repeated rows are treated like
    others. Extra columns are ignored. An empty table gives an empty result.
    """
    known = known_digests(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def naming(text: Column, end: str) -> Column:
        return F.filter(F.split(text, end), lambda part: F.lower(part).rlike(NAMES_LICENSE))

    parts = F.flatten(F.transform(naming(text, SENTENCE_END), lambda part: F.array_distinct(F.concat(F.array(part), naming(part, "\n")))))
    by_digest = known.groupBy().agg(F.map_from_entries(F.collect_list(F.struct("digest", "license"))).alias("names"))
    rows = docs.select(F.col(id_col).alias("id"), F.sha2(canonical(text), 256).alias("digest"),
                       F.transform(parts, lambda part: F.sha2(canonical(part), 256)).alias("parts"))
    # Both sides hold as many entries as there are known licences.
    return (rows.join(F.broadcast(known.select("digest", "license")), "digest", "left").join(F.broadcast(by_digest))
            .select(F.col("id").alias(id_col), "digest", "license",
                    F.array_distinct(F.array_compact(F.transform("parts", lambda d: F.element_at("names", d)))).alias("notices")))
