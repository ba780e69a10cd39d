"""Licence texts found by a digest of their canonical form.

Two texts agree when they differ only in case, punctuation, white space, copyright lines and
equivalent spellings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.license_texts import TEXTS

#: Beginnings of words that count as the same, and the spelling that is kept.
SPELLINGS = {
    "licence": "license",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "copyright owner": "copyright holder",
    "non infringement": "noninfringement",
    "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "favour": "favor",
    "fulfill": "fulfil",
    "non commercial": "noncommercial",
    "per cent": "percent",
    "whilst": "while",
}
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(copyright\b[^\n]*\d{4}|copyright ?\(c\)|©|\(c\) ?\d{4})[^\n]*$"


def plain_text(text: Column) -> Column:
    """Lower case, without copyright lines, one space for each run of other characters within a line."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " "), r"[^\p{L}\p{N}\n]+", " ")


def one_spelling(plain: Column) -> Column:
    """Lines of :func:`plain_text` with a single spelling of each word, and spaces around some lines."""
    words = F.concat(F.lit(" "), F.replace(plain, F.lit("\n"), F.lit("\n ")))
    for other, kept in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {other}"), F.lit(f" {kept}"))
    return words


def as_one_line(plain: Column) -> Column:
    """The words of all lines of :func:`plain_text`, one space apart, in a single spelling."""
    lines = F.array_remove(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), "")
    return F.trim(one_spelling(F.array_join(lines, " ")))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``text`` of the licences that come with the library."""
    return spark.createDataFrame(TEXTS, "license_id string, text string")


def match_licenses(
    docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document, and every line of one, that as a whole is a known licence text.

    Returns ``doc_id``, ``line`` (from 1; 0 for the document's whole text), ``license_id`` and
    ``digest``. ``known`` has ``license_id`` and ``text``; of licences with equal canonical texts
    the smallest id is given. Null, empty and wordless texts match nothing, a repeated row gives
    repeated matches, and a document of one line is compared once. The digests are joined by hash,
    so each document stays in its task when the list of licences is short.
    """
    digest = F.sha2(F.col("canonical"), 256).alias("digest")
    digests = (
        known.select("license_id", as_one_line(plain_text(F.col("text"))).alias("canonical"))
        .where("canonical != ''")
        .groupBy(digest)
        .agg(F.min("license_id").alias("license_id"))
    )
    # The text is cleaned once, for its lines and for the whole.
    texts = docs.select(docs[id_column].alias("doc_id"), plain_text(docs[text_column]).alias("plain"))
    whole = F.array(as_one_line(F.col("plain")))
    parts = F.when(F.instr("plain", "\n") > 0, F.concat(whole, F.split(one_spelling(F.col("plain")), "\n"))).otherwise(whole)
    rows = texts.select("doc_id", F.posexplode(parts).alias("line", "part"))
    found = rows.select("doc_id", "line", F.trim("part").alias("canonical")).where("canonical != ''")
    return found.select("doc_id", "line", digest).join(digests, "digest").select(
        "doc_id", "line", "license_id", "digest"
    )
