"""Spelling variants in a corpus: words that differ by one character, found by permuted rotations.

Every word gets an end mark and is rotated to start at each of its characters. The character before
that start then comes last. So words that differ in this one character share all of the rotation
but its end, and a word that lacks the character is that shared part. Rotations are sorted by these
parts, and a scan of each short group tells every member about its neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.llm.tables import stored
from edgeloom.llm.words import lower_ascii
from edgeloom.operators.ranking import global_rank

#: A word is a run of letters of Western European languages.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_OCCURRENCES = 3
#: A word is a variant of a neighbour that occurs at least so many times as often.
LEAST_RATIO = 2
#: Comes before all letters and is none.
END = "$"


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word, n``: how often each word occurs in all whole texts, lower-cased in A-Z."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(LETTERS.findall(lower_ascii(text)))
            yield pd.DataFrame({"word": list(found), "n": list(found.values())}).astype({"word": object, "n": "i8"})

    texts = docs.select(docs[text_column].alias("text")).where("text is not null")
    return texts.mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """Every rotation of the ``words`` (``word, place``), whole and without its last character.

    Returns ``place``, two hashes that stand for the rotation, and whether it is ``whole``. Of equal
    characters side by side, only the last counts as ``inserted``, as the word without any one of them
    is the same.
    """
    rotated = words.select("word", "place", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("start")).select(
        "place", "start", F.concat(F.expr("substr(word, start + 1)"), F.lit(END), F.expr("substr(word, 1, start)")).alias("r")
    )

    def entry(part: Column, whole: bool, inserted: Column) -> Column:
        return F.struct(
            F.xxhash64(part).alias("key"), F.hash(part).alias("check"), F.lit(whole).alias("whole"), inserted.alias("inserted")
        )

    whole = entry(F.col("r"), True, F.lit(False))
    cut = entry(F.expr("left(r, length(r) - 1)"), False, F.expr("right(r, 1) != left(r, 1)"))
    # The rotation from the first character ends in the mark, which is never the edited one.
    entries = F.when(F.col("start") > 0, F.array(whole, cut)).otherwise(F.array(whole))
    return rotated.select("place", F.explode(entries).alias("e")).select("place", "e.*")


def neighbours(words: DataFrame) -> DataFrame:
    """``place, n_near`` and ``best`` for words that have neighbours.

    ``best`` is the least place among the neighbours if that is before the word's own. Each part that
    rotations share is a group of at most one word for each letter, and one whole word. Every pair of
    neighbours shares one part only, so counts add up.
    """
    group = Window.partitionBy("key", "check")
    cut = F.when(~F.col("whole"), F.col("place"))
    scanned = rotations(words).select(
        "*",
        F.count(cut).over(group).alias("n_cut"),
        F.count(F.when(F.col("inserted"), 1)).over(group).alias("n_inserted"),
        F.min(cut).over(group).alias("first_cut"),
        F.min(F.when(F.col("inserted"), F.col("place"))).over(group).alias("first_inserted"),
        F.min(F.when(F.col("whole"), F.col("place"))).over(group).alias("shorter"),
    )
    shorter = F.when(F.col("inserted"), F.col("shorter"))
    other = F.when(F.col("place") > F.col("first_cut"), F.col("first_cut"))
    n_near = F.when(F.col("whole"), F.col("n_inserted")).otherwise(F.col("n_cut") - 1 + shorter.isNotNull().cast("int"))
    best = F.when(F.col("whole"), F.col("first_inserted")).otherwise(F.least(other, shorter))
    found = scanned.select("place", n_near.alias("n_near"), best.alias("best")).where("n_near > 0")
    return found.groupBy("place").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the links ``word, form`` lead in the end. Each turn doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        further = stored(
            roots.join(ahead, "root", "left").select(
                "word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")
            ),
            "roots",
        )
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame,
    least_letters: int = LEAST_LETTERS,
    least_occurrences: int = LEAST_OCCURRENCES,
    least_ratio: int = LEAST_RATIO,
) -> DataFrame:
    """Every word of the corpus with the more frequent word that it seems to be a variant of.

    Words of at least ``least_letters`` letters and ``least_occurrences`` occurrences take part. Two
    are near if one inserted, deleted or replaced letter makes them equal. Returns ``word``; ``form``,
    the near word of most occurrences if it has ``least_ratio`` times as many as the word, else
    null; ``root``, the last of the forms from the word on; ``n``; ``n_near``; and ``form_n``. Null
    texts have no words, and repeated rows count as often as they occur.
    """
    counted = count_words(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_occurrences))
    # A word's place among all: by occurrences, then in code-point order.
    words = global_rank(counted, [F.desc("n"), F.asc("word")], "place").df.select("word", "n", "place")
    forms = words.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = stored(neighbours(words), "neighbours").join(forms, "best", "left")
    has_form = F.col("form_n") >= least_ratio * F.col("n")
    judged = stored(
        words.join(near, "place", "left").select(
            "word",
            F.when(has_form, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(has_form, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
