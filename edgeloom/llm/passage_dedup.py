"""Passages that repeat between documents, found from shared seeds that are extended both ways.

Winnowing picks one run of SEED_WORDS words, the anchor, out of every window of the least passage
length. It picks by content, so equal windows have equal anchors. An anchor stands for the windows
that chose it; together they are its stretch. Documents meet on anchors. A stretch that an earlier
document has too is a repeat as a whole. Only where stretches of one anchor differ, their single
windows are compared, once for each different stretch. So the work grows with the anchors and never
with the pairs of documents that share one.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.llm.tables import NO_ID, id_and_text, open_store, stored, write_bytes
from edgeloom.llm.words import MIX, WORD, hash_words, inside, scramble

LEAST_WORDS = 50
SEED_WORDS = 16
#: Characters in a block of texts, from which on it is written.
BLOCK_CHARACTERS = 8_000_000

ANCHORS = "doc bigint, block bigint, position int, anchor bigint, stretch bigint, start int, windows int"
WINDOWS = "doc bigint, anchor bigint, stretch bigint, offset int, word_window bigint"
CLEANED = "doc bigint, text string, n_words bigint, n_removed bigint"


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` neighbouring words, put together from runs of 1, 2, 4, ... words."""
    if len(hashes) < n:
        return np.empty(0, "u8")
    runs, length = hashes, 1
    whole, done = None, 0
    while True:
        if n & length:
            part = runs[done : len(hashes) - n + done + 1]
            whole = scramble(part if whole is None else whole * MIX[1] + part)
            done += length
        if done == n:
            return whole
        runs = scramble(runs[:-length] * MIX[0] + runs[length:])
        length *= 2


def chosen_seeds(seeds: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` seeds, the place of its least one; of equal ones the last."""
    low = np.uint64(0xFFFFFFFF)
    least = (seeds & ~low) | (low - np.arange(len(seeds), dtype="u8"))
    length = 1
    while 2 * length <= width:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    if length < width:
        least = np.minimum(least[: length - width], least[width - length :])
    return (low - (least & low)).astype("i8")


def find_anchors(words: list[list[str]], least_words: int, seed_words: int) -> tuple[pd.DataFrame, np.ndarray]:
    """The anchors of some documents, in order, and the hashes of all windows of their joined words.

    ``position`` is the document's, ``place`` the first window of the stretch in the joined words.
    """
    lengths = np.array([len(x) for x in words], "i8")
    hashes = hash_words([w for x in words for w in x])
    windows = hash_runs(hashes, least_words)
    places = np.flatnonzero(inside(lengths, least_words))
    if not len(places):
        return pd.DataFrame({c: np.zeros(0, "i8") for c in ("position", "place", "start", "windows", "anchor", "stretch")}), windows
    seeds = hash_runs(hashes, seed_words)
    seed = chosen_seeds(seeds, least_words - seed_words + 1)[places]
    new = np.ones(len(places), bool)
    new[1:] = (seed[1:] != seed[:-1]) | (places[1:] != places[:-1] + 1)
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(places)))
    offsets = (np.arange(len(places)) - np.repeat(first, counts)).astype("u8")
    # A stretch is known by its windows and their order.
    total = np.concatenate([np.zeros(1, "u8"), np.cumsum(scramble(windows[places] + offsets * MIX[2]))])
    stretch = scramble(total[first + counts] - total[first] + counts.astype("u8"))
    owner = np.repeat(np.arange(len(lengths)), lengths)[places[first]]
    starts = np.cumsum(lengths) - lengths
    found = {
        "position": owner,
        "place": places[first],
        "start": places[first] - starts[owner],
        "windows": counts,
        "anchor": seeds[seed[first]].view("i8"),
        "stretch": stretch.view("i8"),
    }
    return pd.DataFrame(found), windows


def write_texts(docs: DataFrame, folder: str) -> DataFrame:
    """Write the words of all texts to blocks in a new ``folder``, so that no later step moves the texts.

    Returns the ``block`` numbers. A retried task writes blocks of new numbers, and only the returned
    ones count. Null texts have no words.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, ids, texts, held = [], [], [], 0

        def flush() -> None:
            block, out = uuid.uuid4().int >> 65, io.BytesIO()
            packed = zlib.compress("\n".join(texts).encode(), 1)
            np.savez(out, ids=np.array(ids, "i8"), texts=np.frombuffer(packed, "u1"))
            write_bytes(f"{folder}/{block}", out.getvalue())
            done.append(block)

        for batch in batches:
            for doc, text in zip(batch["doc"], batch["text"]):
                ids.append(doc)
                texts.append(" ".join(WORD.findall(text)))
                held += len(texts[-1])
                if held >= BLOCK_CHARACTERS:
                    flush()
                    ids, texts, held = [], [], 0
        if ids:
            flush()
        yield pd.DataFrame({"block": np.array(done, "i8")})

    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    texts = id_and_text(docs).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")
    return stored(texts.mapInPandas(write, "block bigint"), "text-blocks")


def load_texts(folder: str, block: int) -> tuple[np.ndarray, list[list[str]]]:
    """The ids and the words of a block's documents."""
    store, path = open_store(f"{folder}/{block}")
    with store.open_input_file(path) as source, np.load(io.BytesIO(source.read())) as arrays:
        texts = zlib.decompress(arrays["texts"].tobytes()).decode().split("\n")
        return arrays["ids"], [t.split(" ") if t else [] for t in texts]


def repeated_passages(
    blocks: DataFrame, folder: str, least_words: int = LEAST_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """The longest passages whose windows all stand in documents of smaller ids too.

    ``blocks`` and ``folder`` come from :func:`write_texts`. A window is ``least_words`` neighbouring
    words, compared as they are. Returns ``block, position`` (of the document there), ``first_word``
    and ``end_word`` (from 0, end exclusive), without overlaps. A null id comes before all others.
    Repeats within one document, and between rows of the same id, are none.
    """

    def anchors_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in (b for batch in batches for b in batch["block"]):
            ids, words = load_texts(folder, block)
            found, _ = find_anchors(words, least_words, seed_words)
            yield found.assign(block=block, doc=ids[found["position"].to_numpy("i8")]).drop(columns="place")

    n_blocks = max(1, blocks.count())
    spread = blocks.repartition(n_blocks)
    anchors = stored(spread.mapInPandas(anchors_of, ANCHORS), "anchors")
    # One row for each different stretch, with the first place where it stands.
    place = F.struct("doc", "block", "position", "start")
    stretches = stored(
        anchors.groupBy("anchor", "stretch")
        .agg(F.min(place).alias("at"), F.max("doc").alias("last_doc"))
        .select("anchor", "stretch", "at.*", (F.col("last_doc") > F.col("at.doc")).alias("copied")),
        "stretches",
    )
    contested = stored(
        stretches.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a != b").select("anchor"),
        "contested-anchors",
    )

    def windows_of(asked: pd.DataFrame) -> pd.DataFrame:
        _, words = load_texts(folder, asked["block"].iloc[0])
        positions, at = np.unique(asked["position"], return_inverse=True)
        found, windows = find_anchors([words[k] for k in positions], least_words, seed_words)
        found = found.merge(asked.assign(position=at)[["position", "start", "doc"]], on=["position", "start"])
        n = found["windows"].to_numpy("i8")
        rows = np.repeat(np.arange(len(found)), n)
        offset = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
        own = found[["doc", "anchor", "stretch"]].iloc[rows]
        return own.assign(offset=offset, word_window=windows[found["place"].to_numpy("i8")[rows] + offset].view("i8"))

    asked = stretches.join(contested, "anchor", "left_semi").select("block", "position", "start", "doc")
    windows = stored(asked.repartition(n_blocks, "block").groupBy("block").applyInPandas(windows_of, WINDOWS), "windows")
    shared = stored(
        windows.groupBy("anchor", "word_window")
        .agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
        .where("first_doc != last_doc")
        .drop("last_doc"),
        "shared-windows",
    )
    repeated = windows.join(shared, ["anchor", "word_window"]).where("doc > first_doc")
    offsets = repeated.groupBy("anchor", "stretch").agg(F.collect_set("offset").alias("offsets"))
    # What is known of each stretch, for all places where it stands.
    known = stored(
        stretches.select("anchor", "stretch", F.col("doc").alias("first_doc"), "copied")
        .join(offsets, ["anchor", "stretch"], "left")
        .where("copied or offsets is not null")
        .drop("copied"),
        "repeated-stretches",
    )
    whole = F.array(F.struct(F.col("start").alias("a"), (F.col("start") + F.col("windows")).alias("b")))
    single = F.transform("offsets", lambda k: F.struct((F.col("start") + k).alias("a"), (F.col("start") + k + 1).alias("b")))
    runs = anchors.join(known, ["anchor", "stretch"]).select(
        "block", "position", F.explode(F.when(F.col("doc") > F.col("first_doc"), whole).otherwise(single)).alias("run")
    )
    return joined_spans(runs.select("block", "position", "run.a", (F.col("run.b") + least_words - 1).alias("b")))


def joined_spans(spans: DataFrame) -> DataFrame:
    """Spans ``a`` to ``b`` of each document, put together where they touch or overlap."""
    text = Window.partitionBy("block", "position").orderBy("a", "b")
    before = F.max("b").over(text.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("new", (before.isNull() | (F.col("a") > before)).cast("int"))
    numbered = numbered.withColumn("passage", F.sum("new").over(text.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("block", "position", "passage").agg(F.min("a").alias("first_word"), F.max("b").alias("end_word"))
    return joined.drop("passage")


def without_passages(blocks: DataFrame, folder: str, passages: DataFrame) -> DataFrame:
    """The words of every document that no passage covers.

    Returns ``doc_id``, ``text`` (the words left, joined by one space), ``n_words`` (of the whole
    text) and ``n_removed``, one row for each row that was written.
    """

    def cut(written: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        ids, words = load_texts(folder, written["block"].iloc[0])
        counts = np.array([len(x) for x in words], "i8")
        # From the end of each text, so that earlier places stay right.
        for row in found.sort_values("first_word", ascending=False).itertuples():
            del words[row.position][row.first_word : row.end_word]
        left = np.array([len(x) for x in words], "i8")
        return pd.DataFrame({"doc": ids, "text": [" ".join(x) for x in words], "n_words": counts, "n_removed": counts - left})

    # The rows are few and small, the work on a block is not: its partitions must not be put together.
    n_blocks = max(1, blocks.count())
    written, found = (x.repartition(n_blocks, "block").groupBy("block") for x in (blocks, passages))
    cleaned = written.cogroup(found).applyInPandas(cut, CLEANED)
    return cleaned.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "text", "n_words", "n_removed")
