"""Ranked search of texts by their terms, over an inverted index that lies in the shared folder.

A query's terms have short and long lists of documents. The short ones are added up term by term.
Their sums then act as one more list with a known bound, next to the long lists, which are read
document by document: only documents that can still reach the best results are looked up there.
"""

from __future__ import annotations

import io
import math
import re
import uuid
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.llm.tables import NO_ID, id_and_text, open_store, stored, write_bytes
from edgeloom.llm.words import hash_words, lower_ascii

#: A term is a run of ASCII letters and digits and of all characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Terms in a block of the index, from which on it is written.
BLOCK_TERMS = 1_000_000
#: Characters of all queries that are searched at a time and sent to every executor.
PART_CHARACTERS = 8_000_000
#: A list is short if it holds at most one in so many documents of a block.
SHORT = 16
BLOCKS = "block string, n_docs bigint, n_terms bigint"
FOUND = "query int, doc bigint, score bigint"


class Postings(NamedTuple):
    """Document ids and term counts; sorted term hashes and, from each start on, documents and occurrences."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    times: np.ndarray


class TermList(NamedTuple):
    """The documents of a block that hold a term, in order, what it adds to their scores, and the most it adds."""

    docs: np.ndarray
    values: np.ndarray
    bound: int


def terms_of(text: str) -> list[str]:
    """The terms of a text with repeats, lower-cased in A-Z."""
    return TERM.findall(lower_ascii(text))


def index_documents(docs: DataFrame, folder: str, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Write an inverted index of all whole texts to a new ``folder``, in blocks of documents.

    Returns ``block, n_docs`` (documents with a term) and ``n_terms`` (with repeats). A retried task
    writes blocks of new names, and only the returned ones count. Null texts have no terms.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, ids, lengths, hashes, held = [], [], [], [], 0

        def flush() -> None:
            counts = np.concatenate(lengths)
            terms, codes = np.unique(np.concatenate(hashes), return_inverse=True)
            owner = np.repeat(np.arange(len(counts)), counts)
            pairs, times = np.unique(codes * len(counts) + owner, return_counts=True)
            inverted = {
                "terms": terms,
                "starts": np.searchsorted(pairs, np.arange(len(terms) + 1) * len(counts)),
                "docs": pairs % len(counts),
                "times": times,
            }
            small = {k: x if k == "terms" else x.astype(np.min_scalar_type(x.max(initial=0))) for k, x in inverted.items()}
            out, name = io.BytesIO(), uuid.uuid4().hex
            np.savez(out, ids=np.concatenate(ids), lengths=counts, **small)
            write_bytes(f"{folder}/{name}", out.getvalue())
            done.append((name, int((counts > 0).sum()), int(counts.sum())))

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                found = [terms_of(t) for t in part["text"]]
                ids.append(part["doc"].to_numpy("i8"))
                lengths.append(np.array([len(x) for x in found], "i8"))
                hashes.append(hash_words([t for x in found for t in x]))
                held += len(hashes[-1])
                if held >= block_terms:
                    flush()
                    ids, lengths, hashes, held = [], [], [], 0
        if ids:
            flush()
        yield pd.DataFrame(done, columns=["block", "n_docs", "n_terms"]).astype({"block": object})

    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    texts = id_and_text(docs).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")
    return stored(texts.mapInPandas(write, BLOCKS), "index-blocks")


def load_postings(folder: str, name: str) -> Postings:
    """Read one block of an index."""
    store, path = open_store(f"{folder}/{name}")
    with store.open_input_file(path) as source, np.load(io.BytesIO(source.read())) as arrays:
        return Postings(*(arrays[k] for k in Postings._fields))


def places_of(terms: np.ndarray, postings: Postings) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` a block has, and where in its list of terms."""
    at = np.searchsorted(postings.terms, terms)
    has = np.flatnonzero(at < len(postings.terms))
    has = has[postings.terms[at[has]] == terms[has]]
    return has, at[has]


def best_in_block(lists: list[TermList], n_docs: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a block that score at least ``least``, in order, and their scores."""
    short = [x for x in lists if len(x.docs) * SHORT <= n_docs]
    long = sorted((x for x in lists if len(x.docs) * SHORT > n_docs), key=lambda x: -x.bound)
    sums = np.zeros(n_docs, "i8")
    for x in short:
        sums[x.docs] += x.values
    open_bound = sum(x.bound for x in long)
    docs = np.flatnonzero(sums + open_bound >= least)
    scores = sums[docs]
    for x in long:
        if not len(docs):
            break
        at = np.minimum(np.searchsorted(x.docs, docs), len(x.docs) - 1)
        scores += np.where(x.docs[at] == docs, x.values[at], 0)
        open_bound -= x.bound
        able = scores + open_bound >= least
        docs, scores = docs[able], scores[able]
    return docs, scores


def search(queries: DataFrame, blocks: DataFrame, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` documents of an index that score highest for each query (``item_id, text``).

    Returns ``item_id, rank`` (from 1), ``doc_id, score``; equal scores by ascending ``doc_id``, a
    null id first. With N documents that have a term, L terms in all of them, and df documents that
    hold a term, the term weighs w = floor(1000 ln((2 N + 2) / (2 df + 1))). A document of n terms has
    m = 50 + 50 n N div L, and gets w * (10^9 tf div (1000 tf + 20 m)) for each different term of the
    query that it holds tf times. Only scores above 0 count. Rows of one ``item_id`` are one query;
    queries without a known term have no rows.
    """
    spark = blocks.sparkSession
    sizes = blocks.agg(F.sum("n_docs"), F.sum("n_terms"), F.count("*")).first()
    n_docs, n_terms = sizes[0] or 0, max(1, sizes[1] or 0)
    names = blocks.select("block").repartition(max(1, min(sizes[2], 4 * spark.sparkContext.defaultParallelism)))
    texts = stored(queries.groupBy("item_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text")), "queries")
    parts = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARACTERS
    found = [
        search_part(texts.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), names, folder, k, n_docs, n_terms)
        for part in range(parts)
    ]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_part(queries: DataFrame, names: DataFrame, folder: str, k: int, n_docs: int, n_terms: int) -> DataFrame:
    """The best documents of each task for some queries, whose texts together have a bounded size."""
    spark = names.sparkSession
    rows = queries.collect()
    hashes = [np.unique(hash_words(terms_of(r["text"]))) for r in rows]
    terms = np.unique(np.concatenate([*hashes, np.zeros(0, "u8")]))
    asked = spark.sparkContext.broadcast((terms, [np.searchsorted(terms, x) for x in hashes]))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, _ = asked.value
        holding = np.zeros(len(terms), "i8")
        for name in (b for batch in batches for b in batch["block"]):
            postings = load_postings(folder, name)
            has, at = places_of(terms, postings)
            holding[has] += np.diff(postings.starts.astype("i8"))[at]
        yield pd.DataFrame({"term": np.flatnonzero(holding), "n": holding[holding > 0]})

    counts = names.mapInPandas(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    weight = np.zeros(len(terms), "i8")
    for r in counts:
        weight[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["n"] + 1)))
    weights = spark.sparkContext.broadcast(weight)

    def lists_of(postings: Postings) -> dict[int, TermList]:
        m = 50 + (50 * postings.lengths * n_docs) // n_terms
        lists = {}
        for term, at in zip(*places_of(asked.value[0], postings)):
            a, b = int(postings.starts[at]), int(postings.starts[at + 1])
            docs, times = postings.docs[a:b].astype("i8"), postings.times[a:b].astype("i8")
            values = weights.value[term] * ((10**9 * times) // (1000 * times + 20 * m[docs]))
            lists[int(term)] = TermList(docs, values, int(values.max()))
        return lists

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = [x.tolist() for x in asked.value[1]]
        top = [(np.zeros(0, "i8"), np.zeros(0, "i8"))] * len(queries)
        for name in (b for batch in batches for b in batch["block"]):
            postings = load_postings(folder, name)
            lists = lists_of(postings)
            for q, query in enumerate(queries):
                ids, scores = top[q]
                least = max(1, int(scores[-1])) if len(scores) == k else 1
                docs, new = best_in_block([lists[t] for t in query if t in lists], len(postings.ids), least)
                if len(docs):
                    ids, scores = np.concatenate([ids, postings.ids[docs]]), np.concatenate([scores, new])
                    order = np.lexsort((ids, -scores))[:k]
                    top[q] = ids[order], scores[order]
        for q, (ids, scores) in enumerate(top):
            if len(ids):
                yield pd.DataFrame({"query": q, "doc": ids, "score": scores})

    item_ids = spark.createDataFrame([(q, r["item_id"]) for q, r in enumerate(rows)], "query int, item_id bigint")
    return (
        names.mapInPandas(best, FOUND)
        .join(F.broadcast(item_ids), "query")
        .select("item_id", F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "score")
    )
