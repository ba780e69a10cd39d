"""Token files and packed sequences against whole-text encoding and plain counting."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from edgeloom.llm.packing import best_fit_decreasing, least_bins, pack_documents
from edgeloom.llm.token_files import read_documents, read_shard, write_corpus
from edgeloom.llm.tokens import Encoder

END = 2


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(tokenizers, name):
    path = os.path.join(tokenizers, name)
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as source:
        encoder = Encoder(source.read())

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("ab Éßİ .,!'s\t\n ́\u001c19<|>文"), max_size=40))
    def same(text):
        ids = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids

    same()


def encoded(rows, path):
    """The ids of each row's text and its end id, by encoding each text as a whole."""
    whole = Tokenizer.from_file(path)
    return [(r.doc_id, [*whole.encode(r.text or "", add_special_tokens=False).ids, END]) for r in rows]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_corpus_round_trip(spark, odd_docs, tokenizers, folder):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    shards = write_corpus(odd_docs, folder, path, END).collect()
    told = read_documents(spark, folder).orderBy("start").collect()
    expected = encoded(odd_docs.collect(), path)
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in told) == sorted(
        (str(i), len(ids), checksum(ids)) for i, ids in expected
    )
    assert [r.start for r in told] == np.cumsum([0, *(r.n_tokens for r in told)])[:-1].tolist()
    assert [r.doc_id for r in told] == sorted((r.doc_id for r in told), key=lambda x: -1 if x is None else x)
    ids = {i: ids for i, ids in expected if i is not None}
    for shard in shards:
        tokens, offsets, documents, missing = read_shard(folder, shard.shard, shard.width)
        for k, doc in enumerate(documents):
            if not missing[k]:
                assert tokens[offsets[k] : offsets[k + 1]].tolist() == ids[doc]


def test_empty_token_corpus(spark, odd_docs, tokenizers, folder):
    write_corpus(odd_docs.where("false"), folder, os.path.join(tokenizers, "word_bpe_49k.json"), END)
    assert read_documents(spark, folder).count() == 0


def test_packing_places_every_token_once(odd_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    # Groups of two pieces, so that groups exchange pieces.
    packed = pack_documents(odd_docs, path, END, capacity=64, group_size=2).collect()
    wanted = defaultdict(int)
    for doc, ids in encoded(odd_docs.collect(), path):
        first = (len(ids) - 1) % 64 + 1
        edges = [0, *range(first, len(ids) + 1, 64)]
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            wanted[doc, k, a, b - a, checksum(ids[a:b])] += 1
    found = defaultdict(int)
    sequences = defaultdict(list)
    for r in packed:
        found[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    assert found == wanted
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= least_bins(np.array([r.length for r in packed]), 64) + 1


def test_packing_an_empty_table(odd_docs, tokenizers):
    assert pack_documents(odd_docs.where("false"), os.path.join(tokenizers, "byte_bpe_50k.json"), END).count() == 0


def fewest_bins(lengths, capacity):
    """The true optimum, by trying every bin for every length."""
    best = len(lengths)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if room >= lengths[k]:
                place(k + 1, [*rooms[:i], room - lengths[k], *rooms[i + 1 :]])
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=7))
def test_bounds_enclose_the_optimum(lengths):
    bins, offsets, filled = best_fit_decreasing(np.array(lengths), 12)
    optimum = fewest_bins(sorted(lengths, reverse=True), 12)
    assert least_bins(np.array(lengths), 12) <= optimum <= len(filled)
    assert np.bincount(bins, lengths).tolist() == filled.tolist() and max(filled) <= 12
    assert all(o + n <= 12 for o, n in zip(offsets, lengths))
