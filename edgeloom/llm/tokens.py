"""Token ids of whole texts from a tokenizer file, for use inside Spark tasks."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Pieces that pre-tokenization never joins: white space with the letters or other characters after it.
#: The letter İ is left out of the words: in lower case it has a mark of its own, which goes with what follows.
PIECE = re.compile(r"\s*[A-Za-zÀ-ÖØ-öø-įı-ɏ]++(?=[\s,.!?;:])|\s*\S+|\s+")
#: Characters that libraries disagree on whether they are white space.
UNCLEAR_SPACE = re.compile("[\x1c-\x1f]")
#: Distinct pieces whose ids a worker remembers (about 150 bytes each) before it starts afresh.
REMEMBERED = 600_000

_encoders: dict[int, Encoder] = {}


class Encoder:
    """Encodes texts piece by piece and remembers the ids of pieces seen before.

    The result equals encoding each whole text, for tokenizers that split at white space and at
    punctuation before they merge, as byte-level and word-end BPE do.
    """

    def __init__(self, specification: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(specification)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [[t] if UNCLEAR_SPACE.search(t) else PIECE.findall(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*pieces).difference(self.known))
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = array("I", found.ids).tobytes()
        return [b"".join(map(self.known.__getitem__, x)) for x in pieces]


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer's JSON file on the driver and send its text (a few MB) to the executors."""
    with open(path, encoding="utf-8") as source:
        return spark.sparkContext.broadcast(source.read())


def encoder(shared: Broadcast) -> Encoder:
    """The encoder of a shared tokenizer, kept for all tasks of a Python worker."""
    key = hash(shared.value)
    if key not in _encoders:
        _encoders[key] = Encoder(shared.value)
    return _encoders[key]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
