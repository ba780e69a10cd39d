"""Credentials in texts: known shapes, and stretches of high entropy.

A window slides over every candidate string of a character class. Its Shannon entropy comes from
counts that change by one character in and one out at each step.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from edgeloom.llm.tables import id_and_text

#: Known shapes by kind: pattern, the group whose length counts, and its least length.
SHAPES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Character classes: candidate strings, and the bits a character that a window must reach.
CLASSES = {
    "entropy_hex": (re.compile(r"(?<![A-Za-z0-9+/_=-])[0-9A-Fa-f]{20,}(?![A-Za-z0-9+/_=-])"), 3.0),
    "entropy_base64": (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.7),
}
#: Candidates that are no secrets: strings of letters and joining signs, of digits alone, UUIDs,
#: paths of plain words, and placeholders.
ALLOWED = (
    r"[A-Za-z+/_=-]+",
    r"[0-9+/_=-]+",
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"([A-Za-z]+|[0-9]+)([/_=-]+([A-Za-z]+|[0-9]+))*[/_=-]*",
    r".*(?i:example|placeholder|changeme|xxxx|0123456789|abcdefgh).*",
)
WINDOW = 20
RESULT = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"


def dense_stretches(text: str, least_bits: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Merged spans of all windows whose entropy is at least ``least_bits`` a character."""
    weight = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    counts: Counter[str] = Counter()
    total, found = 0.0, []  # total: the sum of n log2 n over the window's counts
    for end, new in enumerate(text, 1):
        total += weight[counts[new] + 1] - weight[counts[new]]
        counts[new] += 1
        if end < window:
            continue
        start = end - window
        if math.log2(window) - total / window >= least_bits - 1e-9:
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], end)
            else:
                found.append((start, end))
        old = text[start]
        total += weight[counts[old] - 1] - weight[counts[old]]
        counts[old] -= 1
    return found


def known_shapes(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of matches of the known shapes, in order."""
    found = []
    for kind, (pattern, group, least) in SHAPES.items():
        found += [(*m.span(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda x: (x[0], list(SHAPES).index(x[2])))


def scan_secrets(
    docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Secrets of every whole text: counts of the known shapes, and the spans of all finds.

    ``spans`` lists ``kind:start:end`` by start, in code points, end exclusive; ``base_sha256`` is
    the digest of the same list without the entropy kinds. A candidate that matches a pattern of
    ``allowed`` as a whole, or overlaps a known shape, gives no entropy span. A null or empty text
    has no finds; each row gives one row, repeated ones too.
    """
    order = [*SHAPES, *CLASSES]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fine = re.compile("|".join(f"(?:{x})" for x in allowed) or "(?!)")
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                base = known_shapes(text)
                spans = list(base)
                for kind, (candidates, least_bits) in CLASSES.items():
                    taken, k, reach = sorted(spans), 0, 0  # reach: where the finds that begin before m's end stop
                    for m in candidates.finditer(text):
                        while k < len(taken) and taken[k][0] < m.end():
                            k, reach = k + 1, max(reach, taken[k][1])
                        if reach > m.start() or fine.fullmatch(m[0]):
                            continue
                        at = m.start()
                        spans += [(at + a, at + b, kind) for a, b in dense_stretches(m[0], least_bits)]
                spans.sort(key=lambda x: (x[0], order.index(x[2])))
                told = [",".join(f"{k}:{a}:{b}" for a, b, k in x) for x in (base, spans)]
                counts = Counter(k for _, _, k in base)
                digest = hashlib.sha256(told[0].encode()).hexdigest()
                rows.append((doc, *(counts[k] for k in SHAPES), digest, told[1]))
            names = [c.split()[0] for c in RESULT.split(", ")]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return id_and_text(docs, id_column, text_column).mapInPandas(scan, RESULT)
