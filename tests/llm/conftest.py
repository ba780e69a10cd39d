"""Shared fixtures of the corpus tests."""

from __future__ import annotations

import os

import pytest

from edgeloom.session import fresh_folder


@pytest.fixture
def folder(spark) -> str:
    """A new folder for the files of one test."""
    return fresh_folder(spark, "test")


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """The folder with tokenizer files."""
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR names the folder with the tokenizer files")
    return found


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with nulls, empty texts, repeated rows and ids, a long text and extra columns."""
    long = " ".join(f"word{k % 977} and{k % 31}" for k in range(20_000))
    rows = [
        (1, "The first text, with five words and more.\nA second line of the first text is here.", "a"),
        (1, "The first text, with five words and more.\nA second line of the first text is here.", "a"),
        (2, None, None),
        (3, "", "b"),
        (None, "A text without an id has words too, and a few more of them.", "b"),
        (None, None, None),
        (4, long, "c"),
        (5, " \n\t ", "c"),
        (6, "Ünïcode 文字 𝒳 é\u001c!\u001c? mixed spaces \t\n x's <|endoftext|>y", "c"),
    ]
    table = [(i, t, s, "extra", 7, True) for i, t, s in rows]
    return spark.createDataFrame(
        table, "doc_id bigint, text string, source string, `group` string, length int, kept boolean"
    )
