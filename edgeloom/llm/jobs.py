"""Corpus jobs: each takes a session and the folder that holds the tables, one parquet table a name."""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.benchmark_overlap import with_leaks
from edgeloom.llm.language_model import score_documents
from edgeloom.llm.license_match import known_licenses, match_licenses
from edgeloom.llm.line_dedup import repeated_lines
from edgeloom.llm.near_duplicates import near_duplicates
from edgeloom.llm.packing import pack_documents
from edgeloom.llm.passage_dedup import repeated_passages, without_passages, write_texts
from edgeloom.llm.quality import learn_quality, with_quality
from edgeloom.llm.ranked_search import index_documents, search
from edgeloom.llm.secret_scan import scan_secrets
from edgeloom.llm.tables import id_and_text, read_table
from edgeloom.llm.token_files import read_documents, write_corpus
from edgeloom.llm.tokens import tokenizer_path
from edgeloom.llm.warc import read_archives, write_archives
from edgeloom.session import fresh_folder

#: The id that ends each document in packed sequences and token files.
END_ID = 2


def pages_to_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back, and tell each page's record and digest."""
    archives = write_archives(read_table(spark, folder, "pages"), fresh_folder(spark, "archives"))
    page = r"^<urn:page:(-?\d+)>$"
    number = lambda c: F.regexp_extract(c, page, 1).try_cast("bigint")
    return (
        read_archives(archives, with_payload=False)
        .where("record_type in ('response', 'revisit')")
        .select(
            number("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            number("refers_to").alias("refers_to"),
        )
    )


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> Broadcast:
    """The quality model of ``docs``, trusting those labelled as good and not toxic, on all executors."""
    trusted = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return spark.sparkContext.broadcast(learn_quality(docs, trusted))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rules and verdict for every document."""
    docs = id_and_text(read_table(spark, folder, "documents"))
    return with_quality(docs, quality_model(spark, docs, folder), "quality").select("doc_id", "quality.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and lines that are a known licence text or notice."""
    return match_licenses(read_table(spark, folder, "documents"), known_licenses(spark))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return scan_secrets(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 ids."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), END_ID)


def token_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a binary token corpus and tell each one's place in it."""
    corpus = fresh_folder(spark, "tokens")
    write_corpus(read_table(spark, folder, "documents"), corpus, tokenizer_path("word_bpe_49k.json"), END_ID)
    return read_documents(spark, corpus)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a language model of the documents not held out."""
    return score_documents(read_table(spark, folder, "documents"), fresh_folder(spark, "words"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates(read_table(spark, folder, "documents"), fresh_folder(spark, "shingles"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents that repeats another one, however short, and the one that stays."""
    return repeated_lines(read_table(spark, folder, "documents"), least_words=1)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    docs = id_and_text(read_table(spark, folder, "documents"))
    found = with_leaks(docs, read_table(spark, folder, "benchmark"), "leaks")
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words less the passages of 50 words that earlier documents have, as counts and a checksum."""
    texts = fresh_folder(spark, "texts")
    blocks = write_texts(read_table(spark, folder, "documents"), texts)
    cleaned = without_passages(blocks, texts, repeated_passages(blocks, texts))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item the 50 documents that match its terms best."""
    index = fresh_folder(spark, "index")
    blocks = index_documents(read_table(spark, folder, "documents"), index)
    return search(read_table(spark, folder, "benchmark"), blocks, index)
