"""Named queries over a folder of Parquet tables, one per operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    alignment,
    fill_in_middle,
    language_model,
    mixing,
    packing,
    phrase_fingerprints,
    quality_ledger,
    shards,
    url_rules,
)
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.token_files import read_tokens, write_tokens
from quarry.llm.toxicity import toxicity_of
from quarry.llm.vector_duplicates import near_vectors
from quarry.operators.ordering import global_row_number
from quarry.session import fresh_dir, read_table, stored

WORD = r"[^\x20\x09-\x0D]+"


def mixture_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes of each document when sources weigh 5, 2, 1, 5, 2, 1 and so on by name, null last."""
    docs = read_table(spark, tables_dir, "documents")
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size"), mixing.slot_of(F.col("doc_id"), 7).alias("slot")), "doc-sizes")
    names = global_row_number(sizes.select("source").distinct(), [F.col("source").asc_nulls_last()], "place")
    weights = names.select("source", F.element_at(F.array(*map(F.lit, (5, 2, 1))), ((F.col("place") - 1) % 3 + 1).cast("int")).alias("weight"))
    rates = mixing.mixture_rates(sizes, weights)
    mixed = mixing.with_repeats(sizes, rates, "source", F.col("slot"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"), "source", "repeats")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, failed rules and verdicts of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality_ledger.ledger(docs)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_ledger.passes("base")).alias("base_failed"),
        quality_ledger.passes("v1").alias("kept"),
        "failures",
    )


def shards_of_equal_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal UTF-8 bytes, equal texts side by side."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    placed = shards.shard_by_bytes(docs, (F.xxhash64(text), F.col("doc_id")), size, 8)
    return placed.select(
        "doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, read them back and give each document's place and checksum."""
    folder = fresh_dir(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    write_tokens(docs, tokenizer_file("word_bpe_49k.json"), 1, folder)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1024 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), 0).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=85)


def _fold(folds: int) -> Column:
    """Which of several equal parts a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(_fold(4) != 2)
    judged = docs.select("doc_id", toxicity_of(F.col("text"), docs, labels).alias("found")).select("doc_id", "found.*")
    return judged.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_model.train(docs.filter(_fold(3) != 1))
    return language_model.identify(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "bits_per_byte")


#: Listed address rules of the page filter.
ADDRESS_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address.

    A page's path ends in the id of its document, whose labels say whether the
    page is bad: toxic, or of low quality.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    document = F.regexp_extract(url_rules.path_of(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    numbered = pages.withColumn("doc_id", document.try_cast("long"))
    return url_rules.judge(pages, ADDRESS_RULES, numbered.join(labels, "doc_id"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of equal label that link at a cosine of at least 0.98."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def compression_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase fingerprints of all documents, compared with those of an edited copy and of the next document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    compared = phrase_fingerprints.compare_with_next(docs)
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def tokenizer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model overlap in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return alignment.link_strength(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle forms of all documents, with checksums of the outputs and of the texts rebuilt from them."""
    made = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    rebuilt = fill_in_middle.restored(F.col("form"), F.col("output"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256"),
    )
