"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents.parquet``, ``pages.parquet`` and ``embeddings.parquet``. Texts and token ids are
reported as digests, which is enough to compare two runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreledger.llm.bpe import encode_and_decode
from fibreledger.llm.jaccard_join import find_near_duplicate_groups
from fibreledger.llm.language_id import fit_language_centroids, identify_languages
from fibreledger.llm.licences import scan_licences
from fibreledger.llm.line_dedup import deduplicate_lines
from fibreledger.llm.mixing import mix_sources, assign_round_robin_weights
from fibreledger.llm.neighbours import build_index, find_nearest_neighbours
from fibreledger.llm.token_files import read_token_files, write_token_files
from fibreledger.llm.url_filter import (
    BLOCKLIST_WORDS,
    UrlRule,
    fit_url_classifier,
    classify_urls,
)
from fibreledger.llm.word_segments import fit_segmenter, strip_markup
from fibreledger.session import create_scratch_folder

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to bit-packed token files, then read back each one's offset, token count and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, default_tokenizer(), end_id=0
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines that appear in three or more documents, keeping them only in the last document."""
    deduplicated = deduplicate_lines(
        read_table(spark, data_dir, "documents"), keep="last"
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = fit_language_centroids(docs.filter("not held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL, using a vocabulary and a classifier fitted on all pages."""
    pages = read_table(spark, data_dir, "pages")
    segmenter = fit_segmenter(
        pages.select(strip_markup("html").alias("text")), BLOCKLIST_WORDS
    )
    classified = classify_urls(pages, fit_url_classifier(pages, segmenter), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and of the text decoded from them."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), default_tokenizer()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), count=10
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, the span of that match, and all licences detected."""
    best_match = F.get("matches", 0)
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        *("doc_id", "licence", "category", "score"),
        best_match["start"].alias("match_start"),
        best_match["end"].alias("match_end"),
        F.array_join(F.sort_array(F.array_distinct("matches.licence")), ",").alias(
            "all_licences"
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix 1.5 times the corpus size, with at most two copies."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )
