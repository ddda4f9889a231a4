"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a Spark session, the output of the previous stage, and the input table directory. All stages except
the last preserve the input columns. When run as a script, this module runs every stage and persists the results.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreledger.llm.bpe import encode_and_decode
from fibreledger.llm.columns import apply_preserving_columns
from fibreledger.llm.jaccard_join import drop_near_duplicates
from fibreledger.llm.language_id import fit_language_centroids, identify_languages
from fibreledger.llm.line_dedup import deduplicate_lines
from fibreledger.llm.mixing import mix_sources, repeat_rows, assign_round_robin_weights
from fibreledger.llm.queries import (
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    default_tokenizer,
    read_table,
)
from fibreledger.llm.runtime import load_or_compute
from fibreledger.session import (
    build_session,
    create_scratch_folder,
    configure_shuffle_partitions,
)
from fibreledger.sources.files import Folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are far from every language centroid, have null text, or contain no letters.

    Documents without a ``lang`` label are classified like any other. If no document is labelled, there are no
    centroids and all documents are dropped.
    """
    model = fit_language_centroids(docs)
    return apply_preserving_columns(
        docs, ["text"], lambda df: identify_languages(df, model).filter("not rejected")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them only in the last, and recompute ``n_chars``.

    No rows are dropped, even if their text ends up empty. Null text becomes an empty string.
    """
    deduplicated_df = apply_preserving_columns(
        docs, ["doc_id", "text"], lambda df: deduplicate_lines(df, keep="last")
    )
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. Documents without words never match."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, returning one row per sampled copy.

    A null source is treated as its own source. Documents without words are dropped.
    """
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    input_columns = ["doc_id", "text", "source"]
    return apply_preserving_columns(
        docs,
        input_columns,
        lambda df: repeat_rows(mix_sources(df, weights, MIX_BUDGET)),
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``; ``round_trip`` flags whether the ids decode to the text.

    Null text is treated as an empty string and produces no ids.
    """
    encoded_df = encode_and_decode(docs, default_tokenizer())
    round_trip = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded_df.withColumns(
        {"n_tokens": F.size("ids").cast("long"), "round_trip": round_trip}
    ).drop("text", "decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_by_source),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet for the next stage to read.

    Results are persisted in ``output``, and rerunning with the same ``output`` resumes after the last completed stage.
    Resuming fails if the input path or size has changed. Without ``output``, results are written to the shared
    checkpoint directory and kept until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    source = Folder(spark, f"{sf_dir}/documents.parquet")
    input_fingerprint = f"{source.full_path()} ({source.size()} bytes)"
    output_folder = Folder(spark, output or create_scratch_folder(spark, "pipeline"))
    for name, stage in STAGES:
        docs = load_or_compute(
            output_folder, name, input_fingerprint, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="the folder for the stages' results; give it again to resume a run",
    )
    options = parser.parse_args(argv)
    spark = build_session()
    configure_shuffle_partitions(spark, f"{options.tables}/documents.parquet")
    n_documents, n_tokens = (
        run(spark, options.tables, options.output)
        .agg(F.count("*"), F.sum("n_tokens"))
        .first()
    )
    final_stage_dir = Folder(spark, options.output).read_json(f"{STAGES[-1][0]}.json")[
        "folder"
    ]
    print(
        f"{n_documents} documents with {n_tokens or 0} tokens are in {options.output}/{final_stage_dir}"
    )


if __name__ == "__main__":
    main()
