"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory with the `labels` and
`benchmark` tables, and processes the full output of the previous stage. Every stage except the last
preserves its input columns. See `reeltally.llm.corpus` for how edge-case rows are handled;
documents without words are dropped in the first stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally.llm.corpus import (
    read_corpus_table,
    write_bucketed_by_id,
    get_trusted_ids,
    without,
)
from reeltally.llm.decontamination import drop_contaminated
from reeltally.llm.jaccard_join import find_duplicate_clusters
from reeltally.llm.kneser_ney import classify_quality
from reeltally.llm.mixing import mix_documents
from reeltally.llm.secret_scan import redact_secrets
from reeltally.session import build_session
from reeltally.storage.files import join
from reeltally.storage.scratch import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with too low a likelihood for their language under a model of trusted text."""
    predictions = classify_quality(
        docs, get_trusted_ids(read_corpus_table(spark, sf_dir, "labels"))
    )
    return without(docs, predictions.filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    clusters = find_duplicate_clusters(docs, width=5, threshold=0.8)
    return without(docs, clusters.filter(col("doc_id") != col("component_id")))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix; `offset` gives the training order."""
    return mix_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Each stage's output is written as Parquet to the shared directory, and its scratch tables are
    released. The output is bucketed by id, so later stages can join their per-document results
    without shuffling the text.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = join(create_scratch_folder(spark, name), "documents")
        with scratch_scope(spark):
            docs = write_bucketed_by_id(stage(spark, docs, sf_dir), output_path)
    return docs


def main() -> None:
    """Run the pipeline on the data directory given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument("--out", required=True, help="new folder for the mix")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
