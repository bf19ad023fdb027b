"""Queries that run the corpus operators with production settings on tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reeltally.llm import mixing
from reeltally.llm.corpus import read_corpus_table, get_trusted_ids
from reeltally.llm.decontamination import measure_contamination
from reeltally.llm.jaccard_join import find_duplicate_clusters
from reeltally.llm.kneser_ney import classify_quality
from reeltally.llm.language_id import LanguageProfiles
from reeltally.llm.masked_lm import MaskedModel
from reeltally.llm.quality_rules import evaluate_quality
from reeltally.llm.secret_scan import BASE_RULES, RULES, find_secrets
from reeltally.llm.suffix_dedup import build_repetition_report
from reeltally.llm.url_filter import classify_urls, create_rule_table
from reeltally.operators.joins import join_null_safe

# Each URL rule is a (verdict, host, path prefix) tuple.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_duplicate_clusters(docs, width=4, threshold=0.85)


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and filter decision from a model of the trusted text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return classify_quality(
        docs, get_trusted_ids(read_corpus_table(spark, data_dir, "labels"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest for base rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rule_rank = array_position(lit([rule.kind for rule in RULES]), col("kind"))
    span = struct(
        "start", rule_rank, concat_ws(":", "kind", "start", "end").alias("label")
    )

    def concat_labels(condition: Column) -> Column:
        return array_join(sort_array(collect_list(when(condition, span)))["label"], ",")

    doc_ids = docs.select("doc_id").dropna().distinct()
    return (
        doc_ids.join(find_secrets(docs), "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *[
                count_if(col("kind") == kind).alias(f"n_{kind}")
                for kind, *_ in BASE_RULES
            ],
            sha2(concat_labels(rule_rank <= len(BASE_RULES)), 256).alias("base_sha256"),
            concat_labels(rule_rank.isNotNull()).alias("spans"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, using the corpus size as the mix budget."""
    sizes = mixing.compute_document_sizes(
        read_corpus_table(spark, data_dir, "documents")
    )
    targets = mixing.compute_source_targets(sizes, mixing.assign_cyclic_weights(sizes))
    sampled_sizes = (
        mixing.interleave_sources(sizes, targets)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"))
    )
    return (
        join_null_safe(sizes, targets, ["source"], "inner")
        .join(sampled_sizes, "doc_id", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, similarity to trusted text and filter decision."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = evaluate_quality(
        docs, get_trusted_ids(read_corpus_table(spark, data_dir, "labels"))
    )
    return scored.select(
        *[name for name in scored.columns if name != "log_ratio"], "log_ratio"
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked language model fit on the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return MaskedModel.fit(docs).score(docs)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using URL rules or decision trees trained on rule-labeled pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, create_rule_table(spark, URL_RULES)).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repeated passages of at least 50 words and its deduplicated text."""
    return build_repetition_report(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return measure_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = LanguageProfiles.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
