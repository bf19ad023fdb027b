"""Detect and redact credentials with a trigram index. Uses only DataFrame functions.

A rule's pattern runs only on documents that match its trigram query, or on all documents if it
has no required trigram. Edge-case documents are handled as described in `corpus`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrays_zip,
    col,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from reeltally.llm.corpus import documents, join_by_id, apply_text_edits
from reeltally.llm.spans import span_gaps, merge_spans
from reeltally.llm.trigram_index import MATCH_ALL, build_index, search, trigram_query


class Rule(NamedTuple):
    """A secret detection rule. A match is valid if its `group` has at least `min_length` characters.

    The pattern must behave the same in Java and Python, and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule(
        "authorization",
        r"(?i)authorization:\x20*(?:bearer|basic)\x20+[A-Za-z0-9+/_.~=-]{8,}",
    ),
    Rule("url_password", r"(?<=://)[^\s/:@]+:[^\s/:@]+(?=@)"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret with `doc_id`, `kind`, `start` and exclusive `end`.

    Offsets are in code points. Matches of the same kind are leftmost and non-overlapping, but
    matches of different kinds may overlap. If no prebuilt `index` of the documents is given, one is
    built for only the trigrams that the rules need.
    """
    docs = documents(docs)
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    if index is None:
        index = build_index(
            docs, set().union(*(query.trigrams() for query in indexed_queries.values()))
        )

    rule_matches = [
        _extract_matches(rule, rule.kind in indexed_queries) for rule in rules
    ]
    end_offset = F.sum(col("match.gap") + col("match.length")).over(
        Window.partitionBy("doc_id", "kind").orderBy("number")
    )
    return (
        join_by_id(docs, search(index, indexed_queries), "left")
        .select("doc_id", inline(array(*rule_matches)))
        .select("doc_id", "kind", posexplode("matches").alias("number", "match"))
        .repartition("doc_id")
        .withColumn("end", end_offset.cast("int"))
        .filter("match.counts")
        .select(
            "doc_id", "kind", (col("end") - col("match.length")).alias("start"), "end"
        )
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Return all documents, with each merged span of secrets replaced by `placeholder`."""

    def redact(text: Column) -> Column:
        gaps = span_gaps(col("spans"), F.length(text))
        segments = transform(
            gaps, lambda gap: text.substr(gap["start"] + 1, gap["length"])
        )
        return array_join(segments, placeholder)

    return apply_text_edits(docs, merge_spans(find_secrets(docs, rules)), redact)


def _extract_matches(rule: Rule, is_indexed: bool) -> Column:
    """Extract each match's length and preceding gap, whose running sum gives the match offsets."""

    def get_group_lengths(group: int) -> Column:
        captures = regexp_extract_all("text", lit(rule.pattern), group)
        return transform(captures, lambda text: F.length(text))

    gap_lengths = transform(split("text", rule.pattern), lambda text: F.length(text))
    matches = arrays_zip(
        gap_lengths.alias("gap"),
        get_group_lengths(0).alias("length"),
        transform(
            get_group_lengths(rule.group), lambda length: length >= rule.min_length
        ).alias("counts"),
    )
    matches = when(col("text").rlike(rule.pattern), matches)
    if is_indexed:
        matches = when(array_contains("satisfied", rule.kind), matches)
    return struct(lit(rule.kind).alias("kind"), matches.alias("matches"))
