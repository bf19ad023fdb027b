"""A trigram index for prefiltering the documents that a regular expression can match.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase ASCII,
so one index supports both case-sensitive and case-insensitive patterns. Postings are bitmaps over
blocks of 64 ids, so a trigram that occurs in every document is spread across all blocks, and AND
and OR are single bitwise operations. Uses only DataFrame functions.
"""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from re import _parser as regex_syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    contains,
    explode,
    expr,
    getbit,
    inline,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_element_at,
)

BLOCK_BITS = 6
MAX_EXPANSIONS = 16


class Query(NamedTuple):
    """A boolean AND (if `needs_all`) or OR of terms, each a trigram or a nested query."""

    needs_all: bool
    terms: tuple

    def trigrams(self) -> set[str]:
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )


MATCH_ALL = Query(True, ())


def trigram_query(pattern: str) -> Query:
    """Build a query that every text matching `pattern` satisfies.

    Return `MATCH_ALL` if the pattern has no required trigram.
    """
    return _query_from_nodes(regex_syntax.parse(pattern))


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build an inverted index with a document bitmap, `bits`, per `trigram` and `block`.

    A full index can be persisted and reused for any future rule. Indexing only the `trigrams` that
    a scan will query is much cheaper.
    """
    lowercased = docs.select(col("doc_id").cast("long"), lower("text").alias("text"))
    if trigrams is None:
        doc_trigrams = array_distinct(
            regexp_extract_all("text", lit(r"(?=(\p{ASCII}{3}))"), 1)
        )
        postings = lowercased.withColumn("trigram", explode(doc_trigrams))
    else:
        query_trigram = explode(lit(sorted(trigrams)).cast("array<string>"))
        postings = lowercased.withColumn("trigram", query_trigram).filter(
            contains("text", "trigram")
        )
    bits = expr(f"bit_or(shiftleft(1L, int(doc_id & {2**BLOCK_BITS - 1})))").alias(
        "bits"
    )
    return postings.groupBy(
        "trigram", shiftright("doc_id", BLOCK_BITS).alias("block")
    ).agg(bits)


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `doc_id` that matches any of the `queries`, with their names in `satisfied`."""
    postings = map_from_entries(collect_list(struct("trigram", "bits")))
    query_bitmaps = [
        struct(lit(name).alias("name"), _bitmap(query).alias("bits"))
        for name, query in queries.items()
    ]
    return (
        index.groupBy("block")
        .agg(postings.alias("postings"))
        .select(
            "block",
            inline(array(*query_bitmaps).cast("array<struct<name:string,bits:long>>")),
        )
        .filter(col("bits") != 0)
        .select("*", explode(sequence(lit(0), lit(2**BLOCK_BITS - 1))).alias("bit"))
        .filter(getbit("bits", "bit") == 1)
        .groupBy((shiftleft("block", BLOCK_BITS) + col("bit")).alias("doc_id"))
        .agg(collect_list("name").alias("satisfied"))
    )


def _bitmap(term: Query | str) -> Column:
    if isinstance(term, str):
        return coalesce(try_element_at("postings", lit(term)), lit(0))
    combine = (
        (lambda a, b: a.bitwiseAND(b))
        if term.needs_all
        else (lambda a, b: a.bitwiseOR(b))
    )
    return reduce(combine, map(_bitmap, term.terms))


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _query_from_literals(literals: set[str]) -> Query:
    return _any_of(
        _all_of(literal[start : start + 3] for start in range(len(literal) - 2))
        for literal in sorted(literals)
    )


def _query_from_nodes(nodes) -> Query:
    """Build a query from runs of nodes with few literal expansions; any other node ends a run."""
    terms, literals = [], {""}
    for node in nodes:
        expansions = _expand_literals([node])
        if expansions and len(literals) * len(expansions) <= MAX_EXPANSIONS:
            literals = {prefix + suffix for prefix in literals for suffix in expansions}
        else:
            terms += [_query_from_literals(literals), _query_from_subpattern(*node)]
            literals = expansions or {""}
    return _all_of([*terms, _query_from_literals(literals)])


def _query_from_subpattern(opcode, operand) -> Query:
    if opcode in (regex_syntax.SUBPATTERN, regex_syntax.ASSERT):
        return _query_from_nodes(operand[-1])
    if opcode is regex_syntax.BRANCH:
        return _any_of(map(_query_from_nodes, operand[-1]))
    if opcode in (regex_syntax.MAX_REPEAT, regex_syntax.MIN_REPEAT) and operand[0] > 0:
        return _query_from_nodes(operand[-1])
    return MATCH_ALL


def _expand_literals(nodes) -> set[str] | None:
    """Return all strings that the nodes can match, lowercased.

    Return None unless the nodes can be expanded to at most `MAX_EXPANSIONS` ASCII strings.
    """
    literals = {""}
    for opcode, operand in nodes:
        if opcode is regex_syntax.LITERAL and operand < 128:
            choices = [{chr(operand).lower()}]
        elif opcode is regex_syntax.IN:
            choices = [_expand_literals([member]) for member in operand]
        elif opcode is regex_syntax.BRANCH:
            choices = list(map(_expand_literals, operand[-1]))
        elif opcode is regex_syntax.SUBPATTERN:
            choices = [_expand_literals(operand[-1])]
        elif opcode is regex_syntax.MAX_REPEAT and operand[:2] == (0, 1):
            choices = [{""}, _expand_literals(operand[-1])]
        else:
            return None
        if None in choices:
            return None
        literals = {
            prefix + suffix
            for prefix in literals
            for choice in choices
            for suffix in choice
        }
        if len(literals) > MAX_EXPANSIONS:
            return None
    return literals
