"""Synthetic test texts and the edge-case rows that every operator must handle."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        [
            ("doc_id", "int64"),
            ("text", "string"),
            ("lang", "string"),
            ("source", "string"),
        ]
    ),
    "labels": pa.schema(
        [("doc_id", "int64"), ("quality", "int32"), ("toxic", "int32")]
    ),
    "benchmark": pa.schema([("item_id", "int64"), ("text", "string")]),
    "pages": pa.schema([("page_id", "int64"), ("url", "string")]),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "count",
        "words",
        "row",
        "new",
        "spans",
        "start",
        "end",
        "kept",
        "group",
        "epoch",
    ),
    *(
        "edited",
        "n_words",
        "score",
        "host",
        "verdict",
        "rule",
        "label",
        "features",
        "a.b",
    ),
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh ing".split(),
    "de": "sch ein ung ch ge ver zu keit ß ü tz ach".split(),
    "fi": "ää kk uo ssa lla yö tt nen vi jä aa mm".split(),
    "ru": "ст но то на ен ов ни ра во ко ы щ".split(),
}
LONG_DOC_ID = 9003


def generate_words(seed, num_words: int, lang: str = "en") -> list[str]:
    """Generate `num_words` synthetic words with a skewed frequency distribution."""
    rng = random.Random(f"{seed}{lang}")
    syllables = SYLLABLES[lang]
    weights = [1 / (rank + 2) for rank in range(len(syllables))]
    return [
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]


def text(seed, num_words: int, lang: str = "en") -> str:
    return " ".join(generate_words(seed, num_words, lang))


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls, empty or very long texts, duplicate rows and IDs, and min/max IDs."""
    duplicate_row = (9004, text("twice", 60), "en", "b")
    return [
        (None, text("no id", 60), "en", "a"),
        (9000, None, None, None),
        (9001, "", "en", "a"),
        (9002, " \t\n\x0b\x0c\r ", "en", None),
        (LONG_DOC_ID, text("long", 60_000), "en", "a"),
        duplicate_row,
        duplicate_row,
        (9005, "a " + text("loses", 60), "en", "a"),
        (9005, "z " + text("wins", 60), None, None),
        (9006, "x" * 70_000, "en", "é"),
        (9007, "12 345 !!! 😀", "de", "Z"),
        (-(2**63), "Éa\u00a0b\u2003c\x85d\x00e 😀 Ab", "en", "a"),
        (2**63 - 1, "one", "en", "a"),
    ]


def make_document_rows(texts, lang: str = "en") -> list[tuple]:
    return [(doc_id, content, lang, "a") for doc_id, content in enumerate(texts)]


def standing(rows) -> dict[int, tuple]:
    """Deduplicate rows by ID, keeping the row whose text sorts last and dropping null IDs."""
    sorted_rows = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[1] or ""
    )
    return {row[0]: row for row in sorted_rows}


def get_texts_by_id(rows) -> dict[int, str]:
    return {doc_id: row[1] or "" for doc_id, row in standing(rows).items()}


def split(content: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content)


def lower(content: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), content)


def write_corpus(corpus_dir, **rows_by_table) -> str:
    """Write the corpus tables with conflicting columns added. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = rows_by_table.get(name, [])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        if name == "documents":
            lengths = [row[1] and len(row[1]) or None for row in rows]
            table = table.append_column("n_chars", pa.array(lengths, "int64"))
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array([column] * len(rows), "string")
            )
        pq.write_table(table, Path(corpus_dir, f"{name}.parquet"))
    return str(corpus_dir)


def by_id(df) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
