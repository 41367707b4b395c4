"""Test corpus builders and reference implementations shared by the operator tests."""

import random
from collections.abc import Iterable

from ledgerlake.frames import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their internal temporary columns.
CONFLICTING_COLUMNS = [
    "key",
    "_key",
    "_hash",
    "_match",
    "_join_hash",
    "row",
    "id",
    "count",
    "place",
    "node",
]


def prose(seed, num_words: int, vocab_size: int = 5_000) -> list[str]:
    """Generate random lowercase words from a seed."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=num_words)
    return [
        "".join("aeiounrstl"[int(digit)] for digit in str(word_id * 7919))
        for word_id in word_ids
    ]


def text(seed, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(prose(seed, num_words, vocab_size))


def make_documents(spark, rows: Iterable[tuple]):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "site")[len(row) - 2 :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return create_literal_df(spark, rows_with_length, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    """Add columns with conflicting or dotted names, each holding its own name as its value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def assert_conflicting_columns_preserved(result_df) -> None:
    names = [*CONFLICTING_COLUMNS, "a.b"]
    assert {tuple(row[name] for name in names) for row in result_df.collect()} == {
        tuple(names)
    }


def find_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
