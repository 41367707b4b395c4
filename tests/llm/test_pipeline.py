"""Tests for the output of each corpus pipeline stage, on sample data and edge-case rows."""

import pytest

import corpus_pipeline
from ledgerlake.sources.scratch import materialize
from tests.llm.support import make_documents, prose, text, with_conflicting_columns
from tests.support import collect_as_dict, rows

STAGES = dict(corpus_pipeline.STAGES)
RESULT_COLUMNS = [
    "score",
    "n_lines_removed",
    "kept",
    "class_id",
    "topic",
    "n_tokens",
    "sampled",
]


def test_pipeline_end_to_end_on_sample_data(spark, sample_dir, monkeypatch):
    outputs = {}

    def materialize_spy(df, purpose):
        outputs[purpose] = materialize(df, purpose)
        return outputs[purpose]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    pieces = corpus_pipeline.run(spark, sample_dir)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    stage_dfs = [outputs[name] for name in [*STAGES][:-1]]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, line_deduped, near_deduped, mixed = (
        collect_as_dict(df, "doc_id", "text") for df in stage_dfs
    )

    labels = collect_as_dict(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id", "quality"
    )
    assert sum(
        (doc_id in filtered) == label for doc_id, label in labels.items()
    ) > 0.98 * len(labels)
    assert any(line_deduped[doc_id] != filtered[doc_id] for doc_id in line_deduped)
    assert outputs["line_dedup"].filter("n_chars <> length(text)").isEmpty()
    assert (
        len(set(near_deduped.values()))
        == len(near_deduped)
        < len(set(line_deduped.values()))
    )
    assert mixed.items() < near_deduped.items() < line_deduped.items()
    assert {doc_id for (doc_id,) in rows(pieces, "doc_id")} == set(mixed)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir, name):
    texts = [(1, None, None, None), (2, ""), (3, text(1, 40)), (3, text(1, 40))]
    texts += [
        (None, text(2, 100_000)),
        *((n, "Menu", "en", str(n)) for n in range(10, 20)),
    ]
    extra_columns = (f"'{column}' AS {column}" for column in RESULT_COLUMNS)
    docs = with_conflicting_columns(make_documents(spark, texts)).selectExpr(
        "*", *extra_columns
    )
    result = STAGES[name](spark, docs, sample_dir)
    ids = [doc_id for (doc_id,) in rows(result, "doc_id")]
    assert {
        "quality": not {1, 2} & set(ids) and ids.count(3) != 1,
        "line_dedup": ids == [1, 2, 3, 3, *range(10, 20), None],
        "near_dedup": ids == [1, 3, 10, None],
        "mixing": ids.count(3) == 2,
        "packing": set(ids) == {row[0] for row in texts},
    }[name]
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert set(rows(result, *RESULT_COLUMNS)) <= {tuple(RESULT_COLUMNS)}
    assert STAGES[name](spark, docs.limit(0), sample_dir).collect() == []


def test_keeps_one_copy_of_mirrored_article_and_drops_boilerplate(spark, sample_dir):
    def make_article(edit_index=None):
        words = [
            "edited" if n == edit_index else word
            for n, word in enumerate(prose(0, 120))
        ]
        return " ".join(words[:70]) + "\n" + " ".join(words[70:])

    bodies = [make_article()] * 12 + [
        make_article(edit_index) for edit_index in range(0, 120, 2)
    ]
    bodies += [text(n, 120) for n in range(1, 13)]
    pages = [(n, f"{body}\nMenu", "en", str(n % 12)) for n, body in enumerate(bodies)]
    line_deduped = STAGES["line_dedup"](
        spark, make_documents(spark, [*pages, (99, "Menu")]), sample_dir
    )
    assert rows(line_deduped, "doc_id", "text") == [*enumerate(bodies)]
    near_deduped = STAGES["near_dedup"](spark, line_deduped, sample_dir)
    assert rows(near_deduped, "doc_id", "text") == [
        (n, bodies[n]) for n in (0, *range(72, 84))
    ]
