"""Tests that the most common level labels are added last. All names and figures are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from ledgerlake.frames import SALT
from ledgerlake.operators import labels
from ledgerlake.plans.silver import Curation
from ledgerlake.presets import BALANCE_SHEET, INCOME_STATEMENT, LabelScope
from ledgerlake.session import changed_settings
from ledgerlake.sources.tables import ParquetFolder
from tests.support import (
    company,
    create_df,
    make_curated_line,
    make_raw_line,
    rows,
    write_tables,
)
from tests.test_lookups import BROADCAST_THRESHOLD_KEY, curated, find_plan_nodes

LEVEL_COLUMNS = [f"ds_nivel_{level}" for level in range(1, 6)]


def test_common_labels_are_added_after_join_and_sort(
    spark, lake, tmp_path, monkeypatch
):
    root_label = "Ativo " * 500
    accounts = [
        (cnpj, date, code)
        for cnpj in "CAB"
        for date in ("2021-12-31", "2020-12-31")
        for code in (*(f"1.{number}" for number in range(20, 0, -1)), "1")
    ]
    lines = [
        make_raw_line(
            code,
            cnpj_cia=cnpj,
            dt_refer=date,
            ds_conta=root_label if code == "1" else code,
        )
        for cnpj, date, code in accounts
    ]
    raw_dir = write_tables(tmp_path / "raw", map(company, "ABC"), lines)
    job = Curation(ParquetFolder(spark, raw_dir), lake.curated)
    job.select_companies()
    job.consolidate()
    lookup_rows = []
    sort_nodes = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        if "denom_cia" in writer._df.columns:
            sort_nodes.append(
                find_plan_nodes(writer._df, "Sort", "conta_nome_completo")
            )
        elif SALT in writer._df.columns:
            lookup_rows.append([row for row in rows(writer._df) if root_label in row])
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    with changed_settings(spark, {BROADCAST_THRESHOLD_KEY: -1}):
        job.store_statement(BALANCE_SHEET)
    assert lookup_rows == [[]]
    assert sort_nodes == [[]]

    stored_df = lake.curated.read(BALANCE_SHEET.table)
    sort_columns = ["cnpj_cia", "dt_refer", "cd_conta"]
    assert rows(stored_df, *sort_columns, "ds_nivel_1") == rows(
        (*account, root_label) for account in accounts
    )
    for file in stored_df.inputFiles():
        keys = [*zip(*pq.read_table(file, columns=sort_columns).to_pydict().values())]
        assert keys == sorted(keys)


@pytest.mark.parametrize("most", [0, 2, 100])
def test_edge_case_labels_do_not_depend_on_common_label_limit(spark, monkeypatch, most):
    monkeypatch.setattr(labels, "MAX_COMMON_LABELS", most)
    oversized_label = "x" * (labels.MAX_COMMON_LABEL_BYTES + 1)
    expected = [
        ("3", "root", "root", None, None, None, None),
        ("3.01", None, "root", None, None, None, None),
        ("3.01.01", "twice", "root", None, "twice", None, None),
        ("3.01.01", "twice", "root", None, "twice", None, None),
        ("3.02", "", "root", "", None, None, None),
        ("3.02.1.1", oversized_label, "root", "", None, oversized_label, None),
        ("3.02.1.1.1", "fifth", "root", "", None, oversized_label, "fifth"),
        ("3.02.1.1.1.1", "sixth", "root", "", None, oversized_label, "fifth"),
        ("", "empty code", "empty code", None, None, None, None),
        (None, "no code", None, None, None, None, None),
    ]
    lines = [
        make_curated_line("3", cd_conta=code, ds_conta=label)
        for code, label, *_ in expected
    ]
    lines.append(make_curated_line("3.01", cnpj_cia=None, ds_conta="no company"))
    result_df = curated(spark, lines, INCOME_STATEMENT)
    assert rows(result_df, "cd_conta", "ds_conta", *LEVEL_COLUMNS) == rows(expected)


def test_common_labels_are_selected_by_total_bytes_within_limits(spark, monkeypatch):
    monkeypatch.setattr(labels, "MAX_COMMON_LABELS", 2)
    monkeypatch.setattr(labels, "MAX_COMMON_LABEL_BYTES", 20)
    accounts = [
        ("1", "root"),
        *[("1.01", "usual")] * 9,
        ("1.02", "long but rare"),
        ("2", "x" * 99),
    ]
    lines_df = create_df(
        spark, [make_curated_line(code, ds_conta=label) for code, label in accounts]
    )
    label_map = labels.common_labels(
        labels.code_labels(lines_df, LabelScope.GLOBAL), LabelScope.GLOBAL
    )
    assert spark.range(1).select(label_map).first()[0] == {"1": "root", "1.01": "usual"}
