"""Test data builders and assertion helpers. All companies and figures are synthetic."""

import io
import zipfile
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.operators.lines import union_statements
from ledgerlake.presets import ANNUAL_TABLES, REGISTRY_TABLE, USUAL_TITLES
from ledgerlake.queries.sql import build_sql
from ledgerlake.schemas import (
    CURATED_SCHEMA,
    LANDED_FILES_SCHEMA,
    LOAD_LOG_SCHEMA,
    RAW_STATEMENT_SCHEMA,
    REGISTRY_SCHEMA,
)
from ledgerlake.sources.warehouse import Table

ASSETS, LIABILITIES, INCOME, COMPREHENSIVE, EQUITY, CASH, VALUE_ADDED = ANNUAL_TABLES


def company(cnpj="A", **columns) -> dict:
    """Build a registry row that is eligible by default, with ``columns`` as overrides."""
    return {
        "cnpj_cia": cnpj,
        "sit": "ATIVO",
        "tp_merc": "BOLSA",
        "sit_emissor": "FASE OPERACIONAL",
        "setor_ativ": "Energia",
        "metadata_data_carga": "2024-01-01 00:00:00.000000",
        "metadata_arquivo_origem": "cad_cia_aberta.csv",
    } | columns


def make_raw_line(code, amount="1", **columns) -> dict:
    """Build a valid raw line, deriving its table and title from the account code's root."""
    root_index = int(code[0]) - 1
    return {
        "table": ANNUAL_TABLES[root_index],
        "cnpj_cia": "A",
        "dt_refer": "2020-12-31",
        "versao": "1",
        "denom_cia": "ALFA",
        "grupo_dfp": USUAL_TITLES[root_index],
        "escala_moeda": "UNIDADE",
        "ordem_exerc": "ÚLTIMO",
        "dt_fim_exerc": "2020-12-31",
        "cd_conta": code,
        "ds_conta": f"Conta {code}",
        "vl_conta": None if amount is None else str(amount),
        "st_conta_fixa": "S",
        "coluna_df": (
            "Patrimônio Líquido Consolidado"
            if ANNUAL_TABLES[root_index] == EQUITY
            else None
        ),
        "metadata_data_carga": "2024-01-01 00:00:00.000000",
        "metadata_arquivo_origem": "dfp_cia_aberta_2020.zip",
    } | columns


def make_curated_line(code, amount=1, **columns) -> dict:
    """Build a curated line, deriving its statement type from the account code's root."""
    row = {
        "cnpj_cia": "A",
        "denom_cia": "ALFA",
        "dt_refer": "2020-12-31",
        "versao": "1",
        "grupo_dfp_tratado": {"3": "DRE", "6": "DFC"}.get(code[0], "BP"),
        "cd_conta": code,
        "vl_conta_tratado": None if amount is None else Decimal(str(amount)),
        "flag_reconstrucao": False,
        "is_leaf": True,
    } | columns
    return row | {"dt_refer_ano": int(row["dt_refer"][:4])}


def make_company_lines(amounts_by_company: dict[str, dict], **columns) -> list[dict]:
    """Build curated lines from a ``{cnpj: {account_code: amount}}`` mapping."""
    return [
        make_curated_line(code, amount, cnpj_cia=cnpj, **columns)
        for cnpj, accounts in amounts_by_company.items()
        for code, amount in accounts.items()
    ]


def create_df(spark, records, schema=CURATED_SCHEMA):
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_raw_df(spark, records):
    table_names = dict.fromkeys(record["table"] for record in records)
    return union_statements(
        {
            name: create_df(spark, filter_by_table(records, name), RAW_STATEMENT_SCHEMA)
            for name in table_names
        }
    )


def filter_by_table(records, table_name) -> list[dict]:
    return [record for record in records if record["table"] == table_name]


def write_rows(path: Path, records, schema) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), path)


def write_tables(output_dir: Path, companies=(), lines=(), files=(), events=()) -> str:
    """Write all ten input tables, empty unless rows are given."""
    write_rows(output_dir / f"{REGISTRY_TABLE}.parquet", companies, REGISTRY_SCHEMA)
    for name in ANNUAL_TABLES:
        write_rows(
            output_dir / f"{name}.parquet",
            filter_by_table(lines, name),
            RAW_STATEMENT_SCHEMA,
        )
    write_rows(output_dir / "landed_files.parquet", files, LANDED_FILES_SCHEMA)
    write_rows(output_dir / "load_log.parquet", events, LOAD_LOG_SCHEMA)
    return str(output_dir)


def encode_content(content: str | bytes) -> bytes:
    return content.encode("cp1252") if isinstance(content, str) else content


def build_zip(members: dict, compression=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, encode_content(content))
    return buffer.getvalue()


def make_landed_file(file_id, file_name, content, folder="north", day=0) -> dict:
    """Build a landed file record. ``content`` is bytes, text, or a dict of ZIP members."""
    content = (
        build_zip(content) if isinstance(content, dict) else encode_content(content)
    )
    return {
        "file_id": file_id,
        "folder": folder,
        "file_name": file_name,
        "modified_at": datetime(2024, 1, 1) + timedelta(days=day),
        "size_bytes": len(content),
        "content": content,
    }


def rows(result, *columns) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as sorted tuples, with nulls last."""
    if hasattr(result, "collect"):
        result = (result.select(*columns) if columns else result).collect()
    row_tuples = [
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in result
    ]
    return sorted(row_tuples, key=lambda row: [(value is None, value) for value in row])


def collect_as_dict(result, key_column, value_column) -> dict:
    pairs = rows(result, key_column, value_column)
    assert len(pairs) == len(dict(pairs)), f"{key_column} is not unique"
    return dict(pairs)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats only."""
    actual, expected = rows(actual), rows(expected)
    unexpected = rows((Counter(actual) - Counter(expected)).elements())
    missing = rows((Counter(expected) - Counter(actual)).elements())
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        approx_row = [
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row


def run_sql(query_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query's reference SQL in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(build_sql(query_name))
        return result.columns, result.fetchall()


def assert_matches_sql(
    result, query_name: str, data_dir: str, allow_empty: bool = False
) -> None:
    columns, expected = run_sql(query_name, data_dir)
    assert expected or allow_empty, "the input gives this query nothing to do"
    assert result.columns == columns
    assert_same_rows(result, expected)


def count_scanned_rows(table_df) -> int:
    """Count the rows in the data files backing a table read, including superseded rows."""
    files = [
        unquote(urlparse(file).path)
        for file in table_df.inputFiles()
        if "/rows/" in file
    ]
    return sum(pq.ParquetFile(file).metadata.num_rows for file in files)


def crash_before_commit(table_name: str):
    """Return a patch that fails writes to the table after files are written but before commit."""
    original_commit = Table._commit

    def failing_commit(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise OSError("stopped")
        original_commit(table, *args)

    return mock.patch.object(Table, "_commit", failing_commit)
