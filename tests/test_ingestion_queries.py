"""Compare the ingestion queries with a brute-force loader on sample and edge-case files."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from ledgerlake.plans.refresh import refresh_lake
from ledgerlake.presets import FINISHED_MESSAGE, REGISTRY_TABLE
from ledgerlake.queries import ingestion, streams
from ledgerlake.schemas import LANDED_FILES_SCHEMA, REGISTRY_COLUMNS
from tests import brute_force
from tests.odd_filings import generate_log_events, generate_landed_files
from tests.support import assert_same_rows, create_df, rows, run_sql, write_tables


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory):
    files = pq.read_table(f"{sample_dir}/landed_files.parquet").to_pylist()
    events = pq.read_table(f"{sample_dir}/load_log.parquet").to_pylist()
    files += [
        file | {"file_id": file["file_id"] + 10**9} for file in generate_landed_files()
    ]
    return write_tables(
        tmp_path_factory.mktemp("files"),
        files=files,
        events=events + generate_log_events(),
    )


@pytest.fixture(scope="module")
def archives(data_dir):
    return brute_force.read_current_archives(data_dir)


def write_annual_tables(archives, dataset, folder) -> str:
    """Write the expected rows for ``dataset`` under the table names that the SQL queries read."""
    partitions = brute_force.get_expected_rows(archives).items()
    companies = [
        row
        for (table, _), records in partitions
        if table == REGISTRY_TABLE
        for row in records
    ]
    lines = [
        row | {"table": f"dfp{table[3:]}"}
        for (table, _), records in partitions
        if table.startswith(dataset)
        for row in records
    ]
    return write_tables(folder, companies, lines)


def test_zip_members(spark, data_dir, archives):
    expected = [
        (a.name, m.name, "OK", m.size, m.table) for a in archives for m in a.members
    ]
    expected += [
        (a.name, None, a.status, None, None) for a in archives if not a.members
    ]
    assert {row[2] for row in expected} == {"OK", "WARNING", "ERROR"}
    assert_same_rows(ingestion.zip_members(spark, data_dir), expected)


def test_csv_scan(spark, data_dir, archives):
    loaded = brute_force.get_loaded_members(archives)
    expected = [
        (a.name, m.name, m.header, record) for a, m in loaded for record in m.kept
    ]
    result = ingestion.csv_scan(spark, data_dir).collect()
    assert sorted(repr(tuple(row)) for row in result) == sorted(map(repr, expected))


def test_csv_member_report(spark, data_dir, archives):
    def get_expected_counts(member):
        num_columns = len(member.header)
        num_short_records = sum(len(record) < num_columns for record in member.records)
        counts = (
            num_columns,
            len(member.kept),
            num_short_records,
            len(member.records) - len(member.kept),
        )
        return counts if member.outcome == "loaded" else (None,) * 4

    expected = [
        (a.name, m.name, m.table, m.outcome, *get_expected_counts(m))
        for a in archives
        for m in a.members
    ]
    assert_same_rows(ingestion.csv_member_report(spark, data_dir), expected)


def test_schema_drift(spark, data_dir, archives):
    new_columns = brute_force.find_new_columns(archives)
    expected = [
        (
            a.name,
            m.name,
            m.table,
            bool(new_columns[a.name, m.name]),
            new_columns[a.name, m.name],
        )
        for a, m in brute_force.get_loaded_members(archives)
    ]
    assert any(row[3] for row in expected)
    assert_same_rows(ingestion.schema_drift(spark, data_dir), expected)


def test_ingest_bronze(spark, data_dir, archives):
    expected = []
    for (table, archive), records in brute_force.get_expected_rows(archives).items():
        for column in {name for row in records for name, value in row.items() if value}:
            values = [row[column] for row in records if row.get(column)]
            expected.append(
                (
                    table,
                    archive,
                    column,
                    len(records),
                    len(values),
                    len("".join(values)),
                )
            )
    assert_same_rows(ingestion.ingest_bronze(spark, data_dir), expected)


def test_ingest_registry(spark, data_dir, archives):
    expected = [
        (*(row.get(name) for name in REGISTRY_COLUMNS), archive)
        for (table, archive), records in brute_force.get_expected_rows(archives).items()
        if table == REGISTRY_TABLE
        for row in records
    ]
    registry = ingestion.ingest_registry(spark, data_dir)
    assert_same_rows(registry.drop("metadata_data_carga"), expected)
    assert registry.filter(
        "try_cast(metadata_data_carga AS timestamp) IS NULL"
    ).isEmpty()


def test_ingest_log(spark, data_dir, archives):
    expected = []
    for name, _, year, _, landed, _ in run_sql("source_manifest", data_dir)[1]:
        expected.append((name, "start", "INFO", year, name, "-", None))
        if not landed:
            expected.append((name, "unavailable", "ERROR", year, name, "-", None))
    new_columns = brute_force.find_new_columns(archives)
    for a in archives:
        if a.finished:
            expected.append(
                (a.name, "finished", "SUCCESS", a.year, a.name, "TODAS", None)
            )
        if not a.members:
            event = "corrupt" if a.status == "ERROR" else "no_csv"
            expected.append((a.name, event, a.status, a.year, a.name, "-", None))
        for m in a.members:
            if m.outcome == "loaded":
                expected.append(
                    (a.name, "loaded", "INFO", a.year, m.name, m.table, len(m.kept))
                )
            else:
                expected.append(
                    (a.name, "failed", "ERROR", a.year, m.name, m.table, None)
                )
            if new_columns.get((a.name, m.name)):
                expected.append(
                    (a.name, "drift", "WARNING", a.year, m.name, m.table, None)
                )

    events = ingestion.ingest_log(spark, data_dir).collect()
    assert_same_rows([event[2:9] for event in events], expected)
    assert len({event.log_id for event in events}) == len(events)
    for event in events:
        assert event.data_execucao is not None
        assert event.mensagem.startswith(FINISHED_MESSAGE) == (
            event.event == "finished"
        )
        assert event.schema_drift_detectado == (event.event == "drift")


def test_ingest_resume(spark, data_dir, archives):
    pending = {row[0] for row in run_sql("pending_files", data_dir)[1]}
    expected = []
    for archive in archives:
        row_counts = [
            len(records)
            for records in brute_force.get_expected_rows([archive]).values()
        ]
        if archive.name in pending:
            file_id = archive.file["file_id"]
            expected.append(
                (
                    archive.name,
                    file_id,
                    sum(row_counts),
                    len(row_counts),
                    archive.finished,
                )
            )
    assert_same_rows(ingestion.ingest_resume(spark, data_dir), expected)


def test_incremental_ingest(spark, data_dir, archives):
    file_ids = {archive.name: archive.file["file_id"] for archive in archives}
    expected = [
        (
            table,
            name,
            file_ids[name],
            len(records),
            sum(bool(v) for row in records for v in row.values()),
        )
        for (table, name), records in brute_force.get_expected_rows(archives).items()
    ]
    assert_same_rows(streams.incremental_ingest(spark, data_dir), expected)


def test_eligibility_changes(spark, data_dir, tmp_path):
    snapshots = {}
    for archive in brute_force.read_deliveries(data_dir):
        if archive.year == 0 and archive.finished:
            folder = write_annual_tables(
                [archive], "dfp", tmp_path / str(archive.file["file_id"])
            )
            eligible = {row[0] for row in run_sql("eligible_companies", folder)[1]} - {
                None
            }
            snapshot = (archive.file["file_id"], eligible)
            snapshots.setdefault(archive.file["folder"], []).append(snapshot)
    expected = [
        (folder, new_id, old_id, cnpj, "entered" if cnpj in new_cnpjs else "left")
        for folder, history in snapshots.items()
        for (old_id, old_cnpjs), (new_id, new_cnpjs) in pairwise(history)
        for cnpj in old_cnpjs ^ new_cnpjs
    ]
    assert {row[4] for row in expected} == {"entered", "left"}
    assert_same_rows(ingestion.eligibility_changes(spark, data_dir), expected)


def test_quarterly_statements(spark, data_dir, archives, tmp_path):
    result = ingestion.quarterly_statements(spark, data_dir)
    columns, lines = run_sql(
        "consolidate_statements", write_annual_tables(archives, "itr", tmp_path)
    )
    projected = [
        [line[columns.index(name)] for name in result.columns] for line in lines
    ]
    assert projected
    assert_same_rows(
        result, [(source.replace(".dfp", ".itr"), *rest) for source, *rest in projected]
    )


def test_refresh_is_idempotent(spark, lake):
    landed = create_df(spark, generate_landed_files(), LANDED_FILES_SCHEMA)

    def refresh():
        checks = rows(refresh_lake(landed, lake))
        return checks, {
            name: rows(lake.curated.read(name)) for name in lake.curated.names()
        }

    assert refresh() == refresh()
