"""Tests for the bronze load job across multiple runs."""

import os
import zipfile
from datetime import datetime

import pytest

from ledgerlake.errors import IncompleteWriteError
from ledgerlake.operators.deliveries import LoadScope
from ledgerlake.operators.raw_profiles import count_rows_by_archive
from ledgerlake.plans.bronze import RawLoad, load_bronze
from ledgerlake.plans.load_log import LoadLog
from ledgerlake.schemas import LANDED_FILES_SCHEMA, LOAD_LOG_SCHEMA
from ledgerlake.session import changed_settings
from ledgerlake.sources.landing import read_landing
from tests.odd_filings import generate_log_events
from tests.support import (
    crash_before_commit,
    make_landed_file,
    create_df,
    rows,
    count_scanned_rows,
    build_zip,
)

FIRST = "dfp_cia_aberta_2020.zip"
SECOND = "dfp_cia_aberta_2021.zip"
SCOPE = LoadScope("dfp", 2020, 2021)


def load(lake, *files, scope=SCOPE):
    load_bronze(create_df(lake.spark, files, LANDED_FILES_SCHEMA), lake, scope)


def get_event_source_files(lake, event) -> list[str]:
    log_df = LoadLog(lake.logs).read()
    return [
        source_file
        for (source_file,) in rows(
            log_df.filter(log_df.event == event), "arquivo_origem"
        )
    ]


def test_load_scope_lists_file_names_and_rejects_invalid_arguments():
    assert LoadScope("CAD").file_names() == ["cad_cia_aberta.csv"]
    assert SCOPE.file_names() == [FIRST, SECOND]
    with pytest.raises(ValueError, match="Unknown dataset"):
        LoadScope("xyz")
    with pytest.raises(ValueError, match="no years"):
        LoadScope("dfp", 2021, 2020)


def test_rerun_skips_finished_archives_despite_clock_skew(lake):
    files = [
        make_landed_file(1, FIRST, {"t.csv": "A\n1\n1\n"}, day=100 * 365),
        make_landed_file(2, "dfp_cia_aberta_2019.zip", {"t.csv": "A\nout of scope\n"}),
    ]
    load(lake, *files)
    initial_rows = rows(lake.raw.read("dfp_t"))
    load(lake, *files)
    assert [(row[0], row[2]) for row in initial_rows] == [("1", f"north/{FIRST}")] * 2
    assert rows(lake.raw.read("dfp_t")) == initial_rows
    assert len(os.listdir(f"{lake.raw.table('dfp_t').path}/rows")) == 1
    assert get_event_source_files(lake, "finished") == [f"north/{FIRST}"]
    assert get_event_source_files(lake, "unavailable") == [f"north/{SECOND}"] * 2


def test_republished_archive_replaces_its_rows_and_evolves_schema(lake):
    old_file = make_landed_file(
        1, FIRST, {"t.csv": "A;B\nold;x\n", "gone.csv": "A\nold\n"}
    )
    other_file = make_landed_file(2, SECOND, {"t.csv": "B;A\ny;other\n"})
    load(lake, old_file, other_file)
    assert get_event_source_files(lake, "drift") == []
    load(
        lake,
        old_file,
        other_file,
        make_landed_file(3, FIRST, {"t.csv": "C;A\nz;new\n"}, day=1),
    )
    assert rows(lake.raw.read("dfp_t"), "a", "b", "c") == [
        ("new", None, "z"),
        ("other", "y", None),
    ]
    assert lake.raw.read("dfp_gone").isEmpty()
    assert get_event_source_files(lake, "drift") == ["t.csv"]


def test_republished_registry_replaces_only_rows_from_same_folder(lake):
    name = "cad_cia_aberta.csv"
    scope = LoadScope("cad")
    files = [
        make_landed_file(1, name, "CNPJ_CIA\nN1\n"),
        make_landed_file(2, name, "CNPJ_CIA\nS1\n", "south"),
    ]
    load(lake, *files, scope=scope)
    load(lake, *files, make_landed_file(3, name, "CNPJ_CIA\nN2\n"), scope=scope)
    assert rows(lake.raw.read("cad_cia_aberta"), "cnpj_cia") == [("N2",), ("S1",)]
    assert set(rows(LoadLog(lake.logs).table("cad").read(), "ano_referencia")) == {(0,)}


def test_interrupted_runs_do_not_duplicate_rows(spark, lake):
    file = make_landed_file(1, FIRST, {"t.csv": "A\n1\n1\n"})
    for _ in range(2):
        RawLoad.of_pending(
            create_df(spark, [file], LANDED_FILES_SCHEMA), lake, SCOPE
        ).store()
    assert get_event_source_files(lake, "finished") == []
    load(lake, file)
    assert lake.raw.read("dfp_t").count() == 2
    assert get_event_source_files(lake, "finished") == [f"north/{FIRST}"]


@pytest.mark.parametrize("stem", ["x" * 300, "ç" * 169])
def test_loads_archive_members_with_long_names(lake, stem):
    load(
        lake,
        make_landed_file(1, FIRST, {f"{stem}.csv": "A\n1\n", f"{stem}2.csv": "A\n2\n"}),
    )
    assert sorted(lake.raw.names()) == [f"dfp_{stem}", f"dfp_{stem}2"]
    assert rows(lake.raw.read(f"dfp_{stem}"), "a") == [("1",)]
    assert get_event_source_files(lake, "finished") == [f"north/{FIRST}"]


def test_write_failure_does_not_block_other_tables(lake):
    with crash_before_commit("dfp_u"), pytest.raises(IncompleteWriteError):
        load(
            lake,
            make_landed_file(1, FIRST, {"u.csv": "A\n1\n", "t.csv": "A\n1\n"}),
            make_landed_file(2, SECOND, {"t.csv": "A\n2\n"}),
        )
    assert rows(lake.raw.read("dfp_t"), "a") == [("1",), ("2",)]
    assert get_event_source_files(lake, "not_stored") == ["u.csv"]
    assert get_event_source_files(lake, "finished") == [f"north/{SECOND}"]


def test_corrupt_member_is_isolated_and_retries_do_not_accumulate_rows(lake):
    valid_zip = build_zip(
        {"bad.csv": "A\nintact\n", "good.csv": "A\n1\n2\n"}, zipfile.ZIP_STORED
    )
    # Simulate corruption in one archive member.
    corrupt_file = make_landed_file(1, FIRST, valid_zip.replace(b"intact", b"broken"))
    scanned_row_counts = []
    for _ in range(5):
        load(lake, corrupt_file)
        scanned_row_counts.append(count_scanned_rows(lake.raw.read("dfp_good")))
    assert rows(lake.raw.read("dfp_good"), "a") == [("1",), ("2",)]
    assert max(scanned_row_counts) <= 4
    assert (
        set(get_event_source_files(lake, "failed")),
        get_event_source_files(lake, "finished"),
    ) == ({"bad.csv"}, [])

    load(lake, corrupt_file, make_landed_file(2, FIRST, valid_zip))
    assert rows(lake.raw.read("dfp_bad"), "a") == [("intact",)]
    assert lake.raw.read("dfp_good").count() == 2
    assert get_event_source_files(lake, "finished") == [f"north/{FIRST}"]


def test_tables_are_written_and_profiled_in_batches(lake, monkeypatch):
    monkeypatch.setattr("ledgerlake.plans.bronze.TABLES_AT_ONCE", 2)
    monkeypatch.setattr("ledgerlake.operators.raw_profiles.TABLES_PER_PLAN", 2)
    load(
        lake,
        make_landed_file(
            1, FIRST, {f"t{size}.csv": "A\n" + "1\n" * size for size in range(1, 6)}
        ),
    )
    counts_df = count_rows_by_archive(
        {name: lake.raw.read(name) for name in lake.raw.names()}
    )
    assert rows(counts_df, "target_table", "row_count") == [
        (f"dfp_t{n}", n) for n in range(1, 6)
    ]


def test_skips_commit_for_unchanged_table(lake):
    first_file = make_landed_file(1, FIRST, {"t.csv": "A\n1\n", "u.csv": "A\n1\n"})
    load(lake, first_file)
    load(lake, first_file, make_landed_file(2, SECOND, {"t.csv": "A\n2\n"}))
    assert [len(lake.raw.table(name).batches()) for name in ("dfp_t", "dfp_u")] == [
        2,
        1,
    ]


def test_archive_stays_pending_until_stale_rows_are_deleted(lake):
    old_file = make_landed_file(1, FIRST, {"t.csv": "A\nold\n", "gone.csv": "A\nold\n"})
    new_file = make_landed_file(2, FIRST, {"t.csv": "A\nnew\n"})
    load(lake, old_file)
    with crash_before_commit("dfp_gone"), pytest.raises(IncompleteWriteError):
        load(lake, old_file, new_file)
    load(lake, old_file, new_file)
    assert lake.raw.read("dfp_gone").isEmpty()
    assert rows(lake.raw.read("dfp_t"), "a") == [("new",)]


def test_log_write_failure_does_not_abort_load(lake, monkeypatch, caplog):
    def failing_append(*_):
        raise OSError("disk full")

    monkeypatch.setattr(LoadLog, "_append", failing_append)
    load(lake, make_landed_file(1, FIRST, {"t.csv": "A\n1\n"}))
    assert lake.raw.read("dfp_t").count() == 1
    assert "Could not write to the load log" in caplog.text


def test_history_import_is_complete_and_idempotent(spark, lake):
    history_df = create_df(spark, generate_log_events(), LOAD_LOG_SCHEMA)
    log = LoadLog(lake.logs)
    log.import_history(history_df)
    log.import_history(history_df)
    assert rows(log.read()) == rows(history_df)
    finished_file = make_landed_file(
        1, "dfp_cia_aberta_2010.zip", {"t.csv": "A\n1\n"}, "south"
    )
    load(lake, finished_file, scope=LoadScope("dfp", 2010, 2010))
    assert lake.raw.names() == []


def test_read_landing_returns_file_metadata(spark, tmp_path):
    root = tmp_path / "landing área"
    for path in (root / FIRST, root / "a b" / "100%" / SECOND):
        path.parent.mkdir(parents=True)
        path.write_bytes(b"abc")
        os.utime(path, (0, 86_400))
    with changed_settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        landed_files = rows(read_landing(spark, f"{root}/").drop("file_id", "location"))
    metadata = (datetime(1970, 1, 2), 3)
    assert landed_files == [("a b/100%", SECOND, *metadata), (None, FIRST, *metadata)]


def test_load_opens_only_pending_files_in_scope(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing 100% á"
    landing_dir.mkdir()
    unrelated_path, first_path, second_path = (
        landing_dir / name for name in ("backup.tar", FIRST, SECOND)
    )

    def load_after_deleting(*paths):
        """List the files, delete ``paths``, then load, so any attempt to open them fails."""
        landing_df = read_landing(spark, str(landing_dir))
        snapshot_df = spark.createDataFrame(landing_df.toArrow(), landing_df.schema)
        for path in paths:
            path.unlink()
        load_bronze(snapshot_df, lake, SCOPE)

    unrelated_path.write_bytes(b"x")
    first_path.write_bytes(build_zip({"t.csv": "A\n1\n"}))
    load_after_deleting(unrelated_path)
    second_path.write_bytes(build_zip({"t.csv": "A\n2\n"}))
    load_after_deleting(first_path)
    assert rows(lake.raw.read("dfp_t"), "a") == [("1",), ("2",)]


def test_loads_files_exceeding_binary_file_max_length(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / FIRST).write_bytes(
        build_zip({"t.csv": "A\n1\n", "filler": os.urandom(2_000)})
    )
    (landing_dir / SECOND).write_bytes(b"PK")
    (landing_dir / "cad_cia_aberta.csv").write_text("A\n" + "1\n" * 1_000)
    (landing_dir / "backup.tar").write_bytes(os.urandom(2_000))
    with changed_settings(spark, {"spark.sql.sources.binaryFile.maxLength": 1_000}):
        load_bronze(
            read_landing(spark, str(landing_dir)),
            lake,
            LoadScope(["cad", "dfp"], 2020, 2021),
        )
    assert rows(lake.raw.read("dfp_t"), "a") == [("1",)]
    assert lake.raw.read("cad_cia_aberta").count() == 1_000
    assert get_event_source_files(lake, "corrupt") == [SECOND]
