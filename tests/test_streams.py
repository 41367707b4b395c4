"""Test that streaming results match the batch jobs across micro-batches and a crash and restart."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerlake.operators.deliveries import LoadScope
from ledgerlake.operators.lines import union_statements
from ledgerlake.plans.load_log import LoadLog
from ledgerlake.presets import ANNUAL_TABLES, BALANCE_TABLES
from ledgerlake.queries.inputs import read_registry
from ledgerlake.schemas import (
    LANDED_FILES_SCHEMA,
    LOAD_LOG_SCHEMA,
    RAW_STATEMENT_SCHEMA,
)
from ledgerlake.sources.landing import stream_landing
from ledgerlake.sources.tables import ParquetFolder
from ledgerlake.streaming.ingest import start_ingest
from ledgerlake.streaming.monitor import ACTIVITY_TABLE, start_load_monitor
from ledgerlake.streaming.statements import (
    BALANCE_STATUS_TABLE,
    LATEST_LINES_TABLE,
    start_balance_status,
    start_latest_version,
)
from tests.support import (
    ASSETS,
    assert_matches_sql,
    crash_before_commit,
    make_landed_file,
    make_raw_line,
    rows,
    run_sql,
    write_rows,
    build_zip,
)

NUM_BATCHES = 3
FIRST, SECOND, THIRD = (f"dfp_cia_aberta_{year}.zip" for year in (2020, 2021, 2022))


@pytest.fixture
def inbox(spark, tmp_path):
    return ParquetFolder(spark, str(tmp_path / "inbox"))


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr("ledgerlake.sources.warehouse.MAX_LIVE_FOLDERS", 2)


def run_with_crash_and_restart(start_stream, table):
    """Crash a stream just before it commits to ``table``, then restart it."""
    with crash_before_commit(table), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        start_stream().awaitTermination()
    start_stream().awaitTermination()


@pytest.fixture
def replay(odd_dir, inbox):
    """Return a function that replays the edge-case tables in random batches.

    The stream is restarted for each batch, and a crash is injected during the second.
    """

    def run(tables, start_stream, crash_table):
        for batch_id in range(NUM_BATCHES):
            for name in tables:
                source_table = pq.read_table(f"{odd_dir}/{name}.parquet")
                row_batch_ids = random.Random(name).choices(
                    range(NUM_BATCHES), k=source_table.num_rows
                )
                folder = Path(inbox.path, f"{name}.parquet")
                folder.mkdir(parents=True, exist_ok=True)
                batch = source_table.filter(
                    [row_batch_id == batch_id for row_batch_id in row_batch_ids]
                )
                pq.write_table(batch, folder / f"{batch_id}.parquet")
            if batch_id == 1:
                run_with_crash_and_restart(start_stream, crash_table)
            else:
                start_stream().awaitTermination()

    return run


def read_statement_stream(inbox, tables):
    return union_statements(
        {name: inbox.stream(name, RAW_STATEMENT_SCHEMA) for name in tables}
    )


def test_latest_version(lake, inbox, odd_dir, replay):
    def start_stream():
        return start_latest_version(read_statement_stream(inbox, ANNUAL_TABLES), lake)

    replay(ANNUAL_TABLES, start_stream, crash_table=f"{LATEST_LINES_TABLE}_versions")
    columns, _ = run_sql("latest_version", odd_dir)
    result = lake.live.read(LATEST_LINES_TABLE)
    assert_matches_sql(result.select(columns), "latest_version", odd_dir)


def test_new_checkpoint_is_rejected_when_replay_would_duplicate_lines(
    lake, inbox, monkeypatch
):
    def process_version(version):
        path = Path(inbox.path, f"{ASSETS}.parquet", f"{version}.parquet")
        write_rows(path, [make_raw_line("1", versao=version)], RAW_STATEMENT_SCHEMA)
        start_latest_version(
            read_statement_stream(inbox, [ASSETS]), lake
        ).awaitTermination()

    process_version("1")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="another checkpoint"
    ):
        patch.setattr(
            lake, "progress_folder", lambda name: f"{lake.root}/elsewhere/{name}"
        )
        process_version("2")
    assert rows(lake.live.read(LATEST_LINES_TABLE), "versao") == [("1",)]
    process_version("3")
    assert rows(lake.live.read(LATEST_LINES_TABLE), "versao") == [("3",)]


def test_ingest_catches_up_with_new_checkpoint(lake, inbox, monkeypatch):
    for file_id, name in enumerate((FIRST, SECOND)):
        file = make_landed_file(file_id, name, {"t.csv": f"A\n{file_id}\n"})
        write_rows(
            Path(inbox.path, "landed.parquet", f"{file_id}.parquet"),
            [file],
            LANDED_FILES_SCHEMA,
        )
        monkeypatch.setattr(
            lake, "progress_folder", lambda _: f"{lake.root}/progress/{file_id}"
        )
        landed = inbox.stream("landed", LANDED_FILES_SCHEMA)
        start_ingest(landed, lake, LoadScope("dfp")).awaitTermination()
    assert rows(lake.raw.read("dfp_t"), "a") == [("0",), ("1",)]


def test_balance_status(spark, lake, inbox, odd_dir, replay):
    def start_stream():
        raw = read_statement_stream(inbox, BALANCE_TABLES)
        return start_balance_status(raw, read_registry(spark, odd_dir), lake)

    replay(BALANCE_TABLES, start_stream, crash_table=BALANCE_STATUS_TABLE)
    assert_matches_sql(
        lake.live.read(BALANCE_STATUS_TABLE), "stream_balance_status", odd_dir
    )


def test_load_monitor(lake, inbox, odd_dir, replay):
    def read_log_stream(session):
        assert lake.spark.conf.get("spark.sql.shuffle.partitions") == "8"
        return ParquetFolder(session, inbox.path).stream("load_log", LOAD_LOG_SCHEMA)

    def start_stream():
        return start_load_monitor(read_log_stream, lake)

    replay(["load_log"], start_stream, crash_table=ACTIVITY_TABLE)
    assert_matches_sql(lake.live.read(ACTIVITY_TABLE), "stream_load_monitor", odd_dir)


def test_ingest_keeps_latest_delivery_per_archive(lake, inbox):
    def start_stream():
        return start_ingest(
            inbox.stream("landed", LANDED_FILES_SCHEMA), lake, LoadScope("dfp")
        )

    def write_landed_files(*files):
        path = Path(inbox.path, "landed.parquet", f"{files[0]['file_id']}.parquet")
        write_rows(path, files, LANDED_FILES_SCHEMA)

    write_landed_files(
        make_landed_file(
            1, FIRST, {"t.csv": "A\nsuperseded\n", "dropped.csv": "A\n1\n"}, day=5
        ),
        make_landed_file(2, SECOND, {"t.csv": "A\nstays\n"}, day=5),
        make_landed_file(3, THIRD, {"t.csv": "A\nwithdrawn\n"}, day=5),
    )
    start_stream().awaitTermination()
    write_landed_files(
        make_landed_file(4, FIRST, {"t.csv": "A\nrepublished\n"}, day=6),
        make_landed_file(5, SECOND, {"t.csv": "A\nlate\n"}, day=4),
        make_landed_file(6, THIRD, b"not a zip", day=5),
    )
    run_with_crash_and_restart(start_stream, "deliveries")
    assert rows(lake.raw.read("dfp_t"), "a") == [("republished",), ("stays",)]
    assert lake.raw.read("dfp_dropped").isEmpty()
    finished_events = LoadLog(lake.logs).read().filter("event = 'finished'")
    assert set(rows(finished_events, "file_id")) == {(1,), (2,), (3,), (4,)}

    paths_before_rerun = sorted(Path(lake.raw.path).rglob("*"))
    start_stream().awaitTermination()
    assert sorted(Path(lake.raw.path).rglob("*")) == paths_before_rerun


def test_ingest_from_files_on_disk(spark, lake, tmp_path):
    landing = tmp_path / "landing"
    for folder in ("north", "south"):
        (landing / folder).mkdir(parents=True)
        (landing / folder / FIRST).write_bytes(build_zip({"t.csv": "A\n1\n"}))
        start_ingest(
            stream_landing(spark, str(landing)), lake, LoadScope("dfp")
        ).awaitTermination()
    source_files = rows(lake.raw.read("dfp_t"), "metadata_arquivo_origem")
    assert source_files == [(f"north/{FIRST}",), (f"south/{FIRST}",)]
