"""Test the query plan properties that determine scalability on a cluster."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    sha2,
    spark_partition_id,
    when,
)

from ledgerlake.operators import audits, hierarchy
from ledgerlake.operators.curation import curate_statement
from ledgerlake.operators.lines import (
    get_exercise_lines,
    validate_lines,
    union_statements,
)
from ledgerlake.operators.versions import latest_version
from ledgerlake.plans import silver
from ledgerlake.presets import BALANCE_SHEET
from ledgerlake.queries import companies, consolidation, ingestion
from ledgerlake.queries.inputs import read_raw_lines
from ledgerlake.schemas import (
    CODE,
    CONSOLIDATED_SCHEMA,
    CURATED_SCHEMA,
    RAW_STATEMENT_SCHEMA,
    REGISTRY_SCHEMA,
)
from ledgerlake.session import changed_settings
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.tables import ParquetFolder
from ledgerlake.sources.warehouse import Table
from tests.support import (
    ASSETS,
    company,
    create_df,
    make_curated_line,
    make_raw_line,
    write_rows,
)

NUM_ROWS = 30_000

# Use AQE skew handling, with byte thresholds scaled down to the test data and broadcasts disabled.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def get_physical_plan(df) -> str:
    with changed_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 5_000}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def create_skewed_df(spark, template: dict, schema, copies: bool):
    """Create a DataFrame with a third of its rows in one filing.

    That filing repeats a single account if ``copies`` is true and has distinct accounts otherwise.
    """
    row_id = col("id")
    is_hot_key = row_id % 3 == 0
    account = when(is_hot_key, lit(1) if copies else row_id).otherwise(row_id % 10)
    columns = {name: lit(value) for name, value in template.items()} | {
        "cnpj_cia": when(is_hot_key, "hot").otherwise(
            floor(row_id / 10).cast("string")
        ),
        CODE: concat(lit("1.01."), account),
        "denom_cia": sha2(row_id.cast("string"), 256),
    }
    return spark.range(0, NUM_ROWS, numPartitions=16).withColumns(columns).to(schema)


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    pandas_df = df.withColumn("task", spark_partition_id()).toPandas()
    assert len(pandas_df) == NUM_ROWS
    return pandas_df["task"].value_counts(normalize=True).max()


@pytest.mark.parametrize("copies", [False, True], ids=["accounts", "copies"])
def test_skewed_filing_is_distributed_across_partitions(spark, copies):
    raw = union_statements(
        {
            ASSETS: create_skewed_df(
                spark, make_raw_line("1"), RAW_STATEMENT_SCHEMA, copies
            )
        }
    )
    lines = create_skewed_df(spark, make_curated_line("1"), CONSOLIDATED_SCHEMA, copies)
    registry = create_skewed_df(spark, company(), REGISTRY_SCHEMA, copies)
    with changed_settings(spark, SMALL_CLUSTER_CONF):
        assert get_max_partition_share(latest_version(get_exercise_lines(raw))) < 0.15
        assert get_max_partition_share(hierarchy.flag_leaves(lines)) < 0.15
        assert get_max_partition_share(hierarchy.rebuild_parents(lines)) < 0.15
        assert (
            get_max_partition_share(curate_statement(lines, registry, BALANCE_SHEET))
            < 0.15
        )


def test_curation_avoids_windows_python_udfs_and_nested_loop_joins(spark):
    lines = create_df(spark, [make_curated_line("1")], CONSOLIDATED_SCHEMA)
    registry = create_df(spark, [company()], REGISTRY_SCHEMA)
    curated = curate_statement(hierarchy.flag_leaves(lines), registry, BALANCE_SHEET)
    for result in (curated, hierarchy.parent_child_pairs(curated)):
        assert not re.search(
            "Window|Python|Arrow|NestedLoop|Cartesian|collect_",
            get_physical_plan(result),
        )


def test_version_selection_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    scans = re.findall(
        "FileScan.*",
        get_physical_plan(consolidation.version_conflicts(spark, sample_dir)),
    )
    assert len(scans) == 7
    assert all(
        "EqualTo(ordem_exerc,ÚLTIMO)" in scan and "ds_conta" not in scan
        for scan in scans
    )


def test_selection_funnel_scans_registry_once(spark, sample_dir):
    assert (
        get_physical_plan(companies.selection_funnel(spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_load_planning_does_not_read_file_content(spark, sample_dir):
    for query in (ingestion.source_manifest, ingestion.pending_files):
        assert "content" not in get_physical_plan(query(spark, sample_dir))


def test_csv_text_is_parsed_once_after_rebalance(spark, sample_dir):
    after, _, before = get_physical_plan(
        ingestion.csv_scan(spark, sample_dir)
    ).partition("REBALANCE")
    assert (before.count("extract_all(text"), after.count("extract_all(text")) == (0, 1)


def test_account_lookup_pushes_down_filters(spark, tmp_path):
    write_rows(tmp_path / "lines.parquet", [make_curated_line("6.01")], CURATED_SCHEMA)
    result = audits.lookup_filing_accounts(
        spark.read.parquet(str(tmp_path)), "A", "2020-12-31"
    )
    for pushed_filter in (
        "EqualTo(cnpj_cia,A)",
        "EqualTo(dt_refer,2020-12-31)",
        "In(cd_conta",
    ):
        assert pushed_filter in get_physical_plan(result)


def get_shuffle_partitionings(df, column: str) -> list[str]:
    """Return the partitioning of each shuffle whose output includes ``column``."""
    partitionings = []
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in node.output().toString():
            partitionings.append(node.outputPartitioning().toString())
    return partitionings


def test_curation_shuffles_full_rows_twice_and_never_by_account_code_alone(spark):
    lines = materialize(
        create_skewed_df(
            spark, make_curated_line("1"), CONSOLIDATED_SCHEMA, copies=False
        ),
        "lines",
    )
    registry = create_skewed_df(spark, company(), REGISTRY_SCHEMA, copies=False)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffles = get_shuffle_partitionings(
            curate_statement(lines, registry, BALANCE_SHEET), "denom_cia"
        )
    assert len(shuffles) == 2
    assert all("cnpj_cia" in keys or "_salt" in keys for keys in shuffles)


def test_curation_does_not_shuffle_full_rows_with_small_lookups(spark):
    lines = materialize(
        create_skewed_df(
            spark, make_curated_line("1"), CONSOLIDATED_SCHEMA, copies=False
        ),
        "lines",
    )
    registry = create_skewed_df(spark, company(), REGISTRY_SCHEMA, copies=False)
    assert (
        get_shuffle_partitionings(
            curate_statement(lines, registry, BALANCE_SHEET), "denom_cia"
        )
        == []
    )


def test_consolidation_scans_each_raw_table_once(spark, lake, odd_dir, monkeypatch):
    assert (
        get_physical_plan(validate_lines(read_raw_lines(spark, odd_dir))).count(
            "FileScan"
        )
        == 7
    )
    input_files = []
    original_write = Table._write_rows

    def capture_write(table, df, *args):
        input_files.extend(df.inputFiles())
        return original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write_rows", capture_write)
    silver.Curation(ParquetFolder(spark, odd_dir), lake.curated).consolidate()
    assert input_files and not any(odd_dir in file for file in input_files)


def test_archives_are_filtered_by_name_at_scan_and_not_shuffled(spark, sample_dir):
    result = ingestion.csv_scan(spark, sample_dir)
    (scan,) = re.findall("FileScan.*content.*", get_physical_plan(result))
    assert "In(file_name" in scan
    assert get_shuffle_partitionings(result, "content") == []
