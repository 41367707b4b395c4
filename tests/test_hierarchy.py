"""Tests for the account hierarchy using hand-computed cases, invariants and a recursive reference."""

from collections import defaultdict
from pathlib import Path

import pytest

from ledgerlake.operators.hierarchy import (
    flag_leaves,
    parent_child_pairs,
    rebuild_bottom_up,
    rebuild_parents,
)
from ledgerlake.presets import BALANCE_SHEET
from ledgerlake.queries.inputs import materialize_account_lines
from ledgerlake.queries.statements import rebuild_parents_bottom_up
from ledgerlake.schemas import AMOUNT, CODE, COMPANY, REBUILT
from tests.support import (
    assert_same_rows,
    create_df,
    make_curated_line,
    make_company_lines,
    collect_as_dict,
    rows,
    run_sql,
)

FILINGS = {
    "A": {"1.01": 100, "1.01.01": 60, "1.01.02": 30},
    "B": {"1.01": 50, "1.01.01": 50},
    "C": {"1.01": 70},
    "D": {"1.01": 100, "1.01.01": 40, "1.01.02": 60, "1.01.02.01": 60},
}


def test_flag_leaves_matches_whole_code_segments_within_same_filing(spark):
    lines = [
        make_curated_line("1"),
        make_curated_line("1.01.01"),
        make_curated_line("10"),
        make_curated_line("2"),
        make_curated_line("2.01", versao="2"),
    ]
    flags = collect_as_dict(flag_leaves(create_df(spark, lines)), CODE, "is_leaf")
    assert [code for code, is_leaf in flags.items() if not is_leaf] == ["1"]


@pytest.mark.parametrize(
    "mode, expected",
    [
        (
            "per_filing",
            [("A", 90, True), ("B", 50, False), ("C", 70, False), ("D", 100, False)],
        ),
        (
            "table_wide",
            [("A", 90, True), ("B", 50, True), ("C", None, True), ("D", 40, True)],
        ),
    ],
)
def test_rebuild_parents_per_filing_and_table_wide(spark, mode, expected):
    lines = make_company_lines(FILINGS)
    rebuilt_df = rebuild_parents(flag_leaves(create_df(spark, lines)), mode)
    assert (
        rows(rebuilt_df.filter("cd_conta = '1.01'"), COMPANY, AMOUNT, REBUILT)
        == expected
    )


def test_second_rebuild_finds_no_parents_to_repair(spark, odd_dir):
    rebuilt_df = rebuild_parents(
        materialize_account_lines(spark, odd_dir, BALANCE_SHEET)
    )
    assert set(rows(rebuilt_df.filter(REBUILT), "is_leaf")) == {(False,)}
    assert rebuild_parents(rebuilt_df).filter(REBUILT).isEmpty()


def test_duplicate_parent_doubles_child_sum(spark):
    children = [
        make_curated_line("3.04.01", 1),
        make_curated_line("3.04.1.2", 2),
        make_curated_line("3.04.1", 9),
        make_curated_line("3.04.001", 9),
    ]
    pairs_df = parent_child_pairs(
        create_df(
            spark,
            [make_curated_line("3.04", 3), make_curated_line("3.04", 3), *children],
        )
    )
    assert rows(pairs_df, CODE, "vl_pai", "soma_filhos") == [("3.04", 3, 6)]


def repair_recursively(lines) -> list[tuple]:
    filings = defaultdict(lambda: defaultdict(list))
    for *filing, code, amount in lines:
        filings[tuple(filing)][code] += [] if amount is None else [amount]
    result = []

    def repair_subtree(filing, prefix) -> list:
        descendants = [code for code in filings[filing] if code.startswith(prefix)]
        repaired_amounts = []
        for code in descendants:
            if any(code.startswith(f"{other}.") for other in descendants):
                continue
            reported = max(filings[filing][code], default=None)
            child_amounts = repair_subtree(filing, f"{code}.")
            total = sum(amount or 0 for amount in child_amounts)
            is_rebuilt = bool(child_amounts) and (
                reported is None or abs(reported - total) > 1
            )
            repaired_amounts.append(total if is_rebuilt else reported)
            result.append(
                (
                    *filing,
                    code,
                    len(child_amounts),
                    reported,
                    repaired_amounts[-1],
                    is_rebuilt,
                )
            )
        return repaired_amounts

    for filing in filings:
        repair_subtree(filing, "")
    return result


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_bottom_up_rebuild_matches_recursive_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = [row[:5] for row in run_sql("rebuild_parents", data_dir)[1]]
    assert_same_rows(
        rebuild_parents_bottom_up(spark, data_dir), repair_recursively(lines)
    )


def test_bottom_up_rebuild_propagates_tolerated_differences_in_deep_hierarchy(spark):
    amounts = [0, 12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1]
    lines = [
        make_curated_line("1" + ".01" * depth, amount)
        for depth, amount in enumerate(amounts)
    ]
    repaired_rows = rows(rebuild_bottom_up(create_df(spark, lines)), CODE, "repaired")
    assert [amount for _, amount in repaired_rows] == [12, *amounts[1:]]


def test_bottom_up_rebuild_uses_single_pass_regardless_of_depth(spark):
    def count_passes(depth):
        chain_df = create_df(
            spark, [make_curated_line("1" + ".01" * level) for level in range(depth)]
        )
        return len(
            {Path(file).parent for file in rebuild_bottom_up(chain_df).inputFiles()}
        )

    assert count_passes(3) == count_passes(300) == 1


def test_bottom_up_rebuild_handles_empty_input(spark):
    assert rebuild_bottom_up(create_df(spark, [])).isEmpty()
