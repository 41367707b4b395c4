"""Analyze reported account labels to help maintain the label dictionaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    min_by,
    struct,
    when,
)

from ledgerlake.frames import join_lookup, create_literal_df
from ledgerlake.functions.codes import code_ancestors, code_depth, parent_code
from ledgerlake.functions.text import fold
from ledgerlake.operators.components import find_connected_components
from ledgerlake.operators.profiles import statement_name
from ledgerlake.presets import STATEMENTS, StatementConfig
from ledgerlake.schemas import CODE, COMPANY, IS_LEAF, LABEL, REPORTED_LABEL, STATEMENT
from ledgerlake.sources.scratch import materialize

# Values of st_conta_fixa.
STANDARD_ACCOUNT = "S"
COMPANY_DEFINED_ACCOUNT = "N"


def build_chart_of_accounts(lines: DataFrame) -> DataFrame:
    """Return each observed account code's hierarchy, usage counts and most frequent label."""
    account_key = [STATEMENT, CODE]
    label_counts = lines.groupBy(*account_key, LABEL).agg(
        count("*").alias("lines"), count_if(IS_LEAF).alias("leaves")
    )
    sort_key = when(col(LABEL).isNotNull(), struct(-col("lines"), LABEL))
    usage = label_counts.groupBy(account_key).agg(
        F.sum("lines").alias("line_count"),
        F.sum("leaves").alias("leaf_lines"),
        count(LABEL).alias("label_count"),
        min_by(LABEL, sort_key).alias("usual_label"),
    )
    company_counts = lines.groupBy(account_key).agg(
        count_distinct(COMPANY).alias("companies")
    )
    code = col(CODE)
    return usage.join(company_counts, account_key).select(
        *account_key,
        code_depth(code).alias("depth"),
        parent_code(code).alias("parent_code"),
        code_ancestors(code).alias("ancestors"),
        "line_count",
        "leaf_lines",
        "companies",
        "label_count",
        "usual_label",
    )


def find_dictionary_near_misses(
    lines: DataFrame, statements: Sequence[StatementConfig] = STATEMENTS
) -> DataFrame:
    """Find reported labels that differ from a dictionary entry only in case, accents or spacing.

    Lines are aggregated to distinct labels first, so each label is normalized once.
    """
    entries = create_literal_df(
        lines.sparkSession,
        [
            (
                statement.kind,
                reported,
                canonical,
                [*statement.labels, *statement.labels.values()],
            )
            for statement in statements
            for reported, canonical in statement.labels.items()
        ],
        "statement string, reported string, suggested string, known array<string>",
    )
    labels = lines.groupBy(statement_name(), REPORTED_LABEL).agg(
        count("*").alias("line_count"), count_distinct(COMPANY).alias("companies")
    )
    # Make the join key non-nullable, or Spark infers a null filter and evaluates it on every line.
    normalized_label = coalesce(fold(col(REPORTED_LABEL)), lit(""))
    return (
        labels.withColumn("folded", normalized_label)
        .join(
            entries.withColumn("folded", fold(col("reported"))), ["statement", "folded"]
        )
        .filter(~array_contains("known", col(REPORTED_LABEL)))
        .select("statement", REPORTED_LABEL, "suggested", "line_count", "companies")
    )


def group_label_synonyms(
    lines: DataFrame, min_companies: int = 2, max_length: int = 100
) -> DataFrame:
    """Group labels that share a standard account code, directly or transitively.

    A label is linked to a code only if at least ``min_companies`` use that pair, so one filer's
    error cannot merge two groups. Labels longer than ``max_length`` are ignored as notes.
    """
    is_account_name = (col("st_conta_fixa") == STANDARD_ACCOUNT) & length(
        LABEL
    ).between(1, max_length)
    label_usage = (
        lines.filter(is_account_name)
        .groupBy(STATEMENT, CODE, LABEL)
        .agg(count_distinct(COMPANY).alias("companies"))
    )
    code_labels = materialize(
        label_usage.filter(col("companies") >= min_companies), "label-ties"
    )

    # Link each label to its code's minimum label to connect them without generating every pair.
    min_labels = code_labels.groupBy(STATEMENT, CODE).agg(F.min(LABEL).alias("peer"))
    edges = join_lookup(code_labels, min_labels, [STATEMENT, CODE]).withColumnRenamed(
        LABEL, "node"
    )
    components = find_connected_components(edges, [STATEMENT]).withColumnRenamed(
        "node", LABEL
    )

    grouped = join_lookup(code_labels, components, [STATEMENT, LABEL]).withColumn(
        "group_label", coalesce("root", LABEL)
    )
    group_key = [STATEMENT, "group_label"]
    group_sizes = grouped.groupBy(group_key).agg(
        count_distinct(LABEL).alias("label_count"),
        count_distinct(CODE).alias("code_count"),
    )
    members = grouped.select(STATEMENT, LABEL, "group_label").distinct()
    return join_lookup(members, group_sizes, group_key).select(
        *members.columns, "label_count", "code_count"
    )
