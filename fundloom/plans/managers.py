"""Jobs that load and compare each desk's roster of portfolio managers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    lower,
    struct,
    trim,
    when,
)

from fundloom.operators.components import find_connected_components
from fundloom.operators.joins import lookup_join
from fundloom.operators.versions import latest_per_key
from fundloom.sinks.tables import write_table
from fundloom.sources.managers import (
    DELIVERY_KEY,
    ENTRY_FIELDS,
    balanced,
    reconcile_deliveries,
    extract_entries,
    parse_manager_lines,
    build_rosters,
)
from fundloom.sources.tables import read_table
from fundloom.workspace import output_folder, stage


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_manager_lines(read_table(spark, data_dir, "manager_lines"))


def manager_trailer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and the trailer line count of every delivered manager file."""
    return reconcile_deliveries(_read_lines(spark, data_dir)).drop(
        "first_line_id", "last_line_id"
    )


def manager_lookup_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each desk's current roster from its latest delivery that reconciles with its trailer.

    All lines of unbalanced deliveries, and unparseable lines of balanced ones, are quarantined.
    """
    folder = output_folder(spark, "manager_lookup_load", output_dir)
    lines = _read_lines(spark, data_dir)
    deliveries = write_table(reconcile_deliveries(lines), f"{folder}/deliveries")

    unparseable = col("manager_code").isNull() & (col("line_id") < col("last_line_id"))
    reason = when(col("status") != "balanced", col("status")).when(
        unparseable, "unreadable"
    )
    validated_lines = lookup_join(lines, deliveries, DELIVERY_KEY, "inner").select(
        *DELIVERY_KEY, "line_id", "line", reason.alias("reason")
    )
    write_table(validated_lines.dropna(subset="reason"), f"{folder}/quarantine")

    latest = latest_per_key(balanced(deliveries), ["file_name"], "delivered_on")
    lookup = build_rosters(lines, latest).select(
        "file_name", *ENTRY_FIELDS, "delivered_on"
    )
    return write_table(lookup, f"{folder}/managers")


def manager_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return managers added, removed or changed between a roster's consecutive balanced deliveries.

    In both windows, a partition holds at most one row per calendar day.
    """
    lines = _read_lines(spark, data_dir)
    roster_window = Window.partitionBy("file_name").orderBy("delivered_on")
    deliveries = balanced(reconcile_deliveries(lines)).withColumns(
        {
            "previous_on": lag("delivered_on").over(roster_window),
            "next_on": lead("delivered_on").over(roster_window),
        }
    )

    manager_window = Window.partitionBy("file_name", "manager_code").orderBy(
        "delivered_on"
    )
    entry = struct("manager_name", "manager_id")
    in_previous = lag("delivered_on").over(manager_window) == col("previous_on")
    in_next = lead("delivered_on").over(manager_window).eqNullSafe(col("next_on"))
    compared = build_rosters(lines, deliveries).withColumns(
        {"before": when(in_previous, lag(entry).over(manager_window)), "stays": in_next}
    )

    old_entry = col("before")
    null_entry = when(lit(False), entry)
    change_type = when(old_entry.isNull(), "added").otherwise("changed")
    changes = array(
        when(
            ~entry.eqNullSafe(old_entry),
            _build_change_struct("delivered_on", change_type, old_entry, entry),
        ),
        when(
            ~col("stays"),
            _build_change_struct("next_on", lit("removed"), entry, null_entry),
        ),
    )
    return compared.select("file_name", inline(array_compact(changes)))


def _build_change_struct(
    date_col: str, change_type: Column, old: Column, new: Column
) -> Column:
    return struct(
        col(date_col).alias("delivered_on"),
        "manager_code",
        change_type.alias("change"),
        old["manager_name"].alias("old_name"),
        old["manager_id"].alias("old_id"),
        new["manager_name"].alias("new_name"),
        new["manager_id"].alias("new_id"),
    )


def manager_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes that belong to one manager across name changes, code changes and desks.

    Codes are linked if they share an id within a roster or a name in any roster. Each group is a
    connected component of those links.
    """
    lines = _read_lines(spark, data_dir)
    member = struct("file_name", "manager_code")
    match_keys = array(
        struct(col("file_name").alias("scope"), col("manager_id").alias("value")),
        struct(lit(None).alias("scope"), lower(trim("manager_name")).alias("value")),
    )
    member_keys = stage(
        extract_entries(lines, balanced(reconcile_deliveries(lines)))
        .select(member.alias("member"), explode(match_keys).alias("mark"))
        .distinct()
    )

    # Link members to the smallest member sharing their match key: one edge each, not all pairs.
    non_empty_keys = member_keys.filter(col("mark.value") != "")
    hubs = non_empty_keys.groupBy("mark").agg(F.min("member").alias("hub"))
    edges = lookup_join(non_empty_keys, hubs, ["mark"], "inner").select("member", "hub")
    roots = find_connected_components(edges).withColumnRenamed("node", "member")

    members = member_keys.select("member").distinct().join(roots, "member", "left")
    grouped = members.withColumn("root", coalesce("root", "member"))
    non_root_counts = roots.groupBy("root").agg(count("*").alias("followers"))
    return lookup_join(grouped, non_root_counts, ["root"]).select(
        "member.*",
        col("root.file_name").alias("group_file"),
        col("root.manager_code").alias("group_code"),
        (coalesce("followers", lit(0)) + 1).alias("group_size"),
    )
