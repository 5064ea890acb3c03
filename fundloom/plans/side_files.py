"""Stage raw price files and manager lists, with an audit record and control totals per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    regexp_extract,
    when,
    zeroifnull,
)

from fundloom.operators.joins import lookup_join
from fundloom.operators.versions import latest_per_key
from fundloom.sinks.publisher import COMPLETE, FAILED, IN_PROGRESS
from fundloom.sinks.tables import VersionedTable
from fundloom.sources.managers import (
    DELIVERY_KEY,
    ENTRY_FIELDS,
    balanced,
    reconcile_deliveries,
    parse_manager_lines,
)
from fundloom.sources.prices import PRICE_LAYOUT, parse_price_lines
from fundloom.sources.text_files import read_lines
from fundloom.workspace import staged

PRICES, MANAGERS = "prices", "managers"

_FILE_KEY = ["feed", *DELIVERY_KEY]
_LINEAGE_COLUMNS = [*_FILE_KEY, "load_no", "line_no"]
_FILE_SCHEMA = "feed string, file_name string, delivered_on date, load_no int"
_SCHEMAS = {
    "audit": (
        "status string, lines_read bigint, rows_staged bigint, quarantined bigint,"
        " first_quarantined bigint, value_total decimal(28,9)"
    ),
    PRICES: (
        "line_no bigint, sa1_code string, sa2_code string, price_day date,"
        " unit_value decimal(12,9), fund_name string, fund_code string"
    ),
    MANAGERS: "line_no bigint, manager_code string, manager_name string, manager_id string",
    "quarantine": "line_no bigint, fault string, line string",
}
_UNBALANCED = "unbalanced_file"


class SideFileStage:
    """Manages the ``prices``, ``managers``, ``quarantine`` and ``audit`` tables under one folder.

    A load's rows become visible only after its files' final audit records are committed, together,
    as the last step. An interrupted load therefore exposes no partial data and is safe to rerun.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._tables = {
            name: VersionedTable(spark, f"{folder}/{name}", f"{_FILE_SCHEMA}, {schema}")
            for name, schema in _SCHEMAS.items()
        }

    def audit(self) -> DataFrame:
        """Return the latest audit record for each file, including its control totals.

        ``status`` is I (in progress), C (complete) or F (failed).
        """
        sequence = 2 * col("load_no") + (col("status") != IN_PROGRESS).cast("int")
        records = self._tables["audit"].read().withColumn("sequence", sequence)
        return latest_per_key(records, _FILE_KEY, "sequence").drop(
            "load_no", "sequence"
        )

    def rows(self, table_name: str) -> DataFrame:
        """Return a table's rows from finished loads, with their source file and line number."""
        finished_loads = self._finished().select("load_no").distinct()
        df = lookup_join(
            self._tables[table_name].read(), finished_loads, ["load_no"], "left_semi"
        )
        return df.drop("load_no")

    def load(self, folder: str) -> None:
        """Stage the files ``<folder>/<feed>/<yyyy-MM-dd>/<name>`` that have not been loaded yet.

        Valid price lines are staged. A manager file's entries are staged only if they reconcile
        with its header and trailer; otherwise the whole file fails. Rejected lines are quarantined.
        """
        audit = self._tables["audit"]
        load_no = (audit.read().agg(F.max("load_no")).first()[0] or 0) + 1
        feed = regexp_extract("file_path", f"/({PRICES}|{MANAGERS})/[^/]+/[^/]+$", 1)
        # Safe to collect: one name per file, like the file listing that any folder scan requires.
        loaded_files = [
            name
            for (name,) in self._finished()
            .select(_qualified_file_name("feed"))
            .collect()
        ]
        lines = read_lines(
            self._spark, folder, ~_qualified_file_name(feed).isin(loaded_files)
        )
        lines = lines.withColumns({"feed": feed, "load_no": lit(load_no)})
        with staged(_validate_lines(lines)) as validated_df:
            if validated_df.isEmpty():
                return
            grouped_by_file = validated_df.groupBy(*_FILE_KEY, "load_no")
            audit.append(grouped_by_file.agg(lit(IN_PROGRESS).alias("status")))
            for name, fields in ((PRICES, PRICE_LAYOUT), (MANAGERS, ENTRY_FIELDS)):
                accepted_df = validated_df.filter(col("stages") & (col("feed") == name))
                self._tables[name].append(
                    accepted_df.select(*_LINEAGE_COLUMNS, *fields)
                )
            is_invalid = col("fault").isNotNull()
            rejected_df = validated_df.filter(is_invalid).select(
                *_LINEAGE_COLUMNS, "fault", "line"
            )
            self._tables["quarantine"].append(rejected_df)
            is_unbalanced = bool_or(col("fault") == _UNBALANCED)
            value_total = when(col("feed") == PRICES, zeroifnull(F.sum("unit_value")))
            audit.append(
                grouped_by_file.agg(
                    when(is_unbalanced, FAILED).otherwise(COMPLETE).alias("status"),
                    count("*").alias("lines_read"),
                    count_if("stages").alias("rows_staged"),
                    count_if(is_invalid).alias("quarantined"),
                    F.min(when(is_invalid, col("line_no"))).alias("first_quarantined"),
                    value_total.cast("decimal(28,9)").alias("value_total"),
                )
            )

    def _finished(self) -> DataFrame:
        return self._tables["audit"].read().filter(col("status") != IN_PROGRESS)


def _qualified_file_name(feed: Column | str) -> Column:
    return concat_ws("/", feed, col("delivered_on").cast("string"), "file_name")


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed fields, adding a ``stages`` flag and any ``fault`` (reject reason)."""
    prices = parse_price_lines(lines.filter(col("feed") == PRICES))
    managers = parse_manager_lines(lines.filter(col("feed") == MANAGERS))
    is_header_or_trailer = col("line_id").isin(
        col("first_line_id"), col("last_line_id")
    )
    fault = when(col("first_line_id").isNull(), _UNBALANCED).when(
        ~is_header_or_trailer & col("manager_code").isNull(), "no_entry"
    )
    managers = (
        lookup_join(managers, balanced(reconcile_deliveries(managers)), DELIVERY_KEY)
        .withColumns({"fault": fault, "stages": fault.isNull() & ~is_header_or_trailer})
        .drop("first_line_id", "last_line_id", "has_three_fields")
    )
    prices = prices.withColumn("stages", col("fault").isNull())
    validated_df = prices.unionByName(managers, allowMissingColumns=True).drop(
        "file_path", "line_id"
    )
    return validated_df.withColumn("line", when(col("fault").isNotNull(), col("line")))
