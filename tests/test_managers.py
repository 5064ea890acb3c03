"""Test manager roster jobs against row-by-row reference implementations."""

from __future__ import annotations

from collections import defaultdict

from fundloom.plans import managers
from fundloom.sources.managers import reconcile_deliveries, parse_manager_lines
from fundloom.sources.tables import read_table
from tests.support.by_hand import parse_csv_line, group_by, whole
from tests.support.compare import assert_rows_equal


class Delivery:
    def __init__(self, key, rows):
        self.file, self.day = key
        self.rows = rows
        fields = [parse_csv_line(row.line) for row in rows]
        has_header = rows[0].line == "OPNCd,PrsnNm,PrtfMgrIdCd"
        has_trailer = len(fields[-1]) == 3 and fields[-1][1] == self.file
        body = list(zip(rows, fields))[has_header : len(rows) - has_trailer]
        self.entries = [entry for _, entry in body if len(entry) == 3 and entry[0]]
        self.unreadable = [row for row, entry in body if entry not in self.entries]
        self.roster = {
            code: (name or None, manager_id or None)
            for code, name, manager_id in self.entries
        }
        self.stated = whole(fields[-1][2], 9) if has_trailer else None
        self.difference = None if self.stated is None else len(rows) - 1 - self.stated
        errors = {
            "no_trailer": not has_trailer,
            "no_header": not has_header,
            "bad_count": self.stated is None,
            "mismatch": self.difference != 0,
        }
        self.status = next(
            (name for name, failed in errors.items() if failed), "balanced"
        )


def deliveries(tables):
    groups = group_by(
        tables.rows("manager_lines"), lambda row: (row.file_name, row.delivered_on)
    )
    return [Delivery(key, groups[key]) for key in sorted(groups)]


def balanced(tables):
    return [
        delivery for delivery in deliveries(tables) if delivery.status == "balanced"
    ]


def test_deliveries_are_reconciled_against_trailer_counts(run, tables):
    expected = [
        (d.file, d.day, len(d.rows), len(d.entries), d.stated, d.difference, d.status)
        for d in deliveries(tables)
    ]
    assert_rows_equal(run(managers.manager_trailer_reconcile), expected)


def test_trailer_count_can_exclude_header(spark, odd):
    lines_df = parse_manager_lines(read_table(spark, odd.folder, "manager_lines"))
    balanced_df = reconcile_deliveries(lines_df, count_includes_header=False).filter(
        "status = 'balanced'"
    )
    expected = [(d.file, d.day) for d in deliveries(odd) if d.difference == 1]
    assert expected
    assert_rows_equal(balanced_df.select("file_name", "delivered_on"), expected)


def test_latest_balanced_delivery_is_loaded(spark, run, tables, tmp_path):
    expected = [
        (file, code, *entry, delivery.day)
        for file, delivery in {d.file: d for d in balanced(tables)}.items()
        for code, entry in delivery.roster.items()
    ]
    assert_rows_equal(run(managers.manager_lookup_load, tmp_path), expected)
    expected_quarantine = [
        (row.line_id, row.line, "unreadable" if d.status == "balanced" else d.status)
        for d in deliveries(tables)
        for row in (d.unreadable if d.status == "balanced" else d.rows)
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows_equal(
        quarantine_df.select("line_id", "line", "reason"), expected_quarantine
    )


def test_changes_are_detected_between_consecutive_rosters(run, tables):
    expected, previous_rosters = [], defaultdict(dict)
    for delivery in balanced(tables):
        old = previous_rosters[delivery.file]
        new = delivery.roster
        for code in {*old, *new}:
            change_type = (
                "added" if code not in old else "changed" if code in new else "removed"
            )
            old_and_new_values = *old.get(code, (None, None)), *new.get(
                code, (None, None)
            )
            if old.get(code) != new.get(code):
                expected.append(
                    (
                        delivery.file,
                        delivery.day,
                        code,
                        change_type,
                        *old_and_new_values,
                    )
                )
        previous_rosters[delivery.file] = new
    assert_rows_equal(run(managers.manager_roster_changes), expected)


def test_identity_groups_link_shared_ids_and_names_transitively(run, tables):
    groups, first_member_by_key = {}, {}
    for delivery in balanced(tables):
        for code, name, manager_id in delivery.entries:
            member = delivery.file, code
            groups.setdefault(member, {member})
            for match_key in (delivery.file, manager_id), (
                None,
                name.strip(" ").lower(),
            ):
                if match_key[1]:
                    merged = (
                        groups[member]
                        | groups[first_member_by_key.setdefault(match_key, member)]
                    )
                    groups.update(dict.fromkeys(merged, merged))
    expected = [(*member, *min(group), len(group)) for member, group in groups.items()]
    assert_rows_equal(run(managers.manager_identity_groups), expected)
