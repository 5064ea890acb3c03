"""Test the legacy output for each known defect and against a row-by-row reference implementation."""

from __future__ import annotations

import csv

from fundloom.legacy import parallel_run
from tests.support.by_hand import EMPTY_NODE, Tables
from tests.support.compare import assert_rows_equal
from tests.support.event_xml import (
    FIELD_PATHS,
    document,
    event,
    fund,
    result,
    make_role,
)
from tests.support.extract_by_hand import (
    NAMES,
    TEXT_COLUMNS,
    build_extract_rows,
    render_extract_file,
    files_in,
    format_csv_line,
    parts_of,
)
from tests.support.odd_tables import NOON, write_tables

NONE_LITERAL_FIELDS = (
    "Amount GainLoss IndexFee FundBalance GrossSurrValue SurrenderCharge".split()
)


def iter_copied_fields(event, position):
    nodes = parts_of(event, position)
    for section, columns_by_tag in TEXT_COLUMNS.items():
        for tag, columns in columns_by_tag.items():
            yield from ((column, nodes[section], tag) for column in columns.split())


def find_multi_fund_defects(event, position):
    if len(event.funds) == 1:
        return {}
    defects = {
        "PROC_YRMO": "",
        "POLICY_ISS_DT": "2023122",
        "ISS_AGE": event.text("IssueAge"),
    }
    for column, node, tag in iter_copied_fields(event, position):
        if tag in NONE_LITERAL_FIELDS and node.text(tag) == "":
            defects[column] = "None"
    return defects


def get_stringified_dicts(event, position):
    return {
        column: str(
            {
                "@currency": node.find(FIELD_PATHS[tag]).get("currency"),
                "#text": node.text(tag),
            }
        )
        for column, node, tag in iter_copied_fields(event, position)
        if node is not EMPTY_NODE
        and node.has(tag)
        and "currency" in node.find(FIELD_PATHS[tag]).attrib
    }


def test_extract_differences_match_multi_fund_defects(run, tables):
    expected = [
        (event.event_id, position, column, legacy_value, row[column])
        for event, position, row in build_extract_rows(tables.events, tables.codes)
        for column, legacy_value in find_multi_fund_defects(event, position).items()
        if legacy_value != row[column]
    ]
    assert_rows_equal(run(parallel_run.legacy_extract_differences), expected)


def build_legacy_output(file, codes):
    """Return the legacy columns and rows for a landing file, with no rows if it produces no output."""
    is_extract = file.root is not None and file.root.tag == "CommissionExtract"
    if not is_extract or len(file.root.findall("CommissionableEvent")) < 2:
        return [], []
    rows = []
    for e, position, row in build_extract_rows(file.records, codes):
        row |= find_multi_fund_defects(e, position) | get_stringified_dicts(e, position)
        row["RESDNT_ST"] = e.owner[1].code("AddressState")
        row["RESDNT_ST_DESC"] = e.owner[1].text("AddressState")
        rows.append(row)
    columns = [column for column in NAMES if rows and rows[0][column] is not None]
    matches_header = all(
        row[column] is None for row in rows for column in set(NAMES) - set(columns)
    )
    return columns, rows if matches_header else []


def assert_legacy_files(spark, tables, folder):
    expected_lines, expected_files = [], {}
    for file in tables.files:
        columns, rows = build_legacy_output(file, tables.codes)
        if rows and file.batch_date:
            file_name = f"TRX_EXTMD_{file.batch_date}.txt"
            if file is tables.picked(file.batch_date):
                expected_files[file_name] = render_extract_file(rows, columns)
            csv_lines = [
                format_csv_line(columns),
                *(format_csv_line(map(row.get, columns)) for row in rows),
            ]
            expected_lines += [
                (file.file_id, file_name, line_no, line)
                for line_no, line in enumerate(csv_lines)
            ]
    assert_rows_equal(
        parallel_run.legacy_identical_extract(spark, tables.folder, str(folder)),
        expected_lines,
    )
    assert files_in(folder) == expected_files
    return sorted({file_id for file_id, *_ in expected_lines})


def test_supplied_files_match_legacy_output_byte_for_byte(spark, supplied, tmp_path):
    assert assert_legacy_files(spark, supplied("sf0.01"), tmp_path)


def write_landing_files(folder, documents):
    files = [
        (i, f"Events_{20240101 + i}.xml", NOON, content)
        for i, content in enumerate(documents)
    ]
    return write_tables(folder, landing_files=files)


def test_legacy_extract_drops_entire_files_or_columns(spark, tmp_path):
    complete = event()
    no_owner = event(roles=[])
    no_state_text = event(roles=[make_role(state=("ZL", ""))])
    two_funds = event(
        TrxNum="2980", funds=[fund(amount=""), fund()], results=[result("")] * 2
    )
    accepted_docs = [
        document(
            complete,
            no_owner,
            no_state_text,
            two_funds,
            event(TrxNum="2980", FundBalance=""),
        ),
        document(no_state_text, no_owner),
        document(no_owner, no_owner),
        document(complete, "<CommissionableEvent/>"),
    ]
    dropped_docs = [
        document(complete),
        document(no_owner, complete),
        document(no_state_text, complete),
        document(complete, complete, event(PlanCode="A & B")),
        document(complete, complete, root="CommissionArchive"),
        None,
    ]
    tables = Tables(write_landing_files(tmp_path, accepted_docs + dropped_docs))
    assert assert_legacy_files(spark, tables, tmp_path / "output") == [0, 1, 2, 3]


def test_irregular_elements_reproduce_legacy_parsing_defects(spark, tmp_path):
    replacements = {
        "attribute": ("<AmtProcessed>", '<AmtProcessed currency="it\'s">'),
        "child": ("0932</PlanCode>", "<Old>1</Old><Old/></PlanCode>"),
        "twice": ("</IssueAge>", "</IssueAge><IssueAge>48</IssueAge>"),
        "lone allocation": ("<FundAllocationDtl>", '<FundAllocationDtl id="1">'),
        "coded twice": ("</Status>", '</Status><Status code="A">Active</Status>'),
        "date attribute": ("<IssueDate>", '<IssueDate zone="EST">'),
    }
    events = [
        event(TrxNum=name).replace(*replacement)
        for name, replacement in replacements.items()
    ]
    folder = write_landing_files(
        tmp_path, [document(*events, event(TrxNum="empty allocation", funds=[{}]))]
    )
    lines = (
        parallel_run.legacy_identical_extract(spark, folder)
        .orderBy("line_no")
        .collect()
    )
    columns = [
        "TRANS_SEQ_NUM",
        "GROS_AMT",
        "PLAN_CODE",
        "ISS_AGE",
        "FUND_NUMBER",
        "PROC_YRMO",
    ]
    rows = csv.DictReader([row.line for row in lines], delimiter="|")
    stringified_dict = """{'@currency': "it's", '#text': '100.00'}"""
    assert [[row[column] for column in columns] for row in rows] == [
        ["attribute", stringified_dict, "0932", "47", "00000007", "2024"],
        ["child", "100.00", "{'Old': ['1', None]}", "47", "00000007", "2024"],
        ["twice", "100.00", "0932", "['47', '48']", "00000007", "2024"],
        *[["lone allocation", "100.00", "0932", "47", "00000000", ""]] * 2,
    ]
