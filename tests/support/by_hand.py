"""Row-by-row reference implementation for loading and parsing the input tables in plain Python."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from functools import cached_property
from types import SimpleNamespace
from xml.etree import ElementTree

import pyarrow.parquet as pq

from tests.support.event_xml import LIST_PATHS, FIELD_PATHS

WHITESPACE = " \t\r\n"
END_TAG = "</CommissionableEvent>"
DATE_TAGS = (
    "ProcessedDate EffectiveDate ReversalDate PolicyEffDate TimeStamp MatureExpiryDate IssueDate"
).split()
REQUIRED_CODED_TAGS = (
    "IssueState LOB Status Qualified QualifiedCode PaymentMode TrxTypeID LastPolicyStatus"
).split()
CODED_LIST_FIELDS = {
    "RoleType": "roles",
    "AddressState": "roles",
    "Fund": "funds",
    "DestinationType": "payees",
    "FundType": "results",
}
CODED = [
    *REQUIRED_CODED_TAGS,
    "ReplacementType",
    "PaymentType",
    "RequestType",
    *CODED_LIST_FIELDS,
]
REQUIRED_TEXT_FIELDS = (
    "TrxNum PolicyNumber PlanCode IssueAge ModalPrem PolicyYear AmtProcessed NetAmtApplied"
    " MVAAmount OverShortPayment TotalFederalWithholding TotalStateWithholding CumPremium"
).split()

# Date format names mapped to their strptime patterns.
DATE_FORMATS = {
    "digits": ["%Y%m%d"],
    "slash_long": ["%m/%d/%Y"],
    "slash_short": ["%m/%d/%y"],
    "iso_day": ["%Y-%m-%d"],
    "iso_time": ["%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M:%S.%f"],
    "iso_zoned": ["%Y-%m-%dT%H:%M:%S%z", "%Y-%m-%dT%H:%M:%S.%f%z"],
}


def shape_and_day(text):
    if not text:
        return ("missing" if text is None else "empty"), None
    if text.startswith("1900"):
        return "no_date", None
    normalized = text[:26] if len(text) == 27 else text
    matches = (
        (format_name, parsed.date())
        for format_name, patterns in DATE_FORMATS.items()
        for pattern in patterns
        if (parsed := _parse_datetime(normalized, pattern))
    )
    return next(matches, ("unreadable", None))


def _parse_datetime(text, pattern):
    try:
        return datetime.strptime(text, pattern) if text.isascii() else None
    except ValueError:
        return None


def parse_strict_date(text):
    parsed = re.fullmatch("[0-9]{8}", text) and _parse_datetime(text, "%Y%m%d")
    return parsed.date() if parsed else None


def money(text):
    match = re.fullmatch(r"[+-]?[0-9]{1,12}(\.[0-9]{1,2})?", text or "")
    return Decimal(text) if match else None


def whole(text, max_digits):
    return int(text) if re.fullmatch(f"[0-9]{{1,{max_digits}}}", text or "") else None


def number(text):
    match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN", text or ""
    )
    return float(text) if match else None


def add(amounts):
    return sum((amount for amount in amounts if amount is not None), Decimal(0))


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def truncate_to_month(day: date) -> date:
    return day.replace(day=1)


def parse_xml_root(xml):
    try:
        return ElementTree.fromstring(xml or "")
    except ElementTree.ParseError:
        return None


def find_framing_error(content):
    """Return the framing error code, or None if the extract's root element opens and closes."""
    if not (content or "").strip(WHITESPACE):
        return "empty"
    body = re.sub(r"(?s)\A\ufeff|<\?.*?\?>|<!--.*?-->", "", content).strip(WHITESPACE)
    if not re.match(r"<CommissionExtract[\s/>]", body):
        return "foreign"
    return (
        None
        if body.endswith("</CommissionExtract>") or body[18:] == "/>"
        else "cut_off"
    )


def parse_records(content):
    records, position = [], 0
    start_tag = re.compile(r"<CommissionableEvent(\s[^>]*)?(?<!/)>")
    while start := start_tag.search(content or "", position):
        end = content.find(END_TAG, start.end())
        position = len(content) if end < 0 else end + len(END_TAG)
        records.append(
            Event(content[start.start() : position], record_no=len(records) + 1)
        )
    return records


class Node:
    """Field accessors for the XML element of an event or one of its list items."""

    def __init__(self, element):
        self.element = element

    def find(self, path):
        element = self.element
        for tag in path:
            matches = [] if element is None else element.findall(tag)
            element = matches[-1] if matches else None
        return element

    def has(self, tag):
        return self.find(FIELD_PATHS[tag]) is not None

    def code(self, tag):
        return self.find(FIELD_PATHS[tag]).get("code") if self.has(tag) else None

    def text(self, tag):
        leaf = self.find(FIELD_PATHS[tag])
        if leaf is None:
            return None
        text = "".join([leaf.text or "", *(child.tail or "" for child in leaf)]).strip(
            WHITESPACE
        )
        return (
            None if tag in CODED and (not text or "code" not in leaf.attrib) else text
        )

    def amount(self, tag):
        return money(self.text(tag))

    def day(self, tag):
        return shape_and_day(self.text(tag))[1]

    @property
    def fund_number(self):
        return (self.code("Fund") or "").rjust(8, "0")


EMPTY_NODE = Node(None)


class Event(Node):
    """A parsed event payload, with the other columns of its row exposed as attributes."""

    def __init__(self, payload, **columns):
        root = parse_xml_root(payload)
        self.well_formed = root is not None and root.tag == "CommissionableEvent"
        super().__init__(root if self.well_formed else None)
        vars(self).update(columns, payload=payload)
        self.trx, self.policy = self.text("TrxNum"), self.text("PolicyNumber")
        self.trx_code, self.gross = self.code("TrxTypeID"), self.amount("AmtProcessed")
        self.processed, self.effective = self.day("ProcessedDate"), self.day(
            "EffectiveDate"
        )
        self.is_reversal = self.day("ReversalDate") is not None
        self.funds, self.results = self.items("funds"), self.items("results")
        self.first_cash = (self.items("cash") or [EMPTY_NODE])[0]

    def items(self, name):
        *parent_path, tag = LIST_PATHS[name].split("/")
        parent = self.find(parent_path)
        return [] if parent is None else [Node(item) for item in parent.findall(tag)]

    def result_at(self, position):
        same_shape = (len(self.funds) == 1) == (len(self.results) == 1)
        return (
            self.results[position]
            if same_shape and position < len(self.results)
            else EMPTY_NODE
        )

    def date_text(self, tag):
        format_name, parsed_date = shape_and_day(self.text(tag))
        return (
            "00000000"
            if format_name == "no_date"
            else parsed_date and parsed_date.isoformat().replace("-", "")
        )

    @property
    def reclassified(self):
        field_values = [
            self.text(tag) for tag in ("PaymentType", "Qualified", "RequestType")
        ]
        match [self.trx_code, *field_values]:
            case ["PP", "New Money", "True", _]:
                return "PP - TRUE - NEW MONEY", "Premium - True - New Money"
            case ["SYWD", _, _, "RMD"]:
                return "SYWD-RDM", "SYWD-RDM"
        return self.trx_code, self.text("TrxTypeID")

    @property
    def owner(self):
        for position, role in enumerate(self.items("roles")):
            if role.text("RoleType") is None:
                break
            if role.text("RoleType").lower() == "owner":
                return position, role
        return None, EMPTY_NODE

    @cached_property
    def faults(self):
        required_tags = [
            *REQUIRED_TEXT_FIELDS,
            *REQUIRED_CODED_TAGS,
            *DATE_TAGS,
            "CumInterest",
        ]
        errors = {tag: "bad_date" for tag in DATE_TAGS if self.date_text(tag) is None}
        if number(self.text("CumInterest")) is None:
            errors["CumInterest"] = "bad_number"
        if self.first_cash.text("CommissionWithheld") is None:
            errors["CommissionWithheld"] = "missing"
        return errors | {
            tag: "missing" for tag in required_tags if self.text(tag) is None
        }

    def outcome(self, allowed_codes):
        conditions = {
            "malformed": not self.well_formed,
            "no_code": self.trx_code is None,
            "skipped": self.trx_code not in allowed_codes,
            "no_funds": not self.funds,
            "incomplete": bool(self.faults),
        }
        return next((status for status, is_met in conditions.items() if is_met), "kept")


def parse_csv_line(line):
    """Parse a CSV line into fields, returning an empty list for None or an unclosed quote.

    An unclosed quote is detected when it consumes the sentinel line that follows.
    """
    rows = list(csv.reader([line, "next"])) if line is not None else []
    return rows[0] if len(rows) == 2 else []


class Tables:
    """Reader for the Parquet input tables in a directory."""

    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        sorted_rows = table.sort_by(table.column_names[0]).to_pylist()
        return [SimpleNamespace(**row) for row in sorted_rows]

    def codes_of(self, source_system):
        rows = self.rows("fin_trans_val")
        return {row.fin_trans_cd for row in rows if row.src_sys == source_system} - {
            None
        }

    @cached_property
    def codes(self):
        return self.codes_of("ANU")

    @cached_property
    def deliveries(self):
        return [Event(**vars(row)) for row in self.rows("commission_events")]

    @cached_property
    def events(self):
        return [event for event in self.deliveries if event.well_formed]

    @cached_property
    def listed(self):
        return [event for event in self.events if event.trx_code in self.codes]

    @cached_property
    def kept(self):
        return [event for event in self.listed if event.outcome(self.codes) == "kept"]

    @cached_property
    def latest(self):
        latest_events = {
            event.trx: event for event in self.events if event.trx
        }.values()
        return sorted(latest_events, key=lambda event: event.event_id)

    @cached_property
    def transactions(self):
        return [event for event in self.latest if event.trx_code in self.codes]

    @cached_property
    def files(self):
        files = self.rows("landing_files")
        first_file_ids = {}
        for file in files:
            name_match = re.match("[A-Za-z]*_([0-9]{8})", file.file_name)
            file.batch_date = name_match and name_match[1]
            file.records = parse_records(file.file_content)
            file.root = parse_xml_root(file.file_content)
            error = find_framing_error(file.file_content) if name_match else "stray"
            first_id = first_file_ids.setdefault(
                (file.batch_date, file.file_content), file.file_id
            )
            file.copy_of = None if error or first_id == file.file_id else first_id
            file.status = error or ("accepted" if file.copy_of is None else "resent")
        return files

    def picked(self, batch_date):
        candidates = [
            file for file in self.files if batch_date and file.batch_date == batch_date
        ]
        return min(
            candidates, key=lambda file: (file.file_name, -file.file_id), default=None
        )
