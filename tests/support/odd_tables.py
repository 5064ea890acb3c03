"""Small input tables that cover many edge cases.

All data is synthetic, and much of it is deliberately corrupted.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.by_hand import (
    DATE_TAGS,
    END_TAG,
    REQUIRED_CODED_TAGS,
    REQUIRED_TEXT_FIELDS,
)
from tests.support.event_xml import document, event, fund, payee, result, make_role

_ID = pa.int64()
_TEXT = pa.string()
_DAY = pa.date32()
_MOMENT = pa.timestamp("us")
TABLE_SCHEMAS = {
    "commission_events": dict(
        event_id=_ID, batch_date=_DAY, received_at=_MOMENT, payload=_TEXT
    ),
    "landing_files": dict(
        file_id=_ID, file_name=_TEXT, landed_at=_MOMENT, file_content=_TEXT
    ),
    "fin_trans_val": dict(fin_trans_cd=_TEXT, src_sys=_TEXT),
    "job_runs": dict(run_id=_ID, submitted_at=_MOMENT, params=_TEXT),
    "column_overrides": dict(
        override_id=_ID, trx_num=_TEXT, target_column=_TEXT, new_value=_TEXT
    ),
    "unit_value_lines": dict(line_id=_ID, delivered_on=_DAY, line=_TEXT),
    "unit_value_lookup": dict(
        unit_vlu_sa1_cde=_TEXT,
        unit_vlu_sa2_cde=_TEXT,
        unit_vlu_perf_dte=_TEXT,
        unit_vlu_id=_TEXT,
    ),
    "manager_lines": dict(line_id=_ID, file_name=_TEXT, delivered_on=_DAY, line=_TEXT),
}

LISTED_CODES = "PP 1035EP SYWD PWD FSUR FLC XFER 010".split()
CODE_ROWS = [
    *((code, "ANU") for code in [*LISTED_CODES, "PP", "LOAN ", "annv", "UNUSED", None]),
    *((code, "LIF") for code in ["PP", "LOAN", "LOAN", "ANNV", "OTHER", None]),
    ("HOLD", None),
    ("HOLD", "anu"),
    ("PWD", "RET"),
]
BATCH_DATES = [
    date(2023, 12, 28),
    date(2023, 12, 29),
    date(2024, 1, 1),
    date(2024, 3, 1),
]
NOON = datetime(2024, 1, 2, 12)


def write_tables(folder, **rows_by_table):
    """Write all input tables as Parquet. Omitted tables are empty, except for the code table."""
    rows_by_table.setdefault("fin_trans_val", CODE_ROWS)
    for name, columns in TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns.items()))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def make_archive_rows(payloads, batch_date=date(2024, 1, 2)):
    """Build archive rows for one batch, with event IDs starting at 1."""
    return [
        (event_id, batch_date, NOON, payload)
        for event_id, payload in enumerate(payloads, 1)
    ]


def write_edge_case_tables(folder):
    rng = random.Random(7)
    payloads = [
        *_make_malformed_payloads(),
        *_make_irregular_payloads(),
        *_make_incomplete_payloads(),
        *_make_policy_activity_payloads(rng),
    ]
    return write_tables(
        folder,
        commission_events=_make_shuffled_archive_rows(payloads, rng),
        landing_files=_make_landing_files(payloads),
        job_runs=[
            (run_id, NOON, params) for run_id, params in enumerate(_JOB_RUN_PARAMETERS)
        ],
        column_overrides=[
            (override_id, *row) for override_id, row in enumerate(_CORRECTIONS)
        ],
        unit_value_lines=_make_price_lines(rng),
        unit_value_lookup=_PRICE_IDS,
        manager_lines=_make_manager_lines(rng),
    )


def _make_shuffled_archive_rows(payloads, rng):
    rows = []
    for position, payload in enumerate(payloads):
        day = rng.choice(BATCH_DATES)
        delay = timedelta(hours=rng.choice([26, 26, 47, 48, 26 + 720, 26 + 721]))
        rows.append(
            (position * 7**14 - 5, day, datetime.combine(day, time()) + delay, payload)
        )
    heartbeat_row = (
        2**62,
        date(2024, 3, 4),
        datetime(2024, 3, 10, 2, 30),
        "<Heartbeat/>",
    )
    return rng.sample([*rows, heartbeat_row], len(rows) + 1)


def _make_malformed_payloads():
    valid_payload = event(TrxNum="900")
    return [
        None,
        "",
        " \n",
        "<Heartbeat><TrxNum>901</TrxNum></Heartbeat>",
        valid_payload[:700],
        valid_payload[:700] + END_TAG,
        valid_payload.removesuffix(END_TAG),
        valid_payload + "tail",
        valid_payload + valid_payload,
        valid_payload + "<Other/>",
        "head" + valid_payload,
        valid_payload.replace("CommissionableEvent", "commissionableevent"),
        valid_payload.replace("</PlanCode>", "</Plancode>"),
        event(TrxNum="902", funds=[fund(name="Growth & Income")]),
        event(TrxNum="903", ModalPrem="&nbsp;"),
    ]


def _make_irregular_payloads():
    def make_edited_event(trx_num, old, new):
        return event(TrxNum=str(trx_num)).replace(old, new)

    three_funds = [fund("7", "50.00"), fund("123456789", "30"), fund("7", "+20.0")]
    invalid_funds = [{}, fund("", ""), fund(None, "1,250.00"), fund("A1", "$4", "")]
    owners = [
        make_role("Joint Owner"),
        make_role(" OWNER ", ("ZL", "")),
        make_role("owner", ("QG", "Coast")),
    ]
    cases = [
        dict(
            funds=three_funds, results=[result("1"), result("-2", "0.10"), result("")]
        ),
        dict(funds=three_funds, results=[result("1"), result("2")], FundBalance=""),
        dict(
            funds=three_funds,
            results=[result("1")],
            GrossSurrValue="",
            SurrenderCharge="",
        ),
        dict(results=[result("1"), result("2")]),
        dict(results=[]),
        dict(funds=invalid_funds, results=[{}] * 5),
        dict(funds=[fund(name='Target "2040" | A\\B\nC &#13;&#8211; 成長 🌱')]),
        dict(funds=[fund(name="<![CDATA[Cap <5% & <fund>]]>")]),
        dict(
            funds=[fund(name="Core<!-- was <Fund>x</Fund> --> Bond")],
            PlanCode="V<!-- -->X",
        ),
        dict(roles=owners),
        dict(roles=[make_role(""), make_role()]),
        dict(roles=[make_role("Insured", code=None), make_role()]),
        dict(roles=[make_role(state=None), make_role()]),
        dict(roles=[make_role(state=(None, "Farland"))]),
        dict(roles=[]),
        dict(payees=[payee(destination=("CHK", "Check | Mail"))], AmountRequested="5"),
        dict(payees=[payee(), payee("1.00")], StatutoryInterest="0.40"),
        dict(cash=[{"CommissionWithheld": ""}, {"CommissionWithheld": "9.00"}]),
        dict(ReplacementType=("EXT", "External")),
        dict(ReplacementType=("EXT", " ")),
        dict(ReplacementType=(None, "External")),
        dict(PaymentType=("1", " New Money "), Qualified=("1", "\n\tTrue\n")),
        dict(PaymentType=("1", "New  Money"), Qualified=("1", "True")),
        dict(PaymentType=(None, "New Money"), Qualified=("1", "false")),
        dict(TrxTypeID=("SYWD", "Systematic"), RequestType=("4", "rmd")),
        *(
            dict(TrxTypeID=(code, "Other"))
            for code in ["pp", "", "LOAN", "LOAN ", "10", "HOLD"]
        ),
        *(
            dict(ReversalDate=text)
            for text in ["01/01/1900", "1900junk", "2023111", "1/2/69"]
        ),
        *(
            dict(ProcessedDate=text)
            for text in ["19000101", "2024-1-2", "2024-01-02T1:2:3.4Z"]
        ),
        *(
            dict(CumInterest=text)
            for text in ["NaN", "-0.50", "+7.10", "0", "1.5E3", "10000000"]
        ),
        *(
            dict(AmtProcessed=text)
            for text in ["", "(4.00)", "1.234", " -0 ", "999999999999.99"]
        ),
        dict(PolicyNumber="", PlanCode="", IssueAge="", Status=("", "Blank")),
        dict(IssueAge="1000", TotalFederalWithholding="N/A", NetAmtApplied="TBD"),
    ]
    return [
        *(
            event(TrxNum=str(trx_num), **overrides)
            for trx_num, overrides in enumerate(cases, 100)
        ),
        *(
            event(TrxNum=trx_num, funds=f)
            for trx_num in ("2980", "3016")
            for f in (three_funds, three_funds[:1])
        ),
        *(
            event(TrxNum=trx_num)
            for trx_num in ["", " 0042 ", "42", "A-1", "9" * 18, "9" * 19]
        ),
        "<CommissionableEvent/>",
        "\r\n " + make_edited_event(200, "><", ">\r\n  <") + "\n",
        make_edited_event(201, "<AmtProcessed>", '<AmtProcessed currency="USD">'),
        make_edited_event(
            202,
            "<PolicyHdr>",
            "<Prior><PolicyNumber>X</PolicyNumber></Prior><PolicyHdr>",
        ),
        make_edited_event(203, "</PlanCode>", "</PlanCode><PlanCode>LAST</PlanCode>"),
        make_edited_event(204, "</TrxNum>", "</TrxNum><trxnum>1</trxnum><TRXNUM/>"),
        make_edited_event(205, "IssueAge>", "issueAge>"),
        make_edited_event(206, "<LOB code=", "<LOB CODE="),
        make_edited_event(207, '<Status code="A"', "<Status\nid='3' code = 'A'"),
        event(TrxNum=None).replace(END_TAG, f"<TrxNum>209</TrxNum>{END_TAG}"),
        make_edited_event(
            210, "</PolicyCovHdr>", "</PolicyCovHdr><PolicyCovHdr></PolicyCovHdr>"
        ),
        make_edited_event(
            208, "<CommissionableEvent>", '<CommissionableEvent version="2">'
        ),
    ]


def _make_incomplete_payloads():
    cases = [
        *(
            {tag: None}
            for tag in [
                *REQUIRED_TEXT_FIELDS,
                *REQUIRED_CODED_TAGS,
                *DATE_TAGS,
                "CumInterest",
            ]
        ),
        *(dict(Status=value) for value in [("A", ""), (None, "Active")]),
        *(dict(TrxTypeID=value) for value in [("PP", ""), (None, "Premium")]),
        *(
            dict(EffectiveDate=text)
            for text in ["", "2023-02-30", "2024-01-02 10:00:00", "TBD"]
        ),
        *(dict(CumInterest=text) for text in ["", "12d", "1,204.50"]),
        *(dict(cash=items) for items in [[], [{}, {"CommissionWithheld": "1.00"}]]),
        dict(funds=[], PlanCode=None),
        dict(PlanCode=None, IssueDate="13/1/2020", ReversalDate="N/A", CumInterest="x"),
        dict(TrxTypeID=("LOAN", "Loan"), PlanCode=None),
    ]
    return [
        event(**{"TrxNum": str(n), **overrides})
        for n, overrides in enumerate(cases, 300)
    ]


def _make_policy_activity_payloads(rng):
    """Build events for a few policies, with one hot key, duplicates, corrections and reversals."""
    payloads, trx_nums = [], count(1000)
    for _ in range(260):
        code = rng.choice([*LISTED_CODES, "PP", "PP", "SYWD", "ANNV"])
        abs_amount = rng.choice([50, 50, 125.5, 0, rng.randrange(9000)])
        is_reversal = rng.random() < 0.25
        is_inflow = code in ("PP", "1035EP")
        amount = abs_amount if is_inflow != is_reversal else -abs_amount
        day = date(2023, 12, 1) + timedelta(
            rng.choice([0, 0, 0, 1, 29, 30, 31, 95, 119, 120])
        )
        funds = [
            fund(rng.choice(["7", "007", "12", "99"]), f"{amount / 2:.2f}")
            for _ in "ab"
        ]
        payloads.append(
            event(
                TrxNum=str(next(trx_nums) - rng.choice([0] * 9 + [3])),
                PolicyNumber=rng.choice(["HOT"] * 9 + [*"ABCDEF", "é", "007"]),
                TrxTypeID=(code, rng.choice([code.title(), code.title(), code])),
                Status=rng.choice(
                    [("A", "Active"), ("A", "Active"), ("S", "Surrendered")]
                ),
                PlanCode=rng.choice(["0932", "VX07"]),
                IssueState=rng.choice([("QF", "Farland"), ("QG", "Coast")]),
                Qualified=rng.choice([("1", "True"), ("0", "False"), None]),
                PaymentType=rng.choice([("1", "New Money"), ("2", "Rollover")]),
                RequestType=rng.choice([("4", "RMD"), None]),
                EffectiveDate=day.isoformat(),
                ProcessedDate=(day + timedelta(rng.choice([0, 0, 2]))).strftime(
                    "%m/%d/%Y"
                ),
                ReversalDate="20240105" if is_reversal else "1900-01-01",
                AmtProcessed=f"{amount:.2f}",
                NetAmtApplied=f"{amount:.2f}",
                TotalFederalWithholding=rng.choice(["0.00", "5.00", "-5.00", "N/A"]),
                TotalStateWithholding=rng.choice(["0", "1.25"]),
                SurrenderCharge=f"{abs_amount * 0.03:.2f}",
                funds=funds[: rng.choice([1, 2, 2])],
                results=[result("2.00", "0.25"), result("-1.00")],
            )
        )
        if rng.random() < 0.1:
            payloads.append(rng.choice(payloads))
    return payloads


def _make_landing_files(payloads):
    valid = [event(TrxNum=str(trx_num)) for trx_num in range(5)]
    irregular = _make_irregular_payloads()
    loan = event(TrxTypeID=("LOAN", "Loan"))
    no_owner = event(roles=[])
    no_state_text = event(roles=[make_role(state=("ZL", ""))])
    files = [
        ("Events_20240102.xml", document(*valid[:2])),
        (
            "Events_20240102.xml",
            document(
                valid[0], *irregular, *_make_incomplete_payloads(), between="\r\n"
            ),
        ),
        ("Later_2024010299.txt.bak", document(*valid[:2])),
        (
            "_20240103",
            document(
                valid[0],
                *filter(None, _make_malformed_payloads()),
                valid[1],
                between="",
            ),
        ),
        ("Events_20240104.xml", document(*valid, root="CommissionArchive")),
        ("Events_20240105.xml", document(loan)),
        ("Events_20240108.xml", document(*valid)[:-900]),
        ("Events_20240109.xml", None),
        ("Events_99999999.xml", document(*payloads[-40:]).partition("\n")[2]),
        ("Events_20240110.xml", document(no_owner, no_owner)),
        ("Events_20240111.xml", document(no_state_text, no_owner)),
        ("Events_20240112.xml", document(no_owner, valid[0])),
        ("Events_20240115.xml", document(valid[0], "<CommissionableEvent />")),
        ("Events_20240116.xml", document(valid[0], valid[1].lower())),
        ("Events_20240117.xml", document(*valid) + "<!-- done -->"),
        ("Events_20240118.xml", document(*valid) + "done"),
        ("Events_20240119.xml", document(*valid) + "<CommissionExtract/>"),
        ("Events_20240122.xml", "\n" + document(*valid)),
        ("Événements_20240102.xml", document(*valid, root="commissionextract")),
        ("Events20240102.xml", document()),
        ("Events2_20240102.xml", "Export failed."),
        ("Events_2024010.xml", " \r\n"),
        ("a_b_20240102.xml", ""),
        (".notes.txt", None),
        ("Resent_20240117.xml", document(*valid) + "<!-- done -->"),
    ]
    return [
        (file_id, name, NOON, content)
        for file_id, (name, content) in enumerate(files, 1)
    ]


_JOB_RUN_PARAMETERS = [
    *(
        f'{{"batch_date": "202401{day:02}", "src_sys": "ANU"}}'
        for day in [*range(1, 23), 2]
    ),
    '{"src_sys": "LIF", "batch_date": 20240105, "note": {"rerun": true}}',
    '{"batch_date": "20240102", "src_sys": "x\' OR \'1\'=\'1"}',
    '{"batch_date": "20240102", "src_sys": "anu"}',
    '{"batch_date": "20240102", "src_sys": true}',
    '{"batch_date": "99999999", "src_sys": "RET"}',
    '{"batch_date": "2024-01-02", "src_sys": "ANU"}',
    '{"batch_date": "20240102\\n", "src_sys": "ANU"}',
    '{"batch_date": "20240102", "src_sys": null}',
    '{"BATCH_DATE": "20240102", "src_sys": "ANU"}',
    '{"batch_date": "20240102", "src_sys": ',
    '{"batch_date": "20240102", "src_sys": "ANU"} again',
    '[{"batch_date": "20240102", "src_sys": "ANU"}]',
    "{'batch_date': '20240102', 'src_sys': 'ANU'}",
    "",
    None,
]

_CORRECTIONS = [
    ("100", "PLAN_CODE", "FIRST"),
    ("100", "PLAN_CODE", "SECOND"),
    ("100", "ISS_AGE", "47"),
    ("101", "ST", "ZZ"),
    ("101", "ST", None),
    ("102", "plan_code", "IGNORED"),
    ("102", "TRANS_SEQ_NUM", "IGNORED"),
    ("2980", "GROS_AMT", ""),
    ("", "ST", "IGNORED"),
    (None, "ST", "IGNORED"),
    ("no such number", "ST", "IGNORED"),
]


def make_price_line(
    price_date, unit_value, fund_code="000007", series="SVA0010007", name="CORE BOND"
):
    return f"{series}{price_date}{unit_value:0>12}{name:51}{fund_code}"


def _make_price_lines(rng):
    lines = [
        None,
        "",
        make_price_line("20240102", 5)[:-1],
        make_price_line("20240102", 5) + " ",
        *(
            make_price_line(day, 5)
            for day in ["20230230", "00000101", "2024 102", "２０２４0102"]
        ),
        make_price_line("20240102", "-1"),
        make_price_line("20240102", 5, fund_code="00007\n"),
        make_price_line("19000101", 10**9, "000001", "OLD0010001", " 成長 🌱"),
        make_price_line("20240106", 10**10, "000002", "SAT0010002"),
        make_price_line("20240109", 12 * 10**9, "000002", "SAT0010002"),
        make_price_line("20240110", 144 * 10**8 + 1, "000002", "SAT0010002"),
    ]
    for _ in range(120):
        series, fund_code = rng.choice(
            [
                ("SVA0010007", "000007"),
                ("SVB0010007", "000007"),
                ("SVA0010012", "000012"),
            ]
        )
        day = date(2023, 12, 2) + timedelta(rng.randrange(0, 125, 4))
        unit_value = rng.choice(
            [0, 10**10, 10**10, 10**11, rng.randrange(9 * 10**9, 11 * 10**9)]
        )
        lines.append(
            make_price_line(day.strftime("%Y%m%d"), unit_value, fund_code, series)
        )
    return [
        (line_id, rng.choice(BATCH_DATES), line) for line_id, line in enumerate(lines)
    ]


_PRICE_IDS = [
    ("SAT001", "0002", "2024-01-06", "9"),
    ("SAT001", "0002", " 1/6/2024 ", "10"),
    ("SAT001", "0002", "20240109", "007"),
    ("SAT001", "0002", "2024-01-09", "7"),
    ("SAT001", "0002", "2024-01-09", "7"),
    ("SAT001", "2", "2024-01-10", "11"),
    ("sat001", "0002", "2024-01-10", "12"),
    ("SAT001", "0002", "2024-01-10", "9" * 19),
    ("SAT001", "0002", "2024-01-10", None),
    ("SAT001", None, "2024-01-10", "13"),
    ("SAT001", "0002", None, "14"),
    ("OLD001", "0001", "1900-01-01", "15"),
]


def _make_manager_lines(rng):
    header = "OPNCd,PrsnNm,PrtfMgrIdCd"
    edge_cases = [
        None,
        "",
        "short,line",
        "a,b,c,d",
        ',"No, Code",1',
        'uq,"Unclosed,2',
        "em,,",
        header,
    ]
    edge_cases += [
        'q1,"Doe, Sam ""Sy""",0A',
        'q2,Sam "Sy" Doe,1E3',
        'Q2," ÉLAN ",09',
        "q3,élan,9",
    ]
    edge_cases += ['"q,4",back\\slash,""', "q1,Renamed,0A", "bl, ,"]
    deliveries = [
        ("Odd.csv", [header, *edge_cases, f"1/2/2024,Odd.csv,{len(edge_cases) + 1}"]),
        ("Odd.csv", [header, "q1,Renamed,0B", "em,,", '1/3/2024,"Odd.csv",003']),
        ("Odd.csv", [header, "1/4/2024,Odd.csv,1"]),
        ("Odd.csv", [header, "q1,Back,0B", ",Odd.csv,2"]),
        ("Odd.csv", [header, "q1,Refused,0B", "1/6/2024,Odd.csv,1"]),
        ("Bad.csv", [header, "a,A,1"]),
        ("Bad.csv", [header, "a,A,1", "1/2/2024,Odd.csv,2"]),
        ("Bad.csv", ["a,A,1", "1/2/2024,Bad.csv,1"]),
        ("Bad.csv", [header, "a,A,1", "1/2/2024,Bad.csv,two"]),
        ("Bad.csv", ["1/2/2024,Bad.csv,0"]),
        ("Bad.csv", [None]),
    ]
    for name in [f"Desk{number}.csv" for number in range(4)] * 3:
        codes = rng.sample(range(12), 8)
        entries = [
            f"c{code},Name {rng.randrange(150)},{rng.randrange(60)}" for code in codes
        ]
        deliveries.append(
            (name, [header, *entries, "-/-,Unassigned,", f"1/2/2024,{name},10"])
        )
    days = (date(2024, 1, 2) + timedelta(offset) for offset in count())
    line_ids = count(1, 3)
    return [
        (next(line_ids), name, day, line)
        for (name, lines), day in zip(deliveries, days)
        for line in lines
    ]
