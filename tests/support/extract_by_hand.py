"""Pure-Python reference implementation for building expected extract rows and files."""

from __future__ import annotations

import csv
import io
from functools import cache

from fundloom.model.extract import EXTRACT_LAYOUT
from tests.support.by_hand import DATE_TAGS, EMPTY_NODE, number

NAMES = EXTRACT_LAYOUT.names
DATE_COLUMNS = (
    "TRANS_PROCESSED_DATE TRANS_EFFECTIVE_DATE REVERSAL_DATE POLICY_EFF_DT LAST_STAT_CHG_DT"
    " ANUIT_COMMENCEMNT_DT POLICY_ISS_DT"
).split()

# For each event section, map leaf tags to the columns populated from their text.
TEXT_COLUMNS = {
    "event": {
        "TrxNum": "TRANS_SEQ_NUM",
        "PolicyNumber": "POLICY_NUMBER",
        "Qualified": "QUAL_NON_QUAL_IND_DESC",
        "PlanCode": "PLAN_CODE",
        "IssueAge": "ISS_AGE",
        "ModalPrem": "BLLG_MODAL_PREM",
        "AmountRequested": "TRANS_AMT",
        "PolicyYear": "POLICY_DUR",
        "AmtProcessed": "GROS_AMT",
        "NetAmtApplied": "NET_AMT",
        "MVAAmount": "TOT_MKT_VAL_ADJMT",
        "OverShortPayment": "AMT_FROM_MIN_SURNDR_BENF",
        "TotalFederalWithholding": "TOTAL_FED_WITHHOLDING",
        "TotalStateWithholding": "TOTAL_STATE_WITHHOLDING",
        "CumPremium": "CNCL_FREE_LOOK_TOT_NET_PREM",
        "StatutoryInterest": "DTH_CLM_DTH_CLM_INT_AMT",
        "GrossSurrValue": "FUND_AMT_SURR",
        "SurrenderCharge": "FUND_SURR_PEN",
        "FundBalance": "FUND_AMOUNT FUND_NET_PREM",
    },
    "cash": {"CommissionWithheld": "DPST_RETAIN_AGENT_1_AMT"},
    "payee": {
        "DisbAmt": "DSBRSMNT_AMT CHK_AMT DTH_CLM_SEC_PAYEE_CHK_AMT",
        "MailCharge": "FLAT_FEE",
    },
    "fund": {"Fund": "FUND_NAME", "Amount": "FUND_ALLOC_AMT"},
    "result": {"GainLoss": "FUND_GAIN FUND_LOSS", "IndexFee": "FUND_ADMIN_FEE"},
}

# Mapping for coded leaves: the code populates the column and the text populates <column>_DESC.
CODE_COLUMNS = {
    "event": {
        "IssueState": "ST",
        "LOB": "PREM_TYP",
        "Status": "POLICY_STAT",
        "QualifiedCode": "LN_OF_BUS_CD",
        "ReplacementType": "REPLC_TYP_CD",
        "PaymentMode": "PAYOUT_MODE_CD",
        "LastPolicyStatus": "PRIOR_POLICY_STAT",
    },
    "owner": {"AddressState": "RESDNT_ST"},
    "payee": {"DestinationType": "DSBRSMNT_IND"},
    "result": {"FundType": "FUND_TYP_CD"},
}


def parts_of(event, position):
    payees = event.items("payees")
    return {
        "event": event,
        "cash": event.first_cash,
        "owner": event.owner[1],
        "payee": payees[0] if len(payees) == 1 else EMPTY_NODE,
        "fund": event.funds[position] if event.funds else EMPTY_NODE,
        "result": event.result_at(position),
    }


@cache
def mapped_row(event, position):
    """Return the 143 column values of a fund row before overrides. Missing values are blank."""
    sections = parts_of(event, position)
    row = {
        name: "NOT AVAILABLE" if name.endswith("_DESC") else "NULL"
        for name in NAMES[71:]
    }
    for section, mapping in TEXT_COLUMNS.items():
        for tag, names in mapping.items():
            row.update(dict.fromkeys(names.split(), sections[section].text(tag)))
    for section, mapping in CODE_COLUMNS.items():
        for tag, name in mapping.items():
            row[name], row[f"{name}_DESC"] = sections[section].code(tag), sections[
                section
            ].text(tag)
    row.update(zip(DATE_COLUMNS, map(event.date_text, DATE_TAGS)))
    row.update(_derive_columns(event, row), FUND_NUMBER=sections["fund"].fund_number)
    return {name: row[name] or "" for name in NAMES}


def _derive_columns(event, row):
    interest = number(event.text("CumInterest"))
    is_exchange = event.trx_code == "1035EP"
    is_strict_reversal = event.is_reversal and not row["REVERSAL_DATE"].startswith(
        "1900"
    )
    return {
        "TRANS_CD": event.reclassified[0],
        "TRANS_CD_DESC": event.reclassified[1],
        "TRANS_RVSL_CD": "NR"[is_strict_reversal],
        "REVERSAL_INDICATOR": "NR"[event.is_reversal],
        "TRANS_RVSL_CD_DESC": ("No, It is not a reversal", "Yes, It is a Reversal")[
            event.is_reversal
        ],
        "QUAL_NON_QUAL_IND": {None: None, "False": "N"}.get(
            event.text("Qualified"), "Y"
        ),
        "PROC_YRMO": (row["TRANS_PROCESSED_DATE"] or "")[:4],
        "1035_EXCHG_IND": "NY"[is_exchange],
        "1035_EXCHG_IND_DESC": (
            "Policy is not a 1035 Exchange",
            "Policy is a 1035 Exchange",
        )[is_exchange],
        "GAIN_AMT": "0",
        "LOSS_AMT": "0",
        "CNCL_FREE_LOOK_INVST_LOSS": interest is not None
        and interest < 0
        and repr(interest),
        "INVST_PROFIT": interest is not None and interest >= 0 and repr(interest),
        "REPLC_TYP_CD_DESC": row["REPLC_TYP_CD_DESC"] or "NOT AVAILABLE",
    }


# Standing overrides, keyed by transaction number.
PATCHES = {
    "2980": {"PLAN_CODE": "", "POLICY_EFF_DT": "199912092", "ISS_AGE": ""},
    "3016": {"PROC_YRMO": "", "POLICY_ISS_DT": "2023122"},
}


def build_extract_rows(events, codes):
    """Return (event, fund position, row with overrides) for each fund of each accepted event."""
    return [
        (event, position, mapped_row(event, position) | PATCHES.get(event.trx, {}))
        for event in events
        if event.outcome(codes) == "kept"
        for position in range(len(event.funds))
    ]


def format_csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|").writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def render_extract_file(rows, columns=NAMES):
    lines = [
        format_csv_line(columns),
        *(format_csv_line(row[name] for name in columns) for row in rows),
    ]
    return "".join(f"{line}\r\n" for line in lines).encode()


def files_in(folder):
    """Recursively read the non-hidden files in a folder as bytes, keyed by relative path."""
    paths = {
        path.relative_to(folder): path for path in folder.rglob("*") if path.is_file()
    }
    return {
        str(relative_path): path.read_bytes()
        for relative_path, path in paths.items()
        if not any(part.startswith((".", "_")) for part in relative_path.parts)
    }
