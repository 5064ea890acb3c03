"""Build event XML from leaf values. All values are synthetic test data."""

from __future__ import annotations

_POLICY = "PolicyHdr"
_TRX = "PolicyHdr/TrxHdr"
_RESULTS_HEADER = f"{_TRX}/TrxRes/TrxResFundResultsHdr/FundResultsHdr"

# Leaf tags by parent path. In the XML, the last tag of each path is repeated as a nested element.
SCALAR_FIELDS = {
    f"{_POLICY}/PolicyHdrData": "PolicyNumber PolicyEffDate TimeStamp IssueState LOB Status"
    " Qualified QualifiedCode ReplacementType",
    f"{_POLICY}/PolicyCovHdr/PolicyCovHdrData": "PlanCode IssueAge IssueDate MatureExpiryDate",
    f"{_POLICY}/PolicyPremValues/PolicyPremValuesData": "ModalPrem PaymentMode",
    f"{_TRX}/TrxHdrData": "TrxTypeID ProcessedDate EffectiveDate ReversalDate",
    f"{_TRX}/TrxHdrCashDtl/CashDtl/CashDtlData": "PaymentType",
    f"{_TRX}/TrxHdrDisburse/TrxHdrDisburseData": "RequestType",
    f"{_TRX}/TrxHdrPaymt/TrxHdrPaymtData": "AmountRequested",
    f"{_TRX}/TrxRes/TrxResData": "LastPolicyStatus PolicyYear AmtProcessed NetAmtApplied MVAAmount"
    " OverShortPayment TotalFederalWithholding TotalStateWithholding CumInterest CumPremium"
    " StatutoryInterest GrossSurrValue SurrenderCharge",
    f"{_RESULTS_HEADER}/FundResultsHdrData": "FundBalance",
}
LIST_PATHS = {
    "roles": f"{_POLICY}/PolicyHdrPartyRole",
    "cash": f"{_POLICY}/PolicyHdrCashDtl",
    "funds": f"{_POLICY}/PolicyFundAlloc/PolicyFundAllocFundAllocationHdr/FundAllocationHdr"
    "/FundAllocationDtl",
    "payees": f"{_POLICY}/DisbHdr/DisbDtl",
    "results": f"{_RESULTS_HEADER}/FundResultsDtl",
}
LIST_ITEM_FIELDS = {
    "Role/RoleData": "RoleType",
    "Party/PartyAddress/Address/AddressData": "AddressState",
    "CashDtl/CashDtlData": "CommissionWithheld",
    "FundAllocationDtlData": "Fund Amount",
    "DisbDtlData": "DestinationType DisbAmt MailCharge",
    "FundResultsDtlData": "FundType GainLoss IndexFee AmountProcessed",
}

# The order in which the source system usually writes non-leaf elements.
_ELEMENT_ORDER = """
    PolicyHdrData PolicyCovHdr PolicyPremValues PolicyHdrPartyRole PolicyHdrCashDtl PolicyFundAlloc
    DisbHdr TrxHdr TrxHdrData TrxHdrCashDtl TrxHdrDisburse TrxHdrPaymt TrxRes
""".split()


def _build_leaf_paths(tags_by_parent):
    return {
        tag: [*parent.split("/"), parent.split("/")[-1], tag]
        for parent, tags in tags_by_parent.items()
        for tag in tags.split()
    }


SCALAR_PATHS = {"TrxNum": ["TrxNum"], **_build_leaf_paths(SCALAR_FIELDS)}
FIELD_PATHS = {**SCALAR_PATHS, **_build_leaf_paths(LIST_ITEM_FIELDS)}


def fund(code="7", amount="100.00", name="Core Bond"):
    return {"Fund": (code, name), "Amount": amount}


def result(gain="1.50", fee=None, fund_type=("V", "Variable"), amount="100.00"):
    return {
        "FundType": fund_type,
        "GainLoss": gain,
        "IndexFee": fee,
        "AmountProcessed": amount,
    }


def make_role(role_name="Owner", state=("QF", "Farland"), code="1"):
    return {"RoleType": (code, role_name), "AddressState": state}


def payee(amount="90.00", destination=("EFT", "Bank Transfer")):
    return {"DestinationType": destination, "DisbAmt": amount, "MailCharge": "0.00"}


DEFAULT_EVENT_VALUES = {
    "TrxNum": "1",
    "PolicyNumber": "VA001",
    "PolicyEffDate": "2010-08-05T00:00:00",
    "TimeStamp": "2010-08-05T17:34:50.0410000",
    "IssueState": ("QF", "Farland"),
    "LOB": ("SPDA", "Single Premium"),
    "Status": ("A", "Active"),
    "Qualified": ("0", "False"),
    "QualifiedCode": ("01", "Non-Qualified"),
    "PlanCode": "0932",
    "IssueAge": "47",
    "IssueDate": "8/5/10",
    "MatureExpiryDate": "20560805",
    "ModalPrem": "675.00",
    "PaymentMode": ("02", "Semi-Annual"),
    "TrxTypeID": ("PP", "Premium"),
    "ProcessedDate": "2024-01-02T23:30:00-0500",
    "EffectiveDate": "1/2/2024",
    "ReversalDate": "1900-01-01T00:00:00",
    "LastPolicyStatus": ("A", "Active"),
    "PolicyYear": "14",
    "AmtProcessed": "100.00",
    "NetAmtApplied": "100.00",
    "MVAAmount": "0.00",
    "OverShortPayment": "0.00",
    "TotalFederalWithholding": "0.00",
    "TotalStateWithholding": "0.00",
    "CumInterest": "12.50",
    "CumPremium": "5000.00",
    "FundBalance": "5012.50",
    "roles": [make_role()],
    "cash": [{"CommissionWithheld": "3.00"}],
    "funds": [fund()],
    "results": [result()],
}


def event(**overrides) -> str:
    """Build the XML for a complete premium event, overriding the given leaves or lists.

    A leaf value is raw XML text, a (code, text) tuple, or None to omit the leaf.
    """
    return f"<CommissionableEvent>{_render(_build_tree({**DEFAULT_EVENT_VALUES, **overrides}))}</CommissionableEvent>"


def document(*events: str, root: str = "CommissionExtract", between: str = "\n") -> str:
    """Build an XML extract document containing the given events."""
    lines = [
        '<?xml version="1.0" encoding="utf-8"?>',
        f"<{root}>",
        *events,
        f"</{root}>",
        "",
    ]
    return between.join(lines)


def _build_tree(values):
    tree = {}
    for name, value in values.items():
        if value is not None:
            *parents, tag = (
                LIST_PATHS[name].split("/") if name in LIST_PATHS else FIELD_PATHS[name]
            )
            node = tree
            for parent in parents:
                node = node.setdefault(parent, {})
            node[tag] = (
                [_build_tree(item) for item in value] if name in LIST_PATHS else value
            )
    return tree


def _render(tree):
    tags = sorted(
        tree, key=lambda tag: _ELEMENT_ORDER.index(tag) if tag in _ELEMENT_ORDER else 0
    )
    return "".join(_render_element(tag, tree[tag]) for tag in tags)


def _render_element(tag, value):
    if isinstance(value, list):
        return "".join(_render_element(tag, item) for item in value)
    code, content = value if isinstance(value, tuple) else (None, value)
    attribute = "" if code is None else f' code="{code}"'
    return f"<{tag}{attribute}>{_render(content) if isinstance(content, dict) else content}</{tag}>"
