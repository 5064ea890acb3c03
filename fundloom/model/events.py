"""Event schema: the path, type and required flag of each documented leaf element."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from enum import Enum

DOCUMENT_TAG = "CommissionExtract"
EVENT_TAG = "CommissionableEvent"

# Elements that may occur any number of times. For all other elements, the last occurrence is used.
ALLOCATIONS = "FundAllocationDtl"
RESULTS = "FundResultsDtl"
ROLES = "PolicyHdrPartyRole"
CASH_DETAILS = "PolicyHdrCashDtl"
DISBURSEMENTS = "DisbDtl"
REPEATING = (ALLOCATIONS, RESULTS, ROLES, CASH_DETAILS, DISBURSEMENTS)


class LeafType(Enum):
    """The data type of a leaf element."""

    TEXT = "text"
    CODED = "a code attribute and its description"
    DATE = "a date in one of several spellings"
    NUMBER = "a floating-point number"


TEXT = LeafType.TEXT
CODED = LeafType.CODED
DATE = LeafType.DATE
NUMBER = LeafType.NUMBER


@dataclass(frozen=True)
class Leaf:
    """An XML element that holds a value, with its tag path relative to the event."""

    path: tuple[str, ...]
    kind: LeafType
    required: bool

    @property
    def tag(self) -> str:
        return self.path[-1]

    @property
    def repeats_in(self) -> str | None:
        """The tag of the leaf's repeating ancestor, if any."""
        return next((tag for tag in self.path if tag in REPEATING), None)


def _leaves_under(
    parent: str,
    required: dict[str, LeafType] | None = None,
    optional: dict[str, LeafType] | None = None,
) -> list[Leaf]:
    parent_path = ("PolicyHdr", *parent.split("/"))
    return [
        *(
            Leaf((*parent_path, tag), kind, True)
            for tag, kind in (required or {}).items()
        ),
        *(
            Leaf((*parent_path, tag), kind, False)
            for tag, kind in (optional or {}).items()
        ),
    ]


# Element paths from the source system, which wraps every data record in the same tag twice.
_DOCUMENTED_LEAVES = [
    Leaf(("TrxNum",), TEXT, required=True),
    *_leaves_under(
        "PolicyHdrData/PolicyHdrData",
        required={
            "PolicyNumber": TEXT,
            "PolicyEffDate": DATE,
            "TimeStamp": DATE,
            "IssueState": CODED,
            "LOB": CODED,
            "Status": CODED,
            "Qualified": CODED,
            "QualifiedCode": CODED,
        },
        optional={"ReplacementType": CODED},
    ),
    *_leaves_under(
        "PolicyCovHdr/PolicyCovHdrData/PolicyCovHdrData",
        required={
            "PlanCode": TEXT,
            "IssueAge": TEXT,
            "IssueDate": DATE,
            "MatureExpiryDate": DATE,
        },
    ),
    *_leaves_under(
        "PolicyPremValues/PolicyPremValuesData/PolicyPremValuesData",
        required={"ModalPrem": TEXT, "PaymentMode": CODED},
    ),
    *_leaves_under(
        "PolicyHdrPartyRole/Role/RoleData/RoleData", optional={"RoleType": CODED}
    ),
    *_leaves_under(
        "PolicyHdrPartyRole/Party/PartyAddress/Address/AddressData/AddressData",
        optional={"AddressState": CODED},
    ),
    # Required in the first cash detail only.
    *_leaves_under(
        "PolicyHdrCashDtl/CashDtl/CashDtlData/CashDtlData",
        required={"CommissionWithheld": TEXT},
    ),
    *_leaves_under(
        "PolicyFundAlloc/PolicyFundAllocFundAllocationHdr/FundAllocationHdr"
        "/FundAllocationDtl/FundAllocationDtlData/FundAllocationDtlData",
        optional={"Fund": CODED, "Amount": TEXT},
    ),
    *_leaves_under(
        "DisbHdr/DisbDtl/DisbDtlData/DisbDtlData",
        optional={"DestinationType": CODED, "DisbAmt": TEXT, "MailCharge": TEXT},
    ),
    *_leaves_under(
        "TrxHdr/TrxHdrData/TrxHdrData",
        required={
            "TrxTypeID": CODED,
            "ProcessedDate": DATE,
            "EffectiveDate": DATE,
            "ReversalDate": DATE,
        },
    ),
    *_leaves_under(
        "TrxHdr/TrxHdrCashDtl/CashDtl/CashDtlData/CashDtlData",
        optional={"PaymentType": CODED},
    ),
    *_leaves_under(
        "TrxHdr/TrxHdrDisburse/TrxHdrDisburseData/TrxHdrDisburseData",
        optional={"RequestType": CODED},
    ),
    *_leaves_under(
        "TrxHdr/TrxHdrPaymt/TrxHdrPaymtData/TrxHdrPaymtData",
        optional={"AmountRequested": TEXT},
    ),
    *_leaves_under(
        "TrxHdr/TrxRes/TrxResData/TrxResData",
        required={
            "LastPolicyStatus": CODED,
            "PolicyYear": TEXT,
            "AmtProcessed": TEXT,
            "NetAmtApplied": TEXT,
            "MVAAmount": TEXT,
            "OverShortPayment": TEXT,
            "TotalFederalWithholding": TEXT,
            "TotalStateWithholding": TEXT,
            "CumInterest": NUMBER,
            "CumPremium": TEXT,
        },
        optional={
            "StatutoryInterest": TEXT,
            "GrossSurrValue": TEXT,
            "SurrenderCharge": TEXT,
        },
    ),
    *_leaves_under(
        "TrxHdr/TrxRes/TrxResFundResultsHdr/FundResultsHdr/FundResultsHdrData/FundResultsHdrData",
        optional={"FundBalance": TEXT},
    ),
    *_leaves_under(
        "TrxHdr/TrxRes/TrxResFundResultsHdr/FundResultsHdr"
        "/FundResultsDtl/FundResultsDtlData/FundResultsDtlData",
        optional={
            "FundType": CODED,
            "GainLoss": TEXT,
            "IndexFee": TEXT,
            "AmountProcessed": TEXT,
        },
    ),
]

LEAVES = {leaf.tag: leaf for leaf in _DOCUMENTED_LEAVES}


def get_path(tag: str) -> tuple[str, ...]:
    """Return the tag path of a leaf or repeating element."""
    if tag not in REPEATING:
        return LEAVES[tag].path
    leaf_path = LEAVES[get_leaf_tags(tag)[0]].path
    return leaf_path[: leaf_path.index(tag) + 1]


def get_leaf_tags(repeating_tag: str | None) -> list[str]:
    """Return the leaf tags under a repeating element, or the non-repeating leaf tags for None."""
    return [tag for tag, leaf in LEAVES.items() if leaf.repeats_in == repeating_tag]


def get_leaf_tags_by_type(kind: LeafType) -> list[str]:
    """Return the tags of all leaves of the given type."""
    return [tag for tag, leaf in LEAVES.items() if leaf.kind is kind]


@dataclass(frozen=True)
class EventProjection:
    """The subset of an event's elements to parse.

    The parsed struct contains the ``singles`` and, for each repeating element in ``lists``, an
    array with one struct of the selected leaves per occurrence.
    """

    singles: list[str]
    lists: dict[str, list[str]]

    @classmethod
    def of(cls, tags: Collection[str]) -> EventProjection:
        """Build a projection from leaf tags and repeating tags that only need to be counted."""
        if unknown_tags := sorted(set(tags) - {*LEAVES, *REPEATING}):
            raise ValueError(f"undocumented tags: {unknown_tags}")

        def select_leaves(repeating_tag: str | None) -> list[str]:
            return [tag for tag in get_leaf_tags(repeating_tag) if tag in tags]

        lists = {
            tag: select_leaves(tag)
            for tag in REPEATING
            if tag in tags or select_leaves(tag)
        }
        return cls(select_leaves(None), lists)
