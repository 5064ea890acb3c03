"""Typed event fields used by reports. Missing or unparseable values are null."""

from __future__ import annotations

from fundloom.functions import rules
from fundloom.functions.amounts import read_amount, read_amounts, parse_unsigned_integer
from fundloom.functions.arrays import first_item, only_item
from fundloom.functions.text import non_empty
from fundloom.model import events
from fundloom.model.fields import field

RECLASSIFICATION_SOURCES = ("TrxTypeID", "PaymentType", "Qualified", "RequestType")

# Keys. An empty string is not a valid key, so it becomes null except in the RAW_ variants.
TRX_NUM = field("trx_num", "TrxNum", rule=non_empty)
POLICY_NUMBER = field("policy_number", "PolicyNumber", rule=non_empty)
RAW_TRX_NUM = field("trx_num", "TrxNum")
RAW_POLICY_NUMBER = field("policy_number", "PolicyNumber")

# Transaction attributes.
TRX_CODE = field("trx_code", "TrxTypeID.code")
RECLASSIFIED_CODE = field(
    "trans_cd",
    *RECLASSIFICATION_SOURCES,
    rule=lambda *leaves: rules.reclassify(*leaves)["code"],
)
PROCESSED_DAY = field("processed_day", "ProcessedDate.day")
EFFECTIVE_DAY = field("effective_day", "EffectiveDate.day")
REVERSAL_DAY = field("reversal_day", "ReversalDate.day")
IS_REVERSAL = field("is_reversal", "ReversalDate", rule=rules.is_reversal)
PAYMENT_TYPE = field("payment_type", "PaymentType.text")
DESTINATION = field("destination", "DestinationType.code", rule=only_item)

# Transaction amounts. Inflows to the policy are positive.
GROSS = field("gross", "AmtProcessed", rule=read_amount)
NET = field("net", "NetAmtApplied", rule=read_amount)
FEDERAL_WITHHELD = field(
    "federal_withheld", "TotalFederalWithholding", rule=read_amount
)
STATE_WITHHELD = field("state_withheld", "TotalStateWithholding", rule=read_amount)
SURRENDER_CHARGE = field("charge", "SurrenderCharge", rule=read_amount)
COMMISSION = field(
    "commission",
    "CommissionWithheld",
    rule=lambda amounts: read_amount(first_item(amounts)),
)

# Arrays with one element per payee.
DESTINATIONS = field("destination", "DestinationType.code")
PAYMENTS = field("paid", "DisbAmt", rule=read_amounts)
MAIL_CHARGES = field("mail_charge", "MailCharge", rule=read_amounts)

# Policy attributes as of the event.
PLAN_CODE = field("plan_code", "PlanCode")
STATUS = field("status", "Status.code")
ISSUE_STATE = field("issue_state", "IssueState.code")
OWNER_STATE = field(
    "owner_state", "RoleType", "AddressState.code", rule=rules.owner_state
)
QUALIFIED = field("qualified", "Qualified.text", rule=rules.qualified_flag)
BALANCE = field("balance", "FundBalance", rule=read_amount)
ISSUE_AGE = field(
    "issue_age", "IssueAge", rule=lambda age: parse_unsigned_integer(age, 3).cast("int")
)
POLICY_YEAR = field(
    "policy_year",
    "PolicyYear",
    rule=lambda year: parse_unsigned_integer(year, 3).cast("int"),
)

# Occurrence counts of the event's repeating elements.
ALLOCATIONS = field("allocations", events.ALLOCATIONS)
RESULTS = field("results", events.RESULTS)
ROLES = field("roles", events.ROLES)

# Fund-level fields, from one allocation and its paired result.
FUND_CODE = field("fund_code", "Fund.code")
FUND_NUMBER = field("fund_number", "Fund.code", rule=rules.fund_number)
AMOUNT = field("amount", "Amount", rule=read_amount)
GAIN = field("gain", "GainLoss", rule=read_amount)
FEE = field("fee", "IndexFee", rule=read_amount)
