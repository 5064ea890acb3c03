"""Layout of the flat extract: 143 string columns, one row per fund allocation.

The downstream system defines the column names, their order and all literal values. To add a
column, append a field to the layout; see ``DISABLED_FIELDS``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import substring

from fundloom.functions import rules
from fundloom.functions.arrays import first_item, only_item
from fundloom.functions.dates import normalised_date
from fundloom.model.facts import RECLASSIFICATION_SOURCES, RECLASSIFIED_CODE
from fundloom.model.fields import Field, constant_field, conditional_field, field

NO_CODE = "NULL"
NO_DESCRIPTION = "NOT AVAILABLE"


@dataclass(frozen=True)
class Override:
    """Constant column values applied to all rows of the events that match a condition."""

    condition: Field
    values: Mapping[str, str]

    @classmethod
    def for_transaction(cls, trx_num: str, values: Mapping[str, str]) -> Override:
        return cls(
            field("overridden", "TrxNum", rule=lambda number: number == trx_num), values
        )

    def applied_to(self, target: Field) -> Field:
        """Return the field with this override applied."""
        if target.name not in self.values:
            return target
        return conditional_field(
            self.condition,
            constant_field(target.name, self.values[target.name]),
            target,
        )


@dataclass(frozen=True)
class Layout:
    """An immutable, ordered set of fields. Each transformation returns a new layout."""

    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        if len(set(self.names)) < len(self.fields):
            raise ValueError("a layout cannot have two columns of the same name")

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> str:
        """The Spark DDL schema, with every column typed as a string."""
        return ", ".join(f"`{name}` string" for name in self.names)

    def __getitem__(self, name: str) -> Field:
        return dict(zip(self.names, self.fields))[name]

    def only(self, *names: str) -> Layout:
        return Layout(tuple(self[name] for name in names))

    def plus(self, *extra_fields: Field) -> Layout:
        return Layout((*self.fields, *extra_fields))

    def replacing(self, *replacements: Field) -> Layout:
        by_name = {f.name: f for f in replacements}
        return Layout(tuple(by_name.get(f.name, f) for f in self.fields))

    def overridden(self, *overrides: Override) -> Layout:
        """Apply overrides in order; later ones take precedence."""
        fields = self.fields
        for override in overrides:
            if unknown_columns := sorted(set(override.values) - set(self.names)):
                raise ValueError(f"cannot override unknown columns {unknown_columns}")
            fields = tuple(override.applied_to(f) for f in fields)
        return Layout(fields)


def _code_and_description_fields(name: str, tag: str, **options) -> list[Field]:
    return [
        field(name, f"{tag}.code", **options),
        field(f"{name}_DESC", f"{tag}.text", **options),
    ]


def _date_field(name: str, tag: str) -> Field:
    return field(name, tag, rule=normalised_date)


def _flag_field(
    name: str,
    source: str,
    predicate: Callable[[Column], Column],
    true_value: str,
    false_value: str,
) -> Field:
    return field(
        name,
        source,
        rule=lambda value: rules.decode(predicate(value), true_value, false_value),
    )


def _is_exchange(code: Column) -> Column:
    return code == rules.EXCHANGE_PREMIUM


# A field without a default is null if its leaf is missing, which cannot happen in a complete event.
_MAPPED_FIELDS = (
    field("POLICY_NUMBER", "PolicyNumber"),
    field("TRANS_SEQ_NUM", "TrxNum"),
    RECLASSIFIED_CODE.named("TRANS_CD"),
    field(
        "TRANS_CD_DESC",
        *RECLASSIFICATION_SOURCES,
        rule=lambda *leaves: rules.reclassify(*leaves)["text"],
    ),
    _date_field("TRANS_PROCESSED_DATE", "ProcessedDate"),
    _date_field("TRANS_EFFECTIVE_DATE", "EffectiveDate"),
    _date_field("REVERSAL_DATE", "ReversalDate"),
    field("TRANS_RVSL_CD", "ReversalDate", rule=rules.reversal_code),
    _flag_field("REVERSAL_INDICATOR", "ReversalDate", rules.is_reversal, "R", "N"),
    _flag_field(
        "TRANS_RVSL_CD_DESC",
        "ReversalDate",
        rules.is_reversal,
        "Yes, It is a Reversal",
        "No, It is not a reversal",
    ),
    field("FUND_NUMBER", "Fund.code", rule=rules.fund_number),
    field("QUAL_NON_QUAL_IND", "Qualified.text", rule=rules.qualified_flag),
    field("QUAL_NON_QUAL_IND_DESC", "Qualified.text"),
    field("PLAN_CODE", "PlanCode"),
    *_code_and_description_fields("LN_OF_BUS_CD", "QualifiedCode"),
    *_code_and_description_fields("ST", "IssueState"),
    _date_field("POLICY_EFF_DT", "PolicyEffDate"),
    *_code_and_description_fields("PRIOR_POLICY_STAT", "LastPolicyStatus"),
    *_code_and_description_fields("PREM_TYP", "LOB"),
    field("ISS_AGE", "IssueAge"),
    _date_field("LAST_STAT_CHG_DT", "TimeStamp"),
    field("BLLG_MODAL_PREM", "ModalPrem"),
    _date_field("ANUIT_COMMENCEMNT_DT", "MatureExpiryDate"),
    *_code_and_description_fields("POLICY_STAT", "Status"),
    field(
        "RESDNT_ST", "RoleType", "AddressState.code", rule=rules.owner_state, default=""
    ),
    field(
        "RESDNT_ST_DESC",
        "RoleType",
        "AddressState.text",
        rule=rules.owner_state,
        default="",
    ),
    _date_field("POLICY_ISS_DT", "IssueDate"),
    # Despite its name, this holds only the year.
    field(
        "PROC_YRMO",
        "ProcessedDate",
        rule=lambda date: substring(normalised_date(date), 1, 4),
    ),
    field("POLICY_DUR", "PolicyYear"),
    # Disbursement columns stay blank when there are multiple payees.
    *_code_and_description_fields(
        "DSBRSMNT_IND", "DestinationType", rule=only_item, default=""
    ),
    *_code_and_description_fields("PAYOUT_MODE_CD", "PaymentMode"),
    field("DSBRSMNT_AMT", "DisbAmt", rule=only_item, default=""),
    field("GROS_AMT", "AmtProcessed"),
    field("NET_AMT", "NetAmtApplied"),
    _flag_field("1035_EXCHG_IND", "TrxTypeID.code", _is_exchange, "Y", "N"),
    _flag_field(
        "1035_EXCHG_IND_DESC",
        "TrxTypeID.code",
        _is_exchange,
        "Policy is a 1035 Exchange",
        "Policy is not a 1035 Exchange",
    ),
    field("TOT_MKT_VAL_ADJMT", "MVAAmount"),
    constant_field("GAIN_AMT", "0"),
    constant_field("LOSS_AMT", "0"),
    field("CHK_AMT", "DisbAmt", rule=only_item, default=""),
    field("AMT_FROM_MIN_SURNDR_BENF", "OverShortPayment"),
    field("FLAT_FEE", "MailCharge", rule=only_item, default=""),
    field("TRANS_AMT", "AmountRequested", default=""),
    field("DPST_RETAIN_AGENT_1_AMT", "CommissionWithheld", rule=first_item),
    field("TOTAL_FED_WITHHOLDING", "TotalFederalWithholding"),
    field("TOTAL_STATE_WITHHOLDING", "TotalStateWithholding"),
    field("DTH_CLM_DTH_CLM_INT_AMT", "StatutoryInterest", default=""),
    field("CNCL_FREE_LOOK_INVST_LOSS", "CumInterest", rule=rules.loss_part, default=""),
    field("INVST_PROFIT", "CumInterest", rule=rules.profit_part, default=""),
    field("CNCL_FREE_LOOK_TOT_NET_PREM", "CumPremium"),
    field("DTH_CLM_SEC_PAYEE_CHK_AMT", "DisbAmt", rule=only_item, default=""),
    field("REPLC_TYP_CD", "ReplacementType.code", default=""),
    field("REPLC_TYP_CD_DESC", "ReplacementType.text", default=NO_DESCRIPTION),
    field("FUND_NAME", "Fund.text", default=""),
    *_code_and_description_fields("FUND_TYP_CD", "FundType", default=""),
    field("FUND_ALLOC_AMT", "Amount", default=""),
    # Both columns hold the signed value.
    field("FUND_GAIN", "GainLoss", default=""),
    field("FUND_LOSS", "GainLoss", default=""),
    field("FUND_AMOUNT", "FundBalance", default=""),
    field("FUND_ADMIN_FEE", "IndexFee", default=""),
    field("FUND_AMT_SURR", "GrossSurrValue", default=""),
    field("FUND_NET_PREM", "FundBalance", default=""),
    field("FUND_SURR_PEN", "SurrenderCharge", default=""),
)

# Code columns that the downstream system expects but the source does not provide.
_UNMAPPED_CODE_COLUMNS = """
    SUSPD_CD FREQ DISTN_CD CNTR_MAIL_DEST_CD STAT_CO ANN_STMT_TYP OWNSHP_TYP SPECL_COND_CD
    TEL_AUTH_CD CONV_CD APPL_SRC SIGN_RCVD_IND DCA_OPT_CD RESTR_CD PMT_METH GRP_INDIV_IND MGMT_ID
    COMM_PLAN_TYP TRANS_SRC_CD DOF_CUTOFF_IND ROLLOVER_CD ASSET_ACCT_CD DB_RLE_IND WD_BASIS_IND
    TRANS_LVL_IND TRANS_TYP_IND INTRNL_TRANS_DPST_TYP TRNSFR_TYP SEG_RESTR_CD REBAL_TYP PAYOUT_OPT
    PAYOUT_MODE GROS_NET_IND VAL_ADJMT_TYP DTH_SEG_STAT TRANS_TYPE_IND
""".split()

_PLACEHOLDER_FIELDS = tuple(
    placeholder
    for name in _UNMAPPED_CODE_COLUMNS
    for placeholder in (
        constant_field(name, NO_CODE),
        constant_field(f"{name}_DESC", NO_DESCRIPTION),
    )
)

# The layout before overrides are applied.
BASE_LAYOUT = Layout((*_MAPPED_FIELDS, *_PLACEHOLDER_FIELDS))

# Two transactions that have always been delivered with these invalid values.
STATIC_OVERRIDES = (
    Override.for_transaction(
        "2980", {"PLAN_CODE": "", "POLICY_EFF_DT": "199912092", "ISS_AGE": ""}
    ),
    Override.for_transaction("3016", {"PROC_YRMO": "", "POLICY_ISS_DT": "2023122"}),
)

# The layout delivered downstream.
EXTRACT_LAYOUT = BASE_LAYOUT.overridden(*STATIC_OVERRIDES)

# Columns that manual corrections may change.
CORRECTABLE_COLUMNS = ("PLAN_CODE", "ISS_AGE", "ST", "GROS_AMT")

# Columns that the downstream system defines but does not currently consume.
DISABLED_FIELDS = (
    _date_field("TRANS_REVERSAL_DATE", "ReversalDate"),
    field("REPLC_TYP", "ReplacementType.code", default=""),
    field("TRANS_AMOUNT", "AmountProcessed", default=""),
    constant_field("FUND_FLAT_FEE", NO_CODE),
    field("ADJ_FUND_NET_CHANGE", "AmountProcessed", default=""),
)
