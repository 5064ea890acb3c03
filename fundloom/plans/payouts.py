"""Per-payee payments, which the extract leaves blank for transactions with multiple payees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, posexplode, size

from fundloom.functions.amounts import TOTAL_TYPE, sum_amounts
from fundloom.model import facts
from fundloom.sources.archive import read_transactions


def payee_disbursement_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payee payment, reconciled against the transaction's net amount.

    Payments are positive and policy outflows are negative, so ``difference`` is 0 when they
    balance. It is null unless the net amount and all payments can be parsed.
    """
    payee_fields = [facts.DESTINATIONS, facts.PAYMENTS, facts.MAIL_CHARGES]
    transactions = read_transactions(
        spark,
        data_dir,
        facts.POLICY_NUMBER,
        facts.PROCESSED_DAY,
        facts.NET,
        *payee_fields,
    )
    reconciled = transactions.withColumns(
        {
            "payees": size("paid"),
            "difference": (sum_amounts(col("paid")) + col("net")).cast(TOTAL_TYPE),
        }
    )
    payees = posexplode(arrays_zip(*(field.name for field in payee_fields)))
    return reconciled.select("*", payees.alias("payee_pos", "payee")).select(
        "trx_num",
        "payee_pos",
        "policy_number",
        "trx_code",
        "processed_day",
        "payee.*",
        "payees",
        "difference",
    )
