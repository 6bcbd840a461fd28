"""Margin loan amortisation schedules, implied terms and cash flow valuation. All rates are monthly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions import finance
from tapeloom.functions.numeric import is_finite, is_positive
from tapeloom.functions.vectors import is_nonempty_finite
from tapeloom.sources.tables import load
from tapeloom.workspace import spread

DISCOUNT_RATE = 0.005
FINANCE_RATE = 0.006
REINVEST_RATE = 0.004


def _load_valid_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    has_valid_terms = (
        is_finite("monthly_rate")
        & (F.col("monthly_rate") >= 0)
        & (F.col("n_months") > 0)
    )
    return spread(load(spark, data_dir, "margin_loans")).filter(
        is_positive("principal") & has_valid_terms
    )


def cash_flow_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the NPV, IRR and modified IRR of each loan's cash flows to date."""
    cash_flows = F.col("cash_flows")
    loans = spread(load(spark, data_dir, "margin_loans")).filter(
        (F.size(cash_flows) > 1) & is_nonempty_finite(cash_flows)
    )
    return loans.select(
        "loan_id",
        F.size(cash_flows).alias("n_flows"),
        finance.net_present_value(cash_flows, DISCOUNT_RATE).alias("npv"),
        finance.internal_rate_of_return(cash_flows).alias("irr"),
        finance.modified_rate_of_return(cash_flows, FINANCE_RATE, REINVEST_RATE).alias(
            "mirr"
        ),
    )


def loan_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split level loan payments into interest and principal, computing each month independently in closed form."""
    rate, term, pay_early, payment, month_no = map(
        F.col, ("monthly_rate", "n_months", "pay_early", "payment", "month_no")
    )
    loans = _load_valid_loans(spark, data_dir)
    loans = loans.withColumn(
        "payment", finance.level_payment(rate, term, F.col("principal"), pay_early)
    )
    schedule = loans.withColumn("month_no", F.explode(F.sequence(F.lit(1), term)))
    return schedule.withColumn(
        "interest", finance.interest_payment(rate, term, payment, month_no, pay_early)
    ).select(
        "loan_id",
        month_no,
        payment,
        "interest",
        (payment - F.col("interest")).alias("repaid"),
        finance.remaining_balance(rate, term, payment, month_no).alias("balance"),
    )


def loan_implied_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive present value, future balance, payoff term and implied rate from each quoted payment, fees included."""
    rate, term, pay_early = map(F.col, ("monthly_rate", "n_months", "pay_early"))
    payment = F.col("quoted_payment")
    principal = F.col("principal")
    return (
        _load_valid_loans(spark, data_dir)
        .filter(is_positive(payment))
        .select(
            "loan_id",
            finance.present_value(rate, term, payment, pay_early).alias(
                "present_value"
            ),
            finance.future_balance(rate, term, payment, principal, pay_early).alias(
                "future_balance"
            ),
            finance.payoff_periods(rate, payment, principal, pay_early).alias(
                "payoff_months"
            ),
            finance.implied_rate(term, payment, principal, pay_early).alias(
                "implied_rate"
            ),
        )
    )
