"""Test the loan reports against month-by-month reference calculations."""

import numpy as np
import pytest

from tapeloom.plans import loans
from tests.support import (
    assert_same_rows,
    filter_finite_rows,
    to_sorted_pandas,
    read,
    write_tables,
)


def load_valid_loans(data_dir):
    loans_pdf = filter_finite_rows(
        read(data_dir, "margin_loans"), ["principal", "monthly_rate", "n_months"]
    )
    return loans_pdf.query(
        "principal > 0 and monthly_rate >= 0 and n_months > 0"
    ).astype({"n_months": int})


def quoted_present_value(loan, rate):
    return (
        loan.quoted_payment
        / (1 + rate) ** (np.arange(loan.n_months) + 1 - loan.pay_early)
    ).sum()


def test_loan_schedule(spark, data):
    expected = []
    for loan in load_valid_loans(data).itertuples():
        payment = (
            loan.principal
            / (
                (1 + loan.monthly_rate)
                ** -(np.arange(loan.n_months) + 1 - loan.pay_early)
            ).sum()
        )
        balance = loan.principal
        for month in range(1, loan.n_months + 1):
            interest = (
                0.0 if loan.pay_early and month == 1 else balance * loan.monthly_rate
            )
            balance -= payment - interest
            expected.append(
                (loan.loan_id, month, payment, interest, payment - interest, balance)
            )
    assert_same_rows(loans.loan_schedule(spark, data), expected, atol=1e-5)


def test_loan_implied_terms(spark, data):
    quoted_loans = filter_finite_rows(load_valid_loans(data), ["quoted_payment"]).query(
        "quoted_payment > 0"
    )
    actual = to_sorted_pandas(loans.loan_implied_terms(spark, data)).merge(
        quoted_loans, how="outer", validate="1:1"
    )
    for loan in actual.itertuples():
        rate = loan.monthly_rate
        pmt = loan.quoted_payment * (1 + loan.monthly_rate * loan.pay_early)
        assert loan.present_value == pytest.approx(quoted_present_value(loan, rate))
        assert loan.future_balance == pytest.approx(
            (loan.principal - quoted_present_value(loan, rate))
            * (1 + rate) ** loan.n_months,
            abs=1e-5,
        )
        if pmt <= loan.principal * rate:
            assert np.isnan(loan.payoff_months)
        else:
            months = (
                np.log(pmt / (pmt - loan.principal * rate)) / np.log1p(rate)
                if rate
                else loan.principal / pmt
            )
            assert loan.payoff_months == pytest.approx(months)
        if loan.pay_early and (
            loan.n_months == 1 or loan.quoted_payment >= loan.principal
        ):
            assert np.isnan(loan.implied_rate)
        else:
            assert quoted_present_value(loan, loan.implied_rate) == pytest.approx(
                loan.principal, rel=1e-10
            )


def test_implied_rate_edge_cases(spark, tmp_path):
    terms = [
        (1, False, 250.0),
        (1, False, 1.0),
        (10, False, 10.0),
        (1, True, 100.0),
        (5, True, 100.0),
    ]
    data_dir = write_tables(
        tmp_path,
        margin_loans=[(i, "A", 100.0, 0.0, *term) for i, term in enumerate(terms)],
    )
    rates = loans.loan_implied_terms(spark, data_dir).select("loan_id", "implied_rate")
    assert_same_rows(rates, list(enumerate([1.5, -0.99, 0.0, None, None])))


def test_cash_flow_valuation(spark, data):
    expected = []
    for loan_id, flows in (
        read(data, "margin_loans")[["loan_id", "cash_flows"]].dropna().to_numpy()
    ):
        if len(flows) > 1 and np.isfinite(flows).all():
            t, irr, mirr = np.arange(len(flows)), None, None
            if flows.min() < 0 < flows.max():
                roots = [
                    root.real
                    for root in np.roots(flows)
                    if abs(root.imag) < 1e-9 and root.real > 0
                ]
                irr = min((root - 1 for root in roots), key=abs, default=None)
                mirr = (
                    flows.clip(0) @ 1.004**-t / ((-flows).clip(0) @ 1.006**-t)
                ) ** (1 / t[-1]) * 1.004 - 1
            expected.append((loan_id, len(flows), flows @ 1.005**-t, irr, mirr))
    assert_same_rows(loans.cash_flow_valuation(spark, data), expected, atol=1e-8)
