"""Time-value-of-money functions for loan and cash flow tables.

Rates are per period. Principals and payments are positive amounts. ``in_advance`` is true when payments are due at the
start of each period (annuity due) rather than at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.functions.numeric import Operand, as_column

# Enough bisection steps to reach full double precision.
_BISECTION_ITERATIONS = 60


def annuity_factor(rate: Column, periods: Column) -> Column:
    """Return the present value of 1 paid at the end of each period."""
    return F.when(rate == 0, periods).otherwise(
        -F.expm1(-periods * F.log1p(rate)) / rate
    )


def _timing_factor(rate: Column, in_advance: Column) -> Column:
    return F.when(in_advance, 1 + rate).otherwise(1.0)


def present_value(
    rate: Column, periods: Column, payment: Column, in_advance: Column
) -> Column:
    """Return the present value of a series of level payments."""
    return payment * _timing_factor(rate, in_advance) * annuity_factor(rate, periods)


def level_payment(
    rate: Column, periods: Column, principal: Column, in_advance: Column
) -> Column:
    """Return the payment that repays a loan in exactly ``periods`` instalments."""
    return principal / (
        _timing_factor(rate, in_advance) * annuity_factor(rate, periods)
    )


def future_balance(
    rate: Column,
    periods: Column,
    payment: Column,
    principal: Column,
    in_advance: Column,
) -> Column:
    """Return the outstanding balance after the last period; negative if the loan was overpaid."""
    return (principal - present_value(rate, periods, payment, in_advance)) * F.pow(
        1 + rate, periods
    )


def remaining_balance(
    rate: Column, periods: Column, payment: Column, period_no: Column
) -> Column:
    """Return the balance just after a level payment, computed as the present value of the remaining payments."""
    return payment * annuity_factor(rate, periods - period_no)


def interest_payment(
    rate: Column,
    periods: Column,
    payment: Column,
    period_no: Column,
    in_advance: Column,
) -> Column:
    """Return the interest portion of a level payment. The rest repays principal."""
    return F.when(in_advance & (period_no == 1), 0.0).otherwise(
        rate * remaining_balance(rate, periods, payment, period_no - 1)
    )


def payoff_periods(
    rate: Column, payment: Column, principal: Column, in_advance: Column
) -> Column:
    """Return the number of periods needed to repay a loan, or null if the payment doesn't exceed the interest."""
    adjusted_payment = payment * _timing_factor(rate, in_advance)
    interest = principal * rate
    periods = F.log1p(interest / (adjusted_payment - interest)) / F.log1p(rate)
    return F.when(
        adjusted_payment > interest,
        F.when(rate == 0, principal / adjusted_payment).otherwise(periods),
    )


def implied_rate(
    periods: Column, payment: Column, principal: Column, in_advance: Column
) -> Column:
    """Solve for the rate above -1 at which the payments' present value equals the principal; null unless unique.

    With ``m`` deferred payments and a target annuity factor ``v``, ``ln(1 + rate)`` lies between ``ln(m / v) / m``
    and ``ln(m / v)``. Present value decreases monotonically over that bracket, so bisection always converges.
    """
    n_deferred = periods - in_advance.cast("int")
    target_factor = (principal - in_advance.cast("int") * payment) / payment
    bound = F.log(n_deferred / target_factor)

    def bisect(log_growth: Column, step: Column) -> Column:
        is_too_low = (
            F.try_divide(-F.expm1(-n_deferred * log_growth), F.expm1(log_growth))
            > target_factor
        )
        return log_growth + F.when(is_too_low, step).otherwise(-step)

    steps = F.transform(
        F.array_repeat(F.abs(bound), _BISECTION_ITERATIONS),
        lambda width, i: width / F.pow(2.0, i + 2),
    )
    return F.when(
        (n_deferred > 0) & (target_factor > 0),
        F.expm1(F.aggregate(steps, bound / 2, bisect)),
    )


def net_present_value(flows: Column | str, rate: Operand) -> Column:
    """Return the net present value (NPV) of an array of cash flows. The first cash flow is not discounted."""
    growth = 1 + as_column(rate)
    return F.aggregate(
        F.reverse(flows), F.lit(0.0), lambda acc, flow: flow + acc / growth
    )


def modified_rate_of_return(
    flows: Column | str, finance_rate: float, reinvest_rate: float
) -> Column:
    """Return the modified internal rate of return (MIRR), or null unless there are both inflows and outflows.

    Outflows are financed at ``finance_rate`` and inflows are reinvested at ``reinvest_rate``.
    """
    inflows_pv = net_present_value(
        F.transform(flows, lambda flow: F.greatest(flow, F.lit(0.0))), reinvest_rate
    )
    outflows_pv = net_present_value(
        F.transform(flows, lambda flow: F.greatest(-flow, F.lit(0.0))), finance_rate
    )
    growth = F.pow(F.try_divide(inflows_pv, outflows_pv), 1 / (F.size(flows) - 1))
    return F.when(
        (F.array_min(flows) < 0) & (F.array_max(flows) > 0),
        growth * (1 + reinvest_rate) - 1,
    )


def internal_rate_of_return(flows: Column | str) -> Column:
    """Solve for the internal rate of return (IRR): the rate above -1 at which finite cash flows have zero NPV.

    Returns the solution closest to 0 if there are several, or null if there is none.
    """

    def solve(batch: pa.Array) -> pa.Array:
        flow_series = [
            np.trim_zeros(np.array(flows or [], dtype=float))
            for flows in batch.to_pylist()
        ]
        positive_rate = 1 / _largest_unit_roots(flow_series) - 1
        negative_rate = _largest_unit_roots([flows[::-1] for flows in flow_series]) - 1
        return pa.array(
            np.where(
                np.isnan(positive_rate) | (-negative_rate < positive_rate),
                negative_rate,
                positive_rate,
            ),
            from_pandas=True,
        )

    return F.arrow_udf(solve, "double")(as_column(flows))


def _largest_unit_roots(polynomials: list[np.ndarray]) -> np.ndarray:
    """Return each polynomial's largest root in (0, 1], or NaN. Coefficients are in order of increasing degree.

    The number of such roots is at most the number of sign changes in the cumulative sums of the coefficients
    (Norstrom, 1972). Nearly all cash flow series have at most one and are solved by vectorised bisection; only the
    rest need an eigenvalue solver.
    """
    roots = np.full(len(polynomials), np.nan)
    single_root_indices = []
    for index, coefficients in enumerate(polynomials):
        if len(coefficients) < 2:
            continue
        cumulative_sums = coefficients.cumsum()
        is_positive = cumulative_sums[cumulative_sums != 0] > 0
        sign_changes = np.count_nonzero(is_positive[1:] != is_positive[:-1])
        if abs(cumulative_sums[-1]) <= 1e-14 * np.abs(coefficients).sum():
            roots[index] = 1.0
        elif sign_changes == 1:
            single_root_indices.append(index)
        elif sign_changes > 1:
            all_roots = np.polynomial.polynomial.polyroots(coefficients)
            real_roots = all_roots.real[
                (np.abs(all_roots.imag) < 1e-7)
                & (all_roots.real > 0)
                & (all_roots.real <= 1)
            ]
            # The solver returns a double root as two nearby values; their mean is accurate.
            roots[index] = (
                real_roots[real_roots > real_roots.max() - 2e-7].mean()
                if len(real_roots)
                else np.nan
            )
    if single_root_indices:
        roots[single_root_indices] = _bisect_unit_interval(
            [polynomials[index] for index in single_root_indices]
        )
    return roots


def _bisect_unit_interval(polynomials: list[np.ndarray]) -> np.ndarray:
    lengths = np.array([len(coefficients) for coefficients in polynomials])
    starts = lengths.cumsum() - lengths
    coefficients = np.concatenate(polynomials)
    powers = np.arange(len(coefficients)) - starts.repeat(lengths)
    roots = np.full(len(polynomials), 0.5)
    for step_exponent in range(2, _BISECTION_ITERATIONS + 2):
        values = np.add.reduceat(coefficients * roots.repeat(lengths) ** powers, starts)
        roots += np.sign(values) * np.sign(coefficients[starts]) * 0.5**step_exponent
    return roots
