"""Normal and Student's t distributions as JVM expressions.

The functions take column names because each references its arguments many times. Tail probabilities call the
special functions of Commons Math, which ships with Spark; they are intended for aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from statlens.functions.columns import quoted

# Probabilities below double-precision machine epsilon are reported as 0.
MIN_REPORTED_PROBABILITY = 2.2e-16

# Numerator and denominator coefficients of Wichura's (1988) normal quantile, lowest power first.
_CENTRAL_COEFFICIENTS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123093,
        0.0012426609473880784386,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)


def _rational_function_sql(coefficients: Sequence[Sequence[float]], x: str) -> str:
    def horner(terms: Sequence[float]) -> str:
        return reduce(
            lambda acc, term: f"({acc} * ({x}) + {term!r}D)",
            reversed(terms[:-1]),
            f"{terms[-1]!r}D",
        )

    return " / ".join(map(horner, coefficients))


def _special_function_sql(function: str, *args: str) -> str:
    class_name, method = function.split(".")
    double_args = ", ".join(f"double({arg})" for arg in args)
    return f"double(reflect('org.apache.commons.math3.special.{class_name}', '{method}', {double_args}))"


def _student_two_sided_sql(t: str, dof: str) -> str:
    # For very large degrees of freedom the beta argument rounds towards 1, while the normal approximation becomes exact.
    normal = _special_function_sql(
        "Erf.erfc", f"abs({t}) * (1 - 0.25D / {dof}) / sqrt(2 + {t} * {t} / {dof})"
    )
    beta = _special_function_sql(
        "Beta.regularizedBeta", f"{dof} / ({dof} + {t} * {t})", f"{dof} / 2", "0.5"
    )
    return f"CASE WHEN {t} IS NULL THEN NULL WHEN {dof} > 1e6 THEN {normal} WHEN {dof} > 0 THEN {beta} END"


def normal_quantile(probability: str) -> Column:
    """Return the standard normal quantile of a probability strictly between 0 and 1. Cheap enough to run per row."""
    p = quoted(probability)
    r = f"sqrt(-ln(least({p}, 1 - {p})))"
    return expr(
        f"""
        CASE WHEN abs({p} - 0.5D) <= 0.425D
               THEN ({p} - 0.5D) * {_rational_function_sql(_CENTRAL_COEFFICIENTS, f"0.180625D - ({p} - 0.5D) * ({p} - 0.5D)")}
             WHEN {r} <= 5 THEN sign({p} - 0.5D) * {_rational_function_sql(_TAIL_COEFFICIENTS, f"{r} - 1.6D")}
             ELSE sign({p} - 0.5D) * {_rational_function_sql(_FAR_TAIL_COEFFICIENTS, f"{r} - 5")} END"""
    )


def normal_tail(z: str, upper: bool = True) -> Column:
    """Return the standard normal upper-tail probability at ``z``, or the lower tail if ``upper`` is false."""
    erfc = _special_function_sql(
        "Erf.erfc", f"{'' if upper else '-'}{quoted(z)} / sqrt(2)"
    )
    return expr(f"CASE WHEN {quoted(z)} IS NOT NULL THEN {erfc} / 2 END")


def student_two_sided(t: str, dof: str) -> Column:
    """Return the two-sided p-value of a t statistic, or null unless the degrees of freedom are positive."""
    return expr(_student_two_sided_sql(quoted(t), quoted(dof)))


def student_critical(dof: str, confidence: float = 0.95) -> Column:
    """Return the two-sided critical t value for ``confidence``, using Newton's method on log p-value against log t."""
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    dof = quoted(dof)
    p_value = _student_two_sided_sql("t", dof)
    log_beta = _special_function_sql("Beta.logBeta", f"{dof} / 2", "0.5")
    density = f"exp(-({dof} + 1) / 2 * log1p(t * t / {dof}) - {log_beta}) / sqrt({dof})"
    initial_guess = NormalDist().inv_cdf((1 + confidence) / 2)
    newton_step = f"t * exp(ln({p_value} / {1 - confidence!r}D) * {p_value} / (2 * t * {density}))"
    return expr(
        f"CASE WHEN {dof} > 0 THEN aggregate(sequence(1, 6), {initial_guess!r}D, (t, step) -> {newton_step}) END"
    )


def zero_small_probability(probability: Column) -> Column:
    """Replace probabilities below ``MIN_REPORTED_PROBABILITY`` with 0, since they are too small to be meaningful."""
    return when(probability < MIN_REPORTED_PROBABILITY, 0.0).otherwise(probability)
