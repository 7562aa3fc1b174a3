"""Student's t distribution, for use on aggregated rows.

Spark SQL has no built-in equivalent, so the special functions come from Apache Commons Math,
which is always on the Spark classpath.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# From this threshold up, the incomplete beta function loses precision and the normal
# approximation is accurate to 1e-10.
_NORMAL_APPROX_MIN_DEGREES = 1e6
_BISECTION_ITERATIONS = 60


def two_sided_p(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value for the statistic ``t`` with ``dof`` degrees of freedom."""
    dof, t_squared = dof.cast("double"), t * t
    beta_x = dof / (dof + t_squared)
    exact_p = _call_special_function(
        "Beta", "regularizedBeta", beta_x, dof / 2, F.lit(0.5)
    )
    # Abramowitz and Stegun, Handbook of Mathematical Functions, 26.7.8.
    z = F.abs(t) * (1 - 0.25 / dof) / F.sqrt(1 + t_squared / (2 * dof))
    approx_p = _call_special_function("Erf", "erfc", z / math.sqrt(2))
    is_defined = t.isNotNull() & (dof > 0)
    return F.when(
        is_defined,
        F.when(dof < _NORMAL_APPROX_MIN_DEGREES, exact_p).otherwise(approx_p),
    )


def critical_value(confidence: float, dof: Column) -> Column:
    """Return the two-sided critical value of ``t`` for the given confidence level.

    Bisection runs on ``atan(t)``, so no upper bound on ``t`` is needed.
    """
    if not 0 < confidence < 1:
        raise ValueError("The confidence must lie between 0 and 1")

    def bisect_step(angle: Column, step: Column) -> Column:
        midpoint = angle + math.pi / 2 / F.pow(2.0, step)
        return F.when(
            two_sided_p(F.tan(midpoint), dof) > 1 - confidence, midpoint
        ).otherwise(angle)

    angle = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)), F.lit(0.0), bisect_step
    )
    return F.when(dof > 0, F.tan(angle))


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    return F.reflect(java_class, F.lit(method), *args).cast("double")
