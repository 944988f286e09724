"""Impute each domain's traffic for hours that were never loaded."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count

from viewtally.functions import clock
from viewtally.functions.clock import HOURS_PER_DAY
from viewtally.operators.components import find_component_roots
from viewtally.operators.series import Timeline
from viewtally.operators.views import select_valid_views, sum_views_by

_TOLERANCE = 1e-10
# Steps are clipped to 1 in log space. This limit covers a chain of 24 ratios of 64-bit sums.
_MAX_ITERATIONS = 5000


def impute_missing_hours(
    fact: DataFrame, ledger: DataFrame, min_observed_percent: int = 90
) -> DataFrame:
    """Compute ``estimated_views`` per domain for each hour missing from the ledger.

    Only domains with views in at least ``min_observed_percent`` of loaded hours are included.
    Views are modelled as a date factor times an hour-of-day factor, fitted to the hours in which
    the domain has views. The estimate is null if the date and hour of day are not connected in the
    graph of observed hours. A task receives only a domain's totals, one value per loaded hour.
    """
    loaded_hours = Timeline.of(ledger).hours

    def impute_domain(observed: pa.Table) -> pa.Table:
        gaps = np.setdiff1d(
            np.arange(loaded_hours[0], loaded_hours[-1], dtype=np.int32), loaded_hours
        )
        hours = observed["epoch_hour"].to_numpy()
        views = observed["views"].to_numpy()
        estimates = pa.array(_fit_and_impute(hours, views, gaps), from_pandas=True)
        domain = pa.repeat(observed["domain"][0], len(gaps))
        return pa.table(
            {"domain": domain, "epoch_hour": gaps, "estimated_views": estimates}
        )

    observed_hours = count("*").over(Window.partitionBy("domain"))
    return (
        sum_views_by(select_valid_views(fact, ledger), "domain", "date", "hour")
        .select("domain", clock.epoch_hour().alias("epoch_hour"), "views")
        .withColumn("observed", observed_hours)
        .where(100 * col("observed") >= min_observed_percent * len(loaded_hours))
        .groupBy("domain")
        .applyInArrow(
            impute_domain, "domain STRING, epoch_hour INT, estimated_views DOUBLE"
        )
        .select(
            "domain",
            *clock.epoch_hour_to_date_and_hour("epoch_hour"),
            "estimated_views"
        )
    )


def _fit_and_impute(
    hours: np.ndarray, views: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Fit the date and hour-of-day factors and return their product for each hour in ``gaps``.

    Given the hour factors, each date factor follows from that date's total. The 24 log hour factors
    are fitted by Newton's method, which converges even when hours are only weakly coupled. Raises
    ``ArithmeticError`` if the fit does not converge to the observed marginal totals.
    """
    days, day_index = np.unique(hours // HOURS_PER_DAY, return_inverse=True)
    observed = np.zeros((len(days), HOURS_PER_DAY))
    observed[day_index, hours % HOURS_PER_DAY] = views
    roots = find_component_roots(
        hours % HOURS_PER_DAY, HOURS_PER_DAY + day_index, HOURS_PER_DAY + len(days)
    )
    # Factors are identifiable only up to scale, so fix one hour per connected component at 1.
    is_free = roots[:HOURS_PER_DAY] != np.arange(HOURS_PER_DAY)

    hour_factors = np.ones(HOURS_PER_DAY)
    step_size = np.inf
    for _ in range(_MAX_ITERATIONS):
        normalizers = (observed > 0) @ hour_factors
        shares = (observed > 0) * hour_factors / normalizers[:, None]
        day_factors = observed.sum(1) / normalizers
        # Use pairwise flows between hours to avoid catastrophic cancellation between large sums.
        flows = observed.T @ shares
        coupling = shares.T * observed.sum(1) @ shares
        np.fill_diagonal(coupling, 0)
        residuals = (flows - flows.T).sum(1)
        hessian = np.diag(coupling.sum(1)) - coupling
        step = np.linalg.solve(hessian[is_free][:, is_free], residuals[is_free])
        step_size, prev_step_size = np.abs(step).max(initial=0), step_size
        # Near the solution, steps shrink quadratically until rounding error dominates.
        step_converged = step_size <= _TOLERANCE or prev_step_size <= step_size < 1e-3
        if step_converged and (np.abs(residuals) <= _TOLERANCE * observed.sum(0)).all():
            break
        hour_factors[is_free] *= np.exp(step / max(step_size, 1))
    else:
        raise ArithmeticError("The factors of dates and hours did not converge.")

    gap_hour = gaps % HOURS_PER_DAY
    gap_day = np.minimum(np.searchsorted(days, gaps // HOURS_PER_DAY), len(days) - 1)
    is_day_observed = days[gap_day] == gaps // HOURS_PER_DAY
    is_connected = is_day_observed & (roots[gap_hour] == roots[HOURS_PER_DAY + gap_day])
    return np.where(is_connected, day_factors[gap_day] * hour_factors[gap_hour], np.nan)
