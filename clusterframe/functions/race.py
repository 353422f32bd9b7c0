"""Weighted sampling of points using an exponential race.

Each point draws an exponentially distributed budget that decreases at a rate equal to its mass.
Selecting the first point to reach zero samples with probability proportional to mass. Because the
exponential distribution is memoryless, the remaining budgets can be reused when the masses change.
"""

import numpy as np

from clusterframe.functions.draws import derive_seed, uniform_array

# If the total mass is at most this value, or infinite, uncovered points are sampled uniformly.
NEGLIGIBLE_MASS = 1e-8


def first_pick_seed(seed: int) -> int:
    """Derive the seed for the uniform draws that select the first point."""
    return derive_seed(seed, "first pick")


def draw_exponential_budgets(ids: np.ndarray, seed: int) -> np.ndarray:
    """Draw an exponentially distributed budget for each point."""
    return -np.log(uniform_array(ids, derive_seed(seed, "race")))


def time_left(budgets: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Return the time until each budget is exhausted, or infinity where the rate is 0."""
    with np.errstate(over="ignore"):
        return np.divide(
            budgets.clip(0), rates, out=np.full(len(rates), np.inf), where=rates > 0
        )


def is_usable_mass(total_mass):
    """Check whether a total mass allows weighted sampling (element-wise for arrays)."""
    return (total_mass > NEGLIGIBLE_MASS) & (total_mass < np.inf)


def point_masses(weights: np.ndarray, dist2: np.ndarray) -> np.ndarray:
    """Return each point's weight times its squared distance, or infinity on overflow."""
    with np.errstate(over="ignore"):
        return np.multiply(weights, dist2, out=np.zeros(len(dist2)), where=weights > 0)
