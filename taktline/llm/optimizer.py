"""Adam optimizer used to fit the small classifiers."""

from collections.abc import Callable, Sequence

import numpy as np


def minimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rates: Sequence[float],
) -> None:
    """Minimize a loss by updating ``parameters`` in place, each with its own learning rate that decays linearly to zero.

    ``gradient_fn`` returns one gradient per parameter, evaluated at the current values (Kingma and Ba, "Adam", 2015).
    """
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        rate_scale = (
            (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment, rate in zip(
            parameters, gradient_fn(), first_moments, second_moments, rates, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= (
                rate * rate_scale * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
