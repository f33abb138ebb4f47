"""L1-regularized (lasso) logistic regression for small datasets, using an active-set Newton method.

Rule features are highly correlated and can separate the classes perfectly. Gradient methods then need
hundreds of passes, each a Spark job, whereas this solver runs quickly on the distinct rows of a bounded sample.
"""

import numpy as np

_TOLERANCE = 0.01
_MAX_ITERATIONS = 2000
_COLUMNS_PER_STEP, _SWEEPS_PER_STEP = 4, 20


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the mean log loss plus ``penalty`` times the weights' L1 norm.

    ``counts`` is the number of examples each row represents. The fit converges when no gradient component
    violates the optimality conditions by more than 1% of the penalty. Raises ``RuntimeError`` if it does not converge.
    """
    design = np.column_stack([np.ones(len(labels), features.dtype), features])
    sample_weights = counts / counts.sum()
    penalties = np.append(0, np.full(features.shape[1], penalty))
    weights, margins = np.zeros(len(penalties)), np.zeros(len(labels))

    def loss(weights: np.ndarray, margins: np.ndarray) -> float:
        return sample_weights @ (
            np.logaddexp(0, margins) - labels * margins
        ) + penalties @ np.abs(weights)

    for _ in range(_MAX_ITERATIONS):
        probabilities = np.exp(-np.logaddexp(0, -margins))
        gradient = np.einsum(
            "r,rc->c", sample_weights * (probabilities - labels), design
        )
        violations = np.where(
            weights == 0,
            np.abs(gradient) - penalties,
            np.abs(gradient + penalties * np.sign(weights)),
        )
        if violations.max() <= _TOLERANCE * penalty:
            return float(weights[0]), weights[1:]

        active = np.union1d(
            np.flatnonzero(weights),
            np.argsort(-violations, kind="stable")[:_COLUMNS_PER_STEP],
        )
        columns = design[:, active].astype(float)
        hessian = (
            columns.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ columns + 1e-12 * np.eye(len(active))
        step = np.zeros_like(weights)
        step[active] = (
            _run_coordinate_descent(
                weights[active], gradient[active], hessian, penalties[active]
            )
            - weights[active]
        )
        margin_step = columns @ step[active]
        while loss(weights + step, margins + margin_step) > loss(weights, margins):
            step, margin_step = step / 2, margin_step / 2
        weights, margins = weights + step, margins + margin_step
    raise RuntimeError(f"the weights did not settle in {_MAX_ITERATIONS} steps")


def _run_coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run coordinate descent on the penalized quadratic approximation around ``weights``."""
    for _ in range(_SWEEPS_PER_STEP):
        for column, curvature in enumerate(hessian.diagonal()):
            linear_term = weights[column] * curvature - gradient[column]
            new_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - penalties[column], 0)
                / curvature
            )
            gradient += hessian[column] * (new_weight - weights[column])
            weights[column] = new_weight
    return weights
