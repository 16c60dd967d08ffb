"""The local coefficient solver reuses per-row exponentials across iterations and is stable at extreme log-odds."""

from types import SimpleNamespace

import numpy as np
import pytest

from stockwright.ml import likelihood

SLOTS, RUN = 20, 50


def random_block():
    rng = np.random.default_rng(1)
    num_rows = SLOTS * RUN
    numeric_features = np.array(
        [np.ones(num_rows), rng.normal(size=num_rows)], np.float32
    )
    labels = (numeric_features[1] + rng.logistic(size=num_rows) > 1).astype(np.int8)
    coef_indices = np.full((1, num_rows), 2)
    weights = (1 + labels).astype(np.float32)
    return (
        labels,
        weights,
        numeric_features,
        coef_indices,
        np.arange(SLOTS),
        np.full(SLOTS, RUN),
    )


def test_solver_computes_one_exponential_per_row(monkeypatch):
    block, input_lengths = random_block(), []
    for func in (np.exp, np.tanh):
        monkeypatch.setattr(
            np,
            func.__name__,
            lambda x, func=func: input_lengths.append(len(x)) or func(x),
        )
    likelihood.solve_local_coefficients(block, np.array([2.0, 1.0, 0.5]))
    assert input_lengths.count(SLOTS * RUN) == 1


@pytest.mark.parametrize("slope", [1.0, 1e4])
def test_loss_is_evaluated_at_optimal_local_coefficients(slope):
    block = random_block()
    shared = np.array([2.0, slope, 0.5])
    labels, weights, *_ = block
    with np.errstate(all="raise"):
        local, logits = likelihood.solve_local_coefficients(block, shared)
        ((loss, _),) = likelihood.loss_totals(
            [block], SimpleNamespace(value=shared), False
        )
    residuals = weights * ((1 + np.tanh(logits / 2)) / 2 - labels)
    assert local == pytest.approx(-residuals.reshape(SLOTS, RUN).sum(axis=1), abs=1e-6)
    assert loss == pytest.approx(
        weights @ (np.logaddexp(0, logits) - labels * logits) + local @ local / 2,
        rel=1e-12,
    )
