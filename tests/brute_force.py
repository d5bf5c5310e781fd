"""Row-level NumPy reference implementation of training that shares no code with the library."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

Scorer = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Problem:
    """Raw features, labels, group columns and the training row mask."""

    x: np.ndarray
    y: np.ndarray
    groups: pd.DataFrame
    ids: np.ndarray
    train: np.ndarray

    @classmethod
    def of(cls, df: pd.DataFrame, label_col: str, group_cols: Sequence[str]) -> Problem:
        """Build from a DataFrame whose first column is the ID. Columns other than the ID, label and groups are features."""
        df = df[
            df.notna().all(axis=1) & np.isfinite(df.select_dtypes("number")).all(axis=1)
        ]
        df = df.reset_index(drop=True)
        x = pd.get_dummies(
            df.drop(columns=[df.columns[0], label_col, *group_cols])
        ).to_numpy(float)
        return cls(
            x,
            df[label_col].to_numpy(float),
            df[list(group_cols)],
            df.iloc[:, 0].to_numpy(),
            x[:, 0] < np.inf,
        )

    @property
    def design(self) -> np.ndarray:
        """The design matrix: an intercept and the standardised features, excluding any that are constant in training."""
        x_train = self.x[self.train]
        is_nonconstant = x_train.min(axis=0) < x_train.max(axis=0)
        return add_intercept(
            (self.x - x_train.mean(axis=0))[:, is_nonconstant]
            / x_train.std(axis=0)[is_nonconstant]
        )

    def holding_out_a_quarter(self, seed: int) -> Problem:
        digests = pd.Series(
            [hashlib.md5(f"{seed}:{key}".encode()).hexdigest() for key in self.ids]
        )
        strata = (
            self.groups.iloc[:, 0]
            if self.groups.shape[1] == 1
            else np.zeros(len(digests))
        )
        train_mask = np.ones(len(digests), bool)
        for _, stratum in digests.groupby(strata):
            train_mask[stratum.sort_values().index[: math.ceil(len(stratum) / 4)]] = (
                False
            )
        return replace(self, train=train_mask)

    def balanced_weights(self) -> np.ndarray:
        group = self.groups.iloc[:, 0]
        return 1 / (group.nunique() * group.map(group.value_counts()).to_numpy(float))


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(score, -700)))


def log_losses(y: np.ndarray, score: np.ndarray) -> np.ndarray:
    p = np.clip(probability(score), 1e-15, 1 - 1e-15)
    return -y * np.log(p) - (1 - y) * np.log(1 - p)


def least_squares(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq((x.T * w) @ x, x.T @ (w * y), rcond=1e-12)[0]


def paired(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    positive_beta, negative_beta = np.linalg.lstsq(
        x, np.column_stack([y * w, (1 - y) * w]), rcond=1e-9
    )[0].T
    return positive_beta - negative_beta


def logistic(
    x: np.ndarray, y: np.ndarray, w: np.ndarray, ridge: np.ndarray | float = 0.0
) -> np.ndarray:
    beta = np.zeros(x.shape[1])
    for _ in range(60):
        p = probability(x @ beta)
        hessian = (x.T * (w * p * (1 - p))) @ x + ridge * np.eye(len(beta))
        step = np.linalg.lstsq(
            hessian, x.T @ (w * (y - p)) - ridge * beta, rcond=1e-13
        )[0]
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def fit_lasso_logistic(
    x: np.ndarray, y: np.ndarray, w: np.ndarray, lasso: np.ndarray
) -> np.ndarray:
    beta = np.zeros(x.shape[1])
    step_size = 4 / np.linalg.eigvalsh((x.T * w) @ x)[-1]
    while True:
        updated_beta = beta + step_size * x.T @ (w * (y - probability(x @ beta)))
        previous_beta = beta
        beta = np.sign(updated_beta) * np.maximum(
            np.abs(updated_beta) - step_size * lasso, 0
        )
        if np.abs(beta - previous_beta).max() < 1e-13:
            return beta


def greedy_tree_error(x: np.ndarray, target: np.ndarray, depth: int) -> float:
    """Return the squared error of a tree that greedily picks the best single-feature split at each node."""
    splits = (
        [values <= threshold for values in x.T for threshold in np.unique(values)[:-1]]
        if depth
        else []
    )
    if not splits:
        return target.var() * len(target)
    left_mask = min(
        splits,
        key=lambda mask: target[mask].var() * mask.sum()
        + target[~mask].var() * (~mask).sum(),
    )
    return sum(
        greedy_tree_error(x[mask], target[mask], depth - 1)
        for mask in (left_mask, ~left_mask)
    )


def _row_losses(
    metric: str, y: np.ndarray, score: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row losses and a mask of the rows included in the denominator."""
    denominator_mask = {"FP": y == 0, "FN": y == 1}.get(
        metric[:2], np.ones(len(y), bool)
    )
    if metric == "MSE":
        return (y - score) ** 2, denominator_mask
    if metric == "Log-Loss":
        return log_losses(y, score), denominator_mask
    misclassified = ((score > 0) != y) * denominator_mask * 1.0
    return (
        misclassified * log_losses(y, score)
        if metric.endswith("Log-Loss")
        else misclassified
    ), denominator_mask


def play(
    problem: Problem,
    learner: Scorer,
    metrics: Sequence[str],
    rounds: int,
    cap: float | None = None,
    equal: bool = False,
    step: float = 1.0,
    stop: float = 0.0,
    penalty: Callable[[np.ndarray], float] = lambda _: 0.0,
) -> pd.DataFrame:
    """Train on ``metrics[0]`` and return the history, excluding population rows."""
    x = problem.design
    y = problem.y
    train_mask = problem.train
    n_train = train_mask.sum()
    group_types = list(problem.groups)
    group_masks = {
        (group_type, value): (column == value).to_numpy(bool)
        for group_type, column in problem.groups.items()
        for value in column.unique()
    }
    row_indices = {
        (split, *group): np.flatnonzero(group_mask & split_mask)
        for split, split_mask in (("train", train_mask), ("validation", ~train_mask))
        for group, group_mask in {
            **group_masks,
            ("population", "all"): train_mask | ~train_mask,
        }.items()
        if (group_mask & split_mask).any()
    }
    shares = {
        group: len(row_indices["train", *group]) / n_train
        for group in group_masks
        if ("train", *group) in row_indices
    }
    group_weights = dict(shares)
    multipliers = dict.fromkeys(shares, 0.0)
    one_sided = metrics[0][:2] in ("FP", "FN") and (equal or cap is not None)
    loss_mask = _row_losses(metrics[0], y, y)[1]
    records, previous_w = [], None
    for t in range(1, rounds + 1):
        w = np.full(len(y), one_sided / n_train)
        for group in shares:
            indices = row_indices["train", *group]
            indices = indices[loss_mask[indices]] if one_sided else indices
            w[indices] += (
                (multipliers if one_sided else group_weights)[group]
                / max(len(indices), 1)
                / len(group_types)
            )
        w = w[train_mask]
        shifted = bool(learner is not paired and w.min() < 0)
        w = w - w.min() if shifted else w
        if t > 3 and np.abs(w - previous_w).max() < stop:
            break
        beta = learner(x[train_mask], y[train_mask], w)
        previous_w = w
        score = x @ beta
        penalty_term = penalty(beta)

        errors = {}
        for metric in metrics:
            loss, denominator_mask = _row_losses(metric, y, score)
            loss = loss + penalty_term * (metric == "Log-Loss")
            for key, indices in row_indices.items():
                errors[metric, *key] = (
                    loss[indices].sum() / denominator_mask[indices].sum()
                    if denominator_mask[indices].any()
                    else np.nan
                )
        eta = step / math.sqrt(t) / np.abs(y).max() ** 2
        target = (
            _row_losses(metrics[0], y, score)[0][train_mask].mean() if equal else cap
        )
        for group in shares:
            error = errors[metrics[0], "train", *group]
            if np.isnan(error):
                continue
            if target is None:
                group_weights[group] *= math.exp(eta * error)
            else:
                multipliers[group] = max(
                    -np.inf if equal else 0, multipliers[group] + eta * (error - target)
                )
        for group_type in group_types:
            groups = [group for group in shares if group[0] == group_type]
            weight_sum = sum(group_weights[g] for g in groups)
            multiplier_sum = sum(multipliers[g] for g in groups)
            for g in groups:
                group_weights[g] = (
                    group_weights[g] / weight_sum
                    if target is None
                    else shares[g] * (1 - equal * multiplier_sum) + multipliers[g]
                )
        records += [
            (
                t,
                *key,
                len(row_indices[key[1:]]),
                error,
                group_weights.get(key[2:]),
                multipliers.get(key[2:]),
                shifted,
            )
            for key, error in errors.items()
        ]
    return _as_history(records)


def _as_history(records: list[tuple]) -> pd.DataFrame:
    series_keys = ["metric", "split_name", "group_type", "group_value"]
    column_names = [
        "round_no",
        *series_keys,
        "row_count",
        "round_error",
        "weight",
        "multiplier",
        "shifted",
    ]
    history_df = pd.DataFrame(records, columns=column_names)
    errors = history_df.groupby(series_keys, sort=False).round_error
    history_df = history_df.assign(
        mixture_error=errors.cumsum() / history_df.round_no,
        first_error=errors.transform("first"),
    )
    population_errors = (
        history_df[history_df.group_type == "population"]
        .set_index(["round_no", "metric", "split_name"])
        .mixture_error
    )
    history_df = history_df[history_df.group_type != "population"]
    population_metric = history_df.metric.mask(
        history_df.metric.str.startswith(("FP", "FN")), "0/1 Loss"
    )
    lookup_keys = pd.MultiIndex.from_arrays(
        [history_df.round_no, population_metric, history_df.split_name]
    )
    return history_df.assign(
        population_error=population_errors.reindex(lookup_keys).to_numpy()
    )


def last_round(history_df: pd.DataFrame) -> pd.DataFrame:
    return history_df[history_df.round_no == history_df.round_no.max()]


def on_frontier(points: Sequence[tuple[float, float]]) -> list[bool]:
    """Flag points on the convex Pareto frontier: those not weakly dominated by another point or a segment between two."""

    def is_dominated(x: float, y: float) -> bool:
        return any(a <= x and b <= y and (a, b) != (x, y) for a, b in points) or any(
            a < x < c and (y - b) * (c - a) >= (d - b) * (x - a)
            for a, b in points
            for c, d in points
        )

    return [not is_dominated(*point) for point in points]
