"""Additive models: a penalised natural spline per feature, with smoothness chosen by cross-validation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from statloom.features.bases import SplineBasis
from statloom.functions import ColumnOrName, as_column, total
from statloom.models.linear import INVERSE_LINKS, LinearModel, model_from_slopes
from statloom.numerics import quadratic
from statloom.numerics.blocks import Block, Blocks
from statloom.numerics.moments import Moments, block_moments, merge_moments
from statloom.numerics.selection import block_quantiles
from statloom.numerics.special import expit

LINKS = {"gaussian": "identity", "binomial": "logit"}

# Candidate penalties, relative to the scale at which a feature's roughness and Gram matrices have equal traces.
SMOOTHING_GRID = 10.0 ** np.arange(-5, 6.1, 0.5)
SMOOTHING_SWEEPS = 3
MAX_PASSES = 30


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus a smooth effect of each feature; each effect has mean 0 over the training rows."""

    intercept: float
    effects: dict[str, LinearModel]
    link: str

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``<feature>_effect`` for every feature, and ``prediction``."""
        effects = {
            f"{name}_effect": effect.score() for name, effect in self.effects.items()
        }
        score = float(self.intercept) + total(map(col, effects))
        return df.withColumns(effects).withColumn(
            "prediction", INVERSE_LINKS[self.link](score)
        )


def fit_additive(
    train: DataFrame,
    responses: Mapping[str, ColumnOrName],
    features: Sequence[str],
    knots: int = 10,
) -> dict[str, AdditiveModel]:
    """Fit one additive model per family ("gaussian" or "binomial") to its response column.

    One pass aggregates the moments of the spline terms, and the penalties are selected from those moments. The
    binomial family repeats this on reweighted rows (performance iteration, Gu 1992) until convergence. If the search
    returns to penalties it had moved away from, they are held fixed to prevent cycling.
    """
    with Blocks(
        train,
        x=list(features),
        y=[as_column(y).cast("double") for y in responses.values()],
    ) as blocks:
        # Cosine spacing puts more knots in the tails, where evenly spaced quantiles would lie far apart.
        quantiles = block_quantiles(
            blocks, (1 - np.cos(np.linspace(0, np.pi, knots))) / 2
        )
        bases = [SplineBasis(tuple(sorted(set(row)))) for row in quantiles.tolist()]
        if not bases:
            nan_effects = dict.fromkeys(
                features, LinearModel([], math.nan, np.empty(0))
            )
            return {
                family: AdditiveModel(math.nan, nan_effects, LINKS[family])
                for family in responses
            }
        return {
            family: _fit_family(blocks, dict(zip(features, bases)), family, index)
            for index, family in enumerate(responses)
        }


def _fit_family(
    blocks: Blocks, bases: Mapping[str, SplineBasis], family: str, y_index: int
) -> AdditiveModel:
    # Parameterise each spline by its values at the knots to keep the moments well conditioned.
    splines = list(bases.values())
    reparams = [
        np.linalg.inv(spline.matrix(np.array(spline.knots))[1:]) for spline in splines
    ]
    spans = [slice(*bounds) for bounds in pairwise(np.cumsum([0, *map(len, reparams)]))]
    roughness = np.zeros((len(splines), spans[-1].stop, spans[-1].stop))
    for index, (spline, reparam, span) in enumerate(zip(splines, reparams, spans)):
        roughness[index, span, span] = reparam.T @ spline.roughness() @ reparam

    def compute_working_moments(intercept: float, slopes: np.ndarray) -> Moments:
        def summarize_block(block: Block) -> tuple:
            terms = np.hstack(
                [
                    spline.matrix(x) @ reparam
                    for spline, reparam, x in zip(splines, reparams, block.x.T)
                ]
            )
            if family == "gaussian":
                return block_moments(np.column_stack([terms, block.y[:, y_index]]))
            score = intercept + terms @ slopes
            prob = expit(score)
            weight = np.maximum(prob * (1 - prob), 1e-6)
            return block_moments(
                np.column_stack([terms, score + (block.y[:, y_index] - prob) / weight]),
                weight,
            )

        return Moments(*blocks.fold(summarize_block, merge_moments))

    fit = LinearModel((), 0.0, np.zeros(spans[-1].stop))
    weight_history: list[tuple[float, ...]] = []
    cycle_detected = False
    for iteration in range(MAX_PASSES):
        moments = compute_working_moments(fit.intercept, fit.slopes)
        previous_fit = fit
        if iteration == 0:
            term_means = moments.mean[:-1]
        if not cycle_detected:
            weights, penalty = _select_penalty_by_gcv(moments, roughness, spans)
            cycle_detected = weights in weight_history and weights != weight_history[-1]
            weight_history.append(weights)
        fit = model_from_slopes(
            (),
            moments,
            quadratic.solve(
                moments.scatter[:-1, :-1] + penalty, moments.scatter[:-1, -1]
            ),
        )
        max_change = np.abs(
            np.r_[
                fit.intercept - previous_fit.intercept, fit.slopes - previous_fit.slopes
            ]
        ).max()
        if family == "gaussian" or max_change < 1e-3:
            break
    else:
        quadratic.warn_not_converged("The additive model", MAX_PASSES)
    effects = {
        name: LinearModel(
            spline.columns(name),
            -term_means[span] @ fit.slopes[span],
            reparam @ fit.slopes[span],
        )
        for (name, spline), reparam, span in zip(bases.items(), reparams, spans)
    }
    return AdditiveModel(
        fit.intercept + term_means @ fit.slopes, effects, LINKS[family]
    )


def _select_penalty_by_gcv(
    moments: Moments, roughness: np.ndarray, spans: Sequence[slice]
) -> tuple[tuple[float, ...], np.ndarray]:
    """Return the smoothing weights with the lowest generalised cross-validation score, and their penalty matrix."""
    gram = moments.scatter[:-1, :-1]
    scales = np.array(
        [
            np.trace(gram[span, span]) / (np.trace(matrix) or 1)
            for span, matrix in zip(spans, roughness)
        ]
    )

    def compute_gcv(weights: np.ndarray) -> float:
        inverse = quadratic.pseudo_inverse(
            gram + np.tensordot(weights * scales, roughness, 1)
        )[0]
        dof = moments.n - 1 - np.sum(inverse * gram)
        return (
            model_from_slopes((), moments, inverse @ moments.scatter[:-1, -1]).mse(
                moments
            )
            / dof**2
            if dof > 0
            else math.inf
        )

    best = np.ones(len(spans))
    for index in list(range(len(spans))) * SMOOTHING_SWEEPS:
        best = min(
            (
                np.where(np.arange(len(spans)) == index, weight, best)
                for weight in SMOOTHING_GRID[::-1]
            ),
            key=compute_gcv,
        )
    return tuple(best), np.tensordot(best * scales, roughness, 1)
