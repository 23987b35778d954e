"""Language identification using character language models, with calibrated rejection.

Each text is assigned the language whose model has the lowest cross-entropy. There is always a best
model, even for a language unseen in training, so it must also pass a rejection threshold. The
threshold is calibrated on holdout texts: scores under their own language are positive examples,
and scores under the best other language are negative examples that simulate an unknown language.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.kneser_ney import (
    SYMBOL_BITS,
    CharacterModel,
    ModelScores,
    count_ngrams,
    estimate_models,
    with_model_scores,
)
from skyledger.sources.scratch import materialize

UNDETERMINED = "und"

_CALIBRATION_MODULUS = 8
_BINS_PER_BIT = 20
# Twice the typical standard deviation of a symbol's surprisal. Allows for noise in short texts.
_SYMBOL_NOISE_BITS = 4.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and their baseline cross-entropies, in the same order.

    At ``tolerance`` bits above the baseline, a match is equally likely to be correct or incorrect.
    Each additional bit lowers the log-odds by ``steepness``.
    """

    models: Mapping[str, CharacterModel]
    usual_bits: np.ndarray
    tolerance: float = np.inf
    steepness: float = 1.0


def train_identifier(
    labelled_docs: DataFrame, broadcast_ngrams: int = 2_000_000
) -> LanguageIdentifier:
    """Train a language identifier on ``text`` and ``lang``, ignoring unlabelled rows.

    Models are not pruned. With up to ``broadcast_ngrams`` n-grams in total, they are sent to each
    executor; larger models are joined to the texts, with the same results. Calibration holds out an
    eighth of the texts and scores them under models trained on the rest. With too few texts to
    calibrate, only texts without letters are rejected.
    """
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_MODULUS)) == 0
    texts_df = labelled_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    texts_df = texts_df.select("lang", "text", is_holdout.alias("held_back"))
    counts_df = materialize(count_ngrams(texts_df, ["lang", "held_back"]))
    models = estimate_models(counts_df, broadcast_ngrams)
    calibration_models = estimate_models(
        counts_df.where("NOT held_back"), broadcast_ngrams
    )
    histogram = _build_holdout_histogram(
        texts_df.where("held_back"), calibration_models
    )
    if histogram.empty:
        return LanguageIdentifier(models, np.zeros(len(models)))
    positive_bins = histogram[histogram["is_true"]]
    global_median = _median_bits(positive_bins)
    baselines = dict.fromkeys([*models, *calibration_models], global_median)
    baselines |= {
        language: _median_bits(rows)
        for language, rows in positive_bins.groupby("model")
    }
    # Add a baseline positive and a uniform-guess negative so that calibration works with one language.
    excess = np.append(
        histogram["bits"] - histogram["model"].map(baselines),
        [0, max(1, SYMBOL_BITS - global_median)],
    )
    platt_params = _fit_platt_scaling(
        excess,
        np.append(histogram["is_true"], [True, False]),
        [*histogram["count"], 1, 1],
    )
    return LanguageIdentifier(
        models, np.array([baselines[language] for language in models]), *platt_params
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, using only the text.

    ``score`` is the probability that the text is in a known language and the prediction is correct.
    A text is ``rejected`` if an unknown language is more likely; ``lang_pred`` still holds the
    closest match. Texts that mix known languages are not rejected. Ties go to the language that
    sorts first. Texts without letters, or all texts if there are no models, are labelled ``und``
    and rejected, with score 0 and a null cross-entropy.
    """
    languages = np.array(list(identifier.models))
    defaults = {
        "lang_pred": UNDETERMINED,
        "score": 0.0,
        "cross_entropy": np.nan,
        "rejected": True,
    }
    if not identifier.models:
        default_cols = {name: F.lit(value) for name, value in defaults.items()}
        return docs.withColumns(
            default_cols | {"cross_entropy": F.lit(None).cast("double")}
        )
    tolerance = identifier.tolerance
    steepness = identifier.steepness

    def predict(scores: ModelScores) -> pd.DataFrame:
        lengths, bits, excess = scores
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2((min_bits[:, None] - bits) * lengths[:, None]).sum(
            axis=1
        )
        margin = tolerance + _SYMBOL_NOISE_BITS / np.sqrt(lengths.clip(min=1)) - excess
        predictions = {
            "lang_pred": languages[best_idx],
            "score": posterior * _sigmoid(steepness * margin),
            "cross_entropy": min_bits,
            "rejected": margin < 0,
        }
        return pd.DataFrame(
            {
                name: np.where(lengths, predictions[name], defaults[name])
                for name in predictions
            }
        )

    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return with_model_scores(
        docs, identifier.models, predict, schema, identifier.usual_bits
    )


def _build_holdout_histogram(
    holdout_docs: DataFrame, models: Mapping[str, CharacterModel]
) -> pd.DataFrame:
    """Build a histogram of ``bits`` by ``model`` from each text's correct and best incorrect model.

    Only the bins are collected to the driver: a few hundred per language.
    """
    languages = list(models)
    if not models:
        return pd.DataFrame()

    def list_bits(scores: ModelScores) -> pd.DataFrame:
        return pd.DataFrame({"bits": list(scores.bits)})

    known_lang_df = holdout_docs.where(F.col("lang").isin(languages))
    scored_df = with_model_scores(
        known_lang_df, models, list_bits, "bits array<double>"
    ).select("lang", "bits", F.lit(languages).alias("model"))
    ranked_expr = "sort_array(arrays_zip(bits, model))"
    positive_expr = f"filter({ranked_expr}, fit -> fit.model = lang)"
    negative_expr = f"slice(filter({ranked_expr}, fit -> fit.model <> lang), 1, 1)"
    bin_expr = f"rint(bits * {_BINS_PER_BIT}) / {_BINS_PER_BIT}"
    binned_df = scored_df.selectExpr(
        "lang", f"inline(concat({positive_expr}, {negative_expr}))"
    ).selectExpr(f"{bin_expr} AS bits", "model", "model = lang AS is_true")
    return (
        binned_df.groupBy(*binned_df.columns)
        .count()
        .toArrow()
        .to_pandas()
        .sort_values(binned_df.columns)
    )


def _median_bits(histogram: pd.DataFrame) -> float:
    at_or_above_median = histogram["count"].cumsum() >= histogram["count"].sum() / 2
    return float(histogram["bits"][at_or_above_median].iloc[0])


def _fit_platt_scaling(
    excess: np.ndarray, is_positive: np.ndarray, counts: list[int]
) -> tuple[float, float]:
    """Fit a logistic curve's midpoint and steepness using Platt scaling with damped Newton steps.

    If negatives score no worse than positives, the midpoint is infinite and nothing is rejected.
    """
    counts = np.array(counts, float)
    num_positive = counts[is_positive].sum()
    num_negative = counts[~is_positive].sum()
    target = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    weight = counts / np.where(is_positive, num_positive, num_negative)
    design = np.column_stack([np.ones(len(excess)), -excess])

    def loss(coefs: np.ndarray) -> float:
        return weight @ (np.logaddexp(0, design @ coefs) - target * (design @ coefs))

    coefs, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        fitted = _sigmoid(design @ coefs)
        hessian = design.T * (weight * fitted * (1 - fitted)) @ design
        step = np.linalg.solve(hessian, design.T @ (weight * (target - fitted)))
        while loss(coefs + step) >= loss(coefs) and np.abs(step).max() > 1e-9:
            step /= 2
        coefs += step
    intercept, steepness = coefs
    return (intercept / steepness, steepness) if steepness > 0 else (np.inf, 1.0)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
