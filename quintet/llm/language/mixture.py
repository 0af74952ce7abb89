"""Estimate the languages in a text and their proportions (based on Lui, Lau and Baldwin, 2014).

Each short segment of a text is assumed to come from a single language. Expectation-maximisation (EM) finds the
maximum-likelihood proportions. A language is added only if it improves the log-likelihood by more than a penalty, which
filters out spurious matches.
"""

import numpy as np

from quintet.llm.arrays import lengths_to_offsets

EM_STEPS = 12
MIN_LOG_LIKELIHOOD = -500.0


def infer_mixtures(
    scores: np.ndarray, n_segments: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language proportions, both raw and discounted for ambiguous segments.

    ``scores`` holds log-likelihoods with shape (languages, segments); both results have shape (languages, texts). Greedy
    selection starts from the best single language and tries the others in order of their share in the full mixture.
    Each must improve the log-likelihood by more than ``penalty * ln(1 + segments)``.
    """
    starts = lengths_to_offsets(n_segments)[:-1]
    text_idx = np.arange(len(n_segments))
    scores = np.maximum(scores - scores.max(axis=0), MIN_LOG_LIKELIHOOD)
    likelihoods = np.exp(scores)
    monolingual_ll = np.add.reduceat(scores, starts, axis=1)
    full_mixture, _ = fit_proportions_em(
        likelihoods, n_segments, np.ones(monolingual_ll.shape, bool)
    )
    min_gain = penalty * np.log1p(n_segments)

    proportions = np.zeros(monolingual_ll.shape)
    best_ll = monolingual_ll.max(axis=0)
    proportions[monolingual_ll.argmax(axis=0), text_idx] = 1
    for candidate in np.argsort(
        -np.where(proportions > 0, -1, full_mixture), axis=0, kind="stable"
    )[:-1]:
        # Each segment's best score is normalised to zero, so zero is an upper bound on any mixture's log-likelihood.
        active = (-best_ll > min_gain) & (
            full_mixture[candidate, text_idx] * n_segments > 0.5
        )
        if not active.any():
            break
        allowed = proportions > 0
        allowed[candidate, text_idx] = True
        trial_mixture, trial_ll = fit_proportions_em(
            likelihoods[:, np.repeat(active, n_segments)],
            n_segments[active],
            allowed[:, active],
        )
        improved = trial_ll - best_ll[active] > min_gain[active]
        (
            proportions[:, text_idx[active][improved]],
            best_ll[text_idx[active][improved]],
        ) = (trial_mixture[:, improved], trial_ll[improved])

    joint = likelihoods * np.repeat(proportions, n_segments, axis=1)
    segment_confidences = (
        joint / joint.sum(axis=0) * likelihoods / likelihoods.sum(axis=0)
    )
    return proportions, np.minimum(
        1, np.add.reduceat(segment_confidences, starts, axis=1) / n_segments
    )


def fit_proportions_em(
    likelihoods: np.ndarray, n_segments: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's ``allowed`` languages and return the fitted proportions and their log-likelihood."""
    starts = lengths_to_offsets(n_segments)[:-1]
    proportions = allowed / allowed.sum(axis=0)
    for _ in range(EM_STEPS):
        joint = likelihoods * np.repeat(proportions, n_segments, axis=1)
        proportions = (
            np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1) / n_segments
        )
    mixture_likelihoods = (
        likelihoods * np.repeat(proportions, n_segments, axis=1)
    ).sum(axis=0)
    return proportions, np.add.reduceat(np.log(mixture_likelihoods), starts)
