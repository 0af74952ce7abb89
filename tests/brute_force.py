"""Brute-force reference implementations for checking job results."""

import numpy as np


def area_under_curve(labels, scores) -> float | None:
    """Compute ROC AUC as the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    if not len(positives) or not len(negatives):
        return None
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return float(doubled_ranks.sum() / 2 / len(positives) / len(negatives))
