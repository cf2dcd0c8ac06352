"""Brute-force reference implementations that share no code with the library."""

import hashlib
import re
from datetime import datetime

import numpy as np
import pandas as pd

FEATURES = ["trip_distance", "passenger_count", "pickup_hour", "pickup_dayofweek"]
COEFFICIENT_COLUMNS = [
    "intercept",
    "w_distance",
    "w_passenger",
    "w_hour",
    "w_dayofweek",
]


def pickup(text):
    text = (text or "").strip(" ")
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII):
        return None
    try:
        return datetime(*map(int, re.split("[- :]", text)))
    except ValueError:
        return None


def hash_key(key):
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)


def get_scorable_trips(trips):
    """Return the scorable trips as a pandas DataFrame with features, label and hash bucket."""
    rows = []
    for trip in trips:
        pickup_time = pickup(trip["pickup_datetime"])
        fare = trip["fare_amount"] or 0
        if pickup_time and 0 < (trip["trip_distance"] or 0) < 100:
            derived_fields = {
                "passenger_count": int((trip["trip_time_in_secs"] or 0) > 0),
                "pickup_hour": pickup_time.hour,
                "pickup_dayofweek": pickup_time.isoweekday() % 7 + 1,
                "pickup_date": pickup_time.date(),
                "label": int(fare > 30),
                "paid": 0 < fare < 200,
                "bucket": hash_key(trip["trip_id"]) % 10_000,
            }
            rows.append(trip | derived_fields)
    return pd.DataFrame(rows)


def valid(trips):
    return get_scorable_trips(trips).query("paid")


def auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive_scores = scores[labels == 1][:, None]
    negative_scores = scores[labels == 0]
    return (
        (positive_scores > negative_scores) + (positive_scores == negative_scores) / 2
    ).mean()


def assert_good_classifier(test_df, actual_auc, actual_accuracy, slack=0.05):
    """Assert that AUC nearly matches a distance-only baseline and accuracy beats predicting 0."""
    assert actual_auc >= auc(test_df.label, test_df.trip_distance) - slack
    assert actual_accuracy > 1 - test_df.label.mean()


def assert_good_predictions(test_df, score_column, slack=0.05):
    accuracy = (test_df.prediction == test_df.label).mean()
    assert_good_classifier(
        test_df, auc(test_df.label, test_df[score_column]), accuracy, slack
    )


def compute_margins(df, coefficients, features=FEATURES):
    return coefficients[0] + df[features].to_numpy(float) @ np.asarray(coefficients[1:])


def log_loss(df, coefficients, features=FEATURES):
    return np.logaddexp(
        0, (1 - 2 * df.label.to_numpy()) * compute_margins(df, coefficients, features)
    ).mean()


def hinge_loss(df, coefficients):
    return np.maximum(
        0, 1 - (2 * df.label.to_numpy() - 1) * compute_margins(df, coefficients)
    ).mean()


def fit_logistic_coefficients(df, features=FEATURES, weights=None):
    return _minimise_softplus(
        df, features, np.ones(len(df)) if weights is None else weights
    )


def fit_svm_coefficients(df):
    """Fit a linear SVM by approximating hinge loss with increasingly sharp softplus losses."""
    coefficients = None
    for sharpness in (1, 4, 16, 64, 256, 1024):
        coefficients = _minimise_softplus(
            df, FEATURES, np.ones(len(df)), sharpness, 1, coefficients
        )
    return coefficients


def kmeans_cost(points, n_clusters, n_restarts=40):
    """Return the lowest k-means cost across random restarts of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_restarts):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < n_clusters:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        for _ in range(25):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == k].mean(axis=0) for k in np.unique(assignments)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def _minimise_softplus(
    df, features, weights, sharpness=1, offset=0, initial_coefficients=None
):
    design_matrix = np.column_stack([np.ones(len(df)), df[features].to_numpy(float)])
    signed_design = design_matrix * (2 * df.label.to_numpy() - 1)[:, None]

    def compute_loss(coefficients):
        return weights @ np.logaddexp(
            0, sharpness * (offset - signed_design @ coefficients)
        )

    coefficients = (
        np.zeros(design_matrix.shape[1])
        if initial_coefficients is None
        else initial_coefficients
    )
    for _ in range(60):
        sigmoid = (
            1 + np.tanh(sharpness * (offset - signed_design @ coefficients) / 2)
        ) / 2
        hessian = (
            sharpness
            * (signed_design.T * weights * sigmoid * (1 - sigmoid))
            @ signed_design
        )
        newton_step = np.linalg.lstsq(
            hessian, (weights * sigmoid) @ signed_design, rcond=None
        )[0]
        coefficients = min(
            (coefficients + newton_step * 0.5**halvings for halvings in range(20)),
            key=compute_loss,
        )
    return coefficients
