"""Brute-force reference implementations of the model jobs, run on the reference SQL results."""

from itertools import count

import numpy as np
import pandas as pd

from storeloss.columns import (
    FORECAST_LAGS,
    FORECAST_NUMERIC_FEATURES,
    ITEM_NUMERIC_FEATURES,
    STORE_NUMERIC_FEATURES,
    UNIT_RATE,
    VALUE_RATE,
)
from tests.support import sql_reference

LAG1, LAG2 = FORECAST_LAGS


def z_scores(df, reference_df, columns):
    columns = list(columns)
    std = reference_df[columns].std(ddof=0)
    return (df[columns] - reference_df[columns].mean()) / std.where(std >= 1e-9, np.inf)


def fit_ridge(features, target):
    """Fit ridge regression by least squares, augmented with one L2 penalty row per coefficient."""
    num_features = features.shape[1]
    design = np.block(
        [
            [np.ones((len(target), 1)), features.to_numpy(float)],
            [np.eye(num_features, num_features + 1, 1)],
        ]
    )
    solution = np.linalg.lstsq(design, np.append(target, np.zeros(num_features)))[0]
    return pd.Series(solution, ["intercept", *features.columns])


def fit_lasso(features, target, alpha):
    """Fit lasso regression by accelerated proximal gradient descent with restarts."""
    centred = (features - features.mean()).to_numpy()
    gram = centred.T @ centred / len(target)
    target_cov = centred.T @ target.to_numpy() / len(target)
    step_size = 1 / max(np.linalg.eigvalsh(gram)[-1], 1e-12)
    weights = np.zeros(len(target_cov))
    lookahead = np.zeros(len(target_cov))
    momentum_steps = 0
    for _ in range(10_000):
        prox_input = lookahead - step_size * (gram @ lookahead - target_cov)
        updated = np.sign(prox_input) * np.maximum(
            np.abs(prox_input) - step_size * alpha, 0
        )
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - weights) > 0 else momentum_steps + 1
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)
    intercept = target.mean() - features.mean() @ weights
    return pd.Series([intercept, *weights], ["intercept", *features.columns])


def predict_linear(model, features):
    weights = model.drop("intercept")
    return (
        features.reindex(columns=weights.index, fill_value=0) @ weights
        + model["intercept"]
    )


def r_squared(predicted, actual):
    return (
        1 - ((predicted - actual) ** 2).mean() / actual.var(ddof=0)
        if actual.nunique() > 1
        else 0
    )


def kfold_splits(df, num_folds):
    """Return a (training index, held-out index) pair for each fold."""
    return [
        (df.index.difference(fold), fold)
        for fold in np.array_split(df.index.values, num_folds)
    ]


def with_site_type(data_dir, query_name):
    site_types = sql_reference(data_dir, "store_directory")[["address1", "site_type"]]
    return sql_reference(data_dir, query_name).merge(site_types, "left", "address1")


def item_features(df, train_df):
    one_hot = pd.get_dummies(df[["item_category", "customer_id"]], dtype=float)
    return z_scores(df, train_df, ITEM_NUMERIC_FEATURES).join(one_hot)


class ItemRidge:
    def __init__(self, data_dir):
        df = with_site_type(data_dir, "item_model_input").sort_values("row_id")
        train_mask = df.visit_date < "2017-12-01"
        self.training = df[train_mask]
        self.held_out = df[~train_mask]
        self.models = {
            site_type: fit_ridge(item_features(group, self.training), group[UNIT_RATE])
            for site_type, group in self.training.groupby("site_type")
        }

    def predict(self, df):
        features = item_features(df, self.training)
        predicted = pd.Series(np.nan, df.index)
        for site_type, model in self.models.items():
            predicted = predicted.mask(
                df.site_type == site_type, predict_linear(model, features)
            )
        return predicted


class StoreRidge:
    def __init__(self, data_dir):
        self.rows = with_site_type(data_dir, "forecast_input").sort_values("visit_date")
        self.held_out = self.rows[self.rows.split == "test"]
        self.stores = sql_reference(data_dir, "store_profiles")
        train_df = self.rows[self.rows.split == "train"]
        features = train_df[list(FORECAST_NUMERIC_FEATURES)]
        self.mean = dict(features.mean())
        self.deviation = dict(features.std(ddof=0))
        self.models = {
            site_type: dict(
                fit_ridge(
                    z_scores(group, train_df, FORECAST_NUMERIC_FEATURES),
                    group[VALUE_RATE],
                )
            )
            for site_type, group in train_df.groupby("site_type")
        }

    def predict(self, row):
        if (model := self.models.get(row["site_type"])) is None:
            return np.nan
        terms = (
            model[c] * (row[c] - self.mean[c]) / self.deviation[c]
            for c in FORECAST_NUMERIC_FEATURES
        )
        return model["intercept"] + sum(terms)

    def forecast(self, until=None):
        """Forecast five visits per store, extending the horizon as needed to reach ``until``."""
        latest_by_store = {row["address1"]: row for row in self.rows.to_dict("records")}
        result = []
        for store in self.stores.itertuples():
            row = latest_by_store.get(
                store.address1, {"site_type": None, VALUE_RATE: None, LAG1: None}
            )
            lag1, lag2 = row[VALUE_RATE], row[LAG1]
            span_seconds = (store.last_visit - store.first_visit).days * 86_400
            for period in count(1):
                lag1, lag2 = self.predict(row | {LAG1: lag1, LAG2: lag2}), lag1
                offset_seconds = (2 * period * span_seconds + store.visits) // (
                    2 * store.visits
                )
                date = store.last_visit + pd.Timedelta(seconds=offset_seconds)
                result.append((store.address1, period, store.site_type, date, lag1))
                if period >= 5 and not (until and span_seconds and date < until):
                    break
        return pd.DataFrame(
            result, columns=["address1", "period", "site_type", "pred_date", "forecast"]
        )

    def backtest(self):
        result = []
        for _, visits in self.held_out[
            self.held_out.site_type.isin(self.models)
        ].groupby("address1"):
            rows = visits.head(12).to_dict("records")
            naive = rows[0][LAG1]
            lag1 = rows[0][LAG1]
            lag2 = rows[0][LAG2]
            for horizon, row in enumerate(rows, 1):
                lag1, lag2 = self.predict(row | {LAG1: lag1, LAG2: lag2}), lag1
                result.append(
                    {
                        name: row[name]
                        for name in ("address1", "site_type", "visit_date")
                    }
                    | {
                        "horizon": horizon,
                        "actual": row[VALUE_RATE],
                        "naive": naive,
                        "predicted": lag1,
                    }
                )
        return pd.DataFrame(result).eval(
            "model_error = abs(predicted - actual)\nnaive_error = abs(naive - actual)"
        )


def rms(errors):
    return np.sqrt(np.mean(np.square(errors)))


def error_report(scored, segment_col="site_type"):
    scored = scored.dropna(subset="predicted")
    report = pd.DataFrame(
        {
            "level": "segment",
            segment_col: str(label),
            "test_rows": len(group),
            "weight": len(group) / len(scored),
        }
        | {
            "model_rmse": rms(group.predicted - group.actual),
            "naive_rmse": rms(group.naive - group.actual),
        }
        for label, group in scored.groupby(segment_col)
    ).eval(
        "decrease = naive_rmse - model_rmse\nrelative_decrease = decrease / naive_rmse"
    )
    overall = {
        "level": "all",
        segment_col: "all",
        "test_rows": len(scored),
        "weight": 1.0,
    }
    overall |= {name: report[name] @ report.weight for name in report.columns[4:]}
    return pd.concat([report, pd.DataFrame([overall])])


def store_points(data_dir, feature_cols=STORE_NUMERIC_FEATURES):
    stores = (
        sql_reference(data_dir, "store_profiles").set_index("address1").sort_index()
    )
    return z_scores(stores, stores, feature_cols)


def silhouettes(points, labels):
    points, labels = np.asarray(points), np.asarray(labels)
    scores = []
    for point, label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        inter_dists = [
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        ]
        num_peers = (labels == label).sum() - 1
        intra = distances[labels == label].sum() / max(num_peers, 1)
        inter = min(inter_dists, default=0)
        scores.append(
            (inter - intra) / max(intra, inter)
            if num_peers and inter_dists and intra + inter
            else 0.0
        )
    return np.array(scores)


def assert_converged(points, labels, num_clusters):
    """Assert no cluster is empty and each point is assigned to its nearest centroid; return SSE."""
    points, labels = np.asarray(points), np.asarray(labels)
    assert sorted(set(labels)) == list(range(num_clusters))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(points)), labels]
    assert (squared_errors <= squared_distances.min(axis=1) + 1e-9).all()
    return squared_errors.sum()
