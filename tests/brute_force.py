"""Naive pure-Python reference implementations for results that cannot be expressed in SQL."""

import csv
import datetime as dt
import json
import math
import re
from collections import Counter

import numpy as np

from ratecast.spec import QUOTES, RATE_COLUMNS, RATES

# Strings parsed as null. Defined independently of the library so that tests catch errors in its list.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def parse_number(text):
    is_number = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    )
    return float(text) if is_number and math.isfinite(float(text)) else None


def encoding(content):
    for name in ("ascii", "utf-8", "windows-1251", "latin1"):
        try:
            content.decode(name)
        except UnicodeDecodeError:
            continue
        return (
            "utf-8-sig"
            if name == "utf-8" and content.startswith(b"\xef\xbb\xbf")
            else name
        )


def parse_header_and_rows(content):
    lines = [
        line
        for line in re.split(r"\r\n|\r|\n", content.decode(encoding(content)))
        if line.strip(" ")
    ]
    header, *data = list(csv.reader(lines, delimiter=";")) or [[]]
    return header, [normalise_fields(fields, len(header)) for fields in data]


def normalise_fields(fields, n_columns):
    return [
        None if field in MISSING_MARKERS else field
        for field in (fields + [None] * n_columns)[:n_columns]
    ]


def layout(header):
    """Return the layout name, the column indices of the three rates, and the column count."""
    if len(header) == 1 and header[0].count(";") >= 2:
        return "packed", [0, 1, 2], header[0].count(";") + 1
    if set(RATES) <= set(header):
        return "named", [header.index(rate) for rate in RATES], len(header)
    return (
        ("positional", [0, 1, 2], len(header))
        if len(header) >= 3
        else ("rejected", [None] * 3, len(header))
    )


def preprocess_files(files):
    read_counts = Counter()
    valid_counts = Counter()
    rows = []
    for file in sorted(files, key=lambda file: file["file_path"]):
        header, records = parse_header_and_rows(file["file_bytes"])
        layout_name, indices, _ = layout(header)
        series_id = file["series_id"]
        for fields in records if layout_name != "rejected" else []:
            if layout_name == "packed":
                fields = normalise_fields((fields[0] or "").split(";"), 3)
            rates = (
                [None]
                if None in fields
                else [parse_number(fields[i].replace(",", ".")) for i in indices]
            )
            if None not in rates:
                date = dt.date(2020, 1, 1) + dt.timedelta(valid_counts[series_id])
                buckets = (
                    ["Night"] * 7
                    + ["Morning"] * 6
                    + ["Afternoon"] * 6
                    + ["Evening"] * 5
                )
                rows.append(
                    {
                        "series_id": series_id,
                        "pos": valid_counts[series_id],
                        "src_pos": read_counts[series_id],
                        **dict(zip(RATE_COLUMNS, rates, strict=True)),
                        "date": date,
                        "day_of_week": date.weekday(),
                        "is_weekend": int(date.weekday() >= 5),
                        "departure_hour_bucket": buckets[read_counts[series_id] % 24],
                    }
                )
                valid_counts[series_id] += 1
            read_counts[series_id] += 1
    return rows


def parse_request_fields(payload):
    """Map each feature in the payload to its value (None if invalid). Return None if it is not a JSON object."""
    try:
        body = json.loads((payload or "").removeprefix("\ufeff"), parse_int=float)
    except ValueError:
        return None
    if not isinstance(body, dict):
        return None
    return {
        name: _parse_field_value(name, body[name])
        for name in QUOTES.names
        if name in body
    }


def _parse_field_value(name, raw):
    value = (
        parse_number(raw)
        if isinstance(raw, str)
        else float(raw) if isinstance(raw, bool | float) else None
    )
    if (
        value is None
        or not math.isfinite(value)
        or (name in ("day_of_week", "is_weekend") and not value.is_integer())
    ):
        return None
    return value


def validate_payload(payload):
    fields = parse_request_fields(payload)
    missing_fields = (
        [] if fields is None else [name for name in QUOTES.names if name not in fields]
    )
    invalid_fields = [name for name, value in (fields or {}).items() if value is None]
    status = (
        "malformed"
        if fields is None
        else "invalid" if missing_fields or invalid_fields else "valid"
    )
    return {
        "status": status,
        "absent_fields": missing_fields,
        "bad_fields": invalid_fields,
    }


def scaled(fields, bundle):
    values = np.array([fields[name] for name in bundle["feature_names"]])
    return (values - bundle["scaler_means"]) / bundle["scaler_scales"]


def score_payload(payload, bundle):
    if validate_payload(payload)["status"] != "valid":
        return {
            "status": "rejected",
            "bundle_id": None,
            "rise_prob": None,
            "prediction": None,
            "confidence": None,
        }
    p = float(
        sigmoid(
            scaled(parse_request_fields(payload), bundle) @ bundle["weights"]
            + bundle["intercept"]
        )
    )
    prediction = {
        "prediction": "rise" if p > 0.5 else "fall",
        "confidence": max(p, 1 - p),
    }
    return {
        "status": "scored",
        "bundle_id": bundle["bundle_id"],
        "rise_prob": p,
        **prediction,
    }


def sigmoid(logits):
    return (1 + np.tanh(logits / 2)) / 2


def area(labels, scores):
    """Compute the ROC AUC by comparing all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    signs = np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0]))
    return float((signs.mean() + 1) / 2) if signs.size else None


def to_feature_matrix(rows):
    return rows[list(QUOTES.columns)].to_numpy(float)


class ReferenceLogisticModel:
    """Standard scaler and exact L2-regularised logistic regression fitted on a pandas DataFrame of features.

    The solver iteratively minimises a fixed quadratic upper bound, which is slow but guaranteed to converge.
    """

    def __init__(self, rows, c=0.1, scaler_rows=None):
        values = to_feature_matrix(rows if scaler_rows is None else scaler_rows)
        self.means, self.c = values.mean(axis=0), c
        self.scales = np.where(
            values.std(axis=0) <= 1e-10 * abs(self.means), 1, values.std(axis=0)
        )
        self.x = self.design(rows)
        self.y = rows[QUOTES.label].to_numpy()
        penalty = np.diag([1.0] * len(self.means) + [0.0])
        inverse_hessian_bound = np.linalg.inv(penalty + c / 4 * self.x.T @ self.x)
        self.coefficients = np.zeros(len(penalty))
        step = np.inf
        while np.abs(step).max() > 1e-10:
            errors = sigmoid(self.x @ self.coefficients) - self.y
            step = inverse_hessian_bound @ (
                penalty @ self.coefficients + c * errors @ self.x
            )
            self.coefficients -= step

    def design(self, rows):
        return np.column_stack(
            [(to_feature_matrix(rows) - self.means) / self.scales, np.ones(len(rows))]
        )

    def predict(self, rows):
        return sigmoid(self.design(rows) @ self.coefficients)

    def objective(self, coefficients):
        logits = self.x @ coefficients
        return (
            coefficients[:-1] @ coefficients[:-1] / 2
            + self.c * (np.logaddexp(0, logits) - self.y * logits).sum()
        )


def forest_probabilities(train, test, n_trees=100, seed=0):
    """Predict rise probabilities for the test rows using a random forest with exhaustive split search."""
    rng = np.random.default_rng(seed)
    x = to_feature_matrix(train)
    y = train[QUOTES.label].to_numpy()
    x_test = to_feature_matrix(test)
    prob_sums = np.zeros(len(x_test))

    def find_best_split(rows, feature):
        order = rows[np.argsort(x[rows, feature])]
        values = x[order, feature]
        n_left = np.arange(1, len(rows))
        n_right = len(rows) - n_left
        left_positives = np.cumsum(y[order])[:-1]
        right_positives = y[rows].sum() - left_positives
        gini = left_positives * (1 - left_positives / n_left) + right_positives * (
            1 - right_positives / n_right
        )
        gini[(values[1:] == values[:-1]) | (n_left < 10) | (n_right < 10)] = np.inf
        split_index = gini.argmin()
        return (
            gini[split_index],
            feature,
            (values[split_index] + values[split_index + 1]) / 2,
        )

    def grow_tree(rows, test_rows, depth):
        features = rng.choice(x.shape[1], 5, replace=False) if depth < 5 else []
        gini, feature, threshold = min(
            (find_best_split(rows, f) for f in features), default=(np.inf, None, None)
        )
        if gini == np.inf:
            prob_sums[test_rows] += y[rows].mean()
            return
        for op in (np.less_equal, np.greater):
            grow_tree(
                rows[op(x[rows, feature], threshold)],
                test_rows[op(x_test[test_rows, feature], threshold)],
                depth + 1,
            )

    for _ in range(n_trees):
        grow_tree(rng.integers(len(x), size=len(x)), np.arange(len(x_test)), 0)
    return prob_sums / n_trees
