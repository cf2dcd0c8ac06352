"""Small synthetic tables for the tests. Many rows are deliberately malformed."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farelens.functions.trips import FEATURE_WEIGHTS, FEATURES
from farelens.sources.tables import SCHEMAS, TRIP_FIELDS

NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

VALID_TIMESTAMPS = [
    "  2013-01-06 00:00:00 ",
    "2013-03-10 02:30:00",
    "2008-02-29 23:59:59",
    "1582-10-10 12:00:00",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
]
INVALID_TIMESTAMPS = [
    "",
    " ",
    "no clock",
    "2013-02-30 10:00:00",
    "2013-02-29 10:00:00",
    "2013-01-05 24:00:00",
    "2013-01-05 10:60:00",
    "2013-01-05 23:59:60",
    "0000-01-01 00:00:00",
    "2013-01-05",
    "2013-1-5 10:00:00",
    "2013-01-05T10:00:00",
    "2013-01-05 10:00:00.5",
    "2013-01-05 10:00:00Z",
    "2013-01-05 10:00:00\t",
    "01/05/2013 10:00",
    "２０１３-01-05 10:00:00",
]
EDGE_CASE_VALUES = {
    "pickup_datetime": [None, *VALID_TIMESTAMPS, *INVALID_TIMESTAMPS],
    "trip_distance": [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        -1.2,
        100.0,
        99.99,
        1e-9,
        8421.5,
    ],
    "fare_amount": [None, NAN, INF, 0.0, -2.5, 30.0, 30.01, 199.99, 200.0],
    "trip_time_in_secs": [None, 0, 0, 0, -10, 2**31 - 1],
    "pickup_longitude": [None, NAN, 0.0, -739.8, 180.0, -75.0, 40.75],
    "pickup_latitude": [None, NAN, -0.0, 407.5, -90.0, 42.0],
    "medallion": [None, "", "taxi-1 ", "TAXI-1", "Täxi 🚕", "x" * 5000],
    "hack_license": [None],
    "payment_type": [None, " CRD ", "CRD,CSH", 'said "cash"', "back\\slash"],
}


def make_trip(**overrides):
    """Return a valid normal-fare trip, with any field overrides applied."""
    values = ["taxi-0", "licence-0", "2013-01-07 08:00:00", None, 600, 2.5]
    values += [-73.98, 40.75, -73.97, 40.76, "CSH", 10.0, 0.0, 0.5, 0.0, 0.0, 10.5]
    return dict(zip(TRIP_FIELDS, values, strict=True)) | overrides


def random_trip(rng, start=datetime(2013, 2, 1), days=45):
    """Generate a trip whose fare correlates with distance. One taxi gets a third of all trips."""
    distance = round(rng.lognormvariate(1.2, 0.9), 2)
    longitude, latitude = rng.choice(
        [(-73.98, 40.76)] * 3 + [(-73.87, 40.77), (-73.78, 40.64)]
    )
    trip = make_trip(
        medallion="taxi-0" if rng.random() < 1 / 3 else f"taxi-{rng.randint(1, 9)}",
        hack_license=f"licence-{rng.randint(0, 30)}",
        pickup_datetime=str(start + timedelta(seconds=rng.randrange(days * 86_400))),
        trip_time_in_secs=rng.choice([0] + [300, 600, 900] * 8),
        trip_distance=distance,
        pickup_longitude=round(rng.gauss(longitude, 0.015), 6),
        pickup_latitude=round(rng.gauss(latitude, 0.015), 6),
        fare_amount=(
            52.0
            if rng.random() < 0.01
            else round(6 + 2.6 * distance + rng.gauss(0, 2), 1)
        ),
    )
    if rng.random() < 0.1:
        column = rng.choice(list(EDGE_CASE_VALUES))
        trip[column] = rng.choice(EDGE_CASE_VALUES[column])
    return trip


def to_csv_line(record):
    def format_field(value):
        if isinstance(value, str) and ("," in value or '"' in value):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else "NaN" if value != value else str(value)

    return ",".join(map(format_field, record.values()))


def make_message(message_id, trip_id, received_at, revision=1, **overrides):
    header = {"message_id": message_id, "trip_id": trip_id, "revision": revision}
    return (
        header
        | {"received_at": datetime.fromisoformat(str(received_at))}
        | make_trip(**overrides)
    )


def prediction(model, trip_id, label, margin, **overrides):
    scores = {"raw_prediction": [-margin, margin], "prediction": float(margin > 0)}
    return {"model": model, "trip_id": trip_id, "label": label, **scores} | overrides


def generate_tables():
    rng = random.Random(7)
    trips = [
        make_trip(**{column: value})
        for column, values in EDGE_CASE_VALUES.items()
        for value in values
    ]
    trips += [random_trip(rng) for _ in range(3500)]
    return {
        "trips": [{"trip_id": idx - 5, **trip} for idx, trip in enumerate(trips)],
        "trip_lines": _lines(rng, trips),
        "trip_feed": _generate_trip_feed(rng),
        "prediction_log": _generate_predictions(rng),
        "run_results": _runs(rng),
        "linear_models": _generate_linear_models(),
        "tree_nodes": _generate_tree_nodes(rng),
    }


def write_table(path, table_name, rows):
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_warehouse(warehouse_dir, rows_by_table):
    """Write all tables and return the warehouse path. Tables with no rows given are empty."""
    for table_name in SCHEMAS:
        write_table(
            Path(warehouse_dir, f"{table_name}.parquet"),
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(warehouse_dir)


def _lines(rng, trips):
    valid_line = to_csv_line(make_trip())
    lines = [to_csv_line(trip) for trip in trips]
    lines += [
        "",
        "   ",
        valid_line,
        valid_line,
        ",".join(TRIP_FIELDS),
        valid_line.replace(",", ";"),
        "," * 16,
    ]
    lines += [
        valid_line + ",resent,2",
        valid_line + ",",
        valid_line.rsplit(",", 5)[0],
        "taxi-1,licence-1",
        "#1",
    ]
    lines.append(",".join(f'"{field}"' for field in valid_line.split(",")))
    for raw_value in [
        "2.5mi",
        "$12",
        "5d",
        "2f",
        "0x1p3",
        "Infinity",
        "Inf",
        "nan",
        "1e1",
        ".5",
        "+7.",
    ]:
        lines.append(to_csv_line(make_trip(trip_distance=raw_value)))
    for raw_value in ["unset", "4294967296", "60.0", "-0"]:
        lines.append(to_csv_line(make_trip(trip_time_in_secs=raw_value)))
    file_names = ["day 1.csv", "Day 1.csv", "día-2.csv"]
    return [
        {"line_id": line_id, "file_name": rng.choice(file_names), "line": line}
        for line_id, line in enumerate(lines)
    ]


def _generate_trip_feed(rng):
    """Generate messages that arrive across a DST transition. One trip gets a third of them."""
    start, messages = datetime(2013, 3, 8), []
    for message_id in rng.sample(range(900), 900):
        trip_id = 1 if rng.random() < 1 / 3 else rng.randint(3400, 3700)
        trip = random_trip(rng, start, days=2)
        if rng.random() < 0.45:
            trip["fare_amount"] = rng.choice([None, None, None, 0.0])
        received_at = start + timedelta(
            hours=2 * rng.randrange(60), seconds=rng.choice([0, 0, 1])
        )
        messages.append(
            make_message(message_id, trip_id, received_at, rng.randint(-1, 2), **trip)
        )
    for message_id, sentinel in ((900, datetime.min), (901, datetime.max)):
        messages.append(
            make_message(message_id, message_id, sentinel, fare_amount=None)
        )
    return messages + messages[-2:] + rng.sample(messages, 60) + messages[:1] * 300


def _generate_predictions(rng):
    rows = []
    for trip_id in [*range(-10, 500), 2**62]:
        label = int(rng.random() < 0.25)
        margin = rng.gauss(2 * label - 1.2, 1)
        probabilities = [1 / (1 + math.exp(sign * 20 * margin)) for sign in (1, -1)]
        rows.append(
            prediction("smooth", trip_id, label, margin, probability=probabilities)
        )
        if rng.random() < 0.9:
            rows.append(
                prediction("Smooth", trip_id, label, margin + rng.gauss(0, 0.5))
            )
        if rng.random() < 0.6:
            rounded_margin = float(round(margin + rng.gauss(0, 1)))
            noisy_label = rng.choice([label] * 9 + [0])
            rows.append(
                prediction(
                    'tied, "λ" ',
                    trip_id,
                    noisy_label,
                    rounded_margin,
                    raw_prediction=[rounded_margin],
                )
            )
    for trip_id in range(12):
        rows.append(prediction("one label", trip_id, 0, -2.0, probability=[0.1]))
        rows.append(prediction("high only", trip_id, 1, trip_id - 5.0))
        rows.append(prediction("Random Classifier", trip_id, trip_id % 2, 0.0))
        rows.append(prediction("unlabelled", trip_id, None, 1.0))

    edge_cases = [{"label": value} for value in (None, 2, -1)]
    edge_cases += [{"prediction": value} for value in (None, NAN, 0.5, -0.0)]
    for scores in (
        None,
        [],
        [NAN],
        [0.0, INF],
        [1.0, None],
        [None],
        [-0.0],
        [0.0],
        [0.1, 0.3, 0.6],
    ):
        edge_cases += [{"raw_prediction": scores}, {"probability": scores}]
    edge_cases += [{"probability": [value]} for value in (1.0, 1.5, -0.1)]
    for idx, overrides in enumerate(edge_cases):
        rows.append(prediction("smooth", 600 + idx, idx % 2, 0.25) | overrides)
    return rows + rng.sample(rows, 40) + rows[:1] * 600


def _runs(rng):
    model_names = ["linear", "Linear", ' deep, "wide" ', "λ=0.01", "two\nlines", ""]
    metric_values = [None, NAN, INF, -INF, 0.0, -1.0, 1 / 3, *[0.5, 0.75, 0.9] * 4]
    runs = [
        {"run_id": run_id, "model_order": order, "model": rng.choice(model_names)}
        | {
            metric: rng.choice(metric_values)
            for metric in ("auc", "accuracy", "training_time")
        }
        for run_id in range(60)
        for order in range(90 if run_id == 0 else rng.randint(1, 4))
    ]
    return runs + rng.sample(runs, 20)


def _generate_linear_models():
    models = [
        ("logistic", "logistic", -7.1, 0.73, -0.3, 0.021, -0.039),
        ('other "kind", λ', "Logistic", -3.3, 0.31, 0.09, 0.005, 0.012),
        ("often zero", "svm", -1.0, 0.0, 1.0, 0.0, 0.0),
    ]
    return [
        dict(zip(("model", "kind", "intercept", *FEATURE_WEIGHTS), model))
        for model in models
    ]


def _generate_tree_nodes(rng):
    """Generate trees covering missing nodes, invalid splits, a missing root and maximum depth."""
    nodes = [("bent", 7, 2, "trip_distance", 1.0)]
    nodes += [
        ("bent", 9, 2**depth, "trip_distance", 31.0 - depth) for depth in range(31)
    ]
    features = [*FEATURES * 4, None, "Trip_Distance", "label"]
    thresholds = [*[0.5, 2.5, 4.0, 9.0, 12.0] * 3, None, NAN, INF, -INF]
    for model, tree_no in [
        ("it's grown", 0),
        ("it's grown", 1),
        ("it's grown", 5),
        ("bent", 0),
    ]:
        nodes.append((model, tree_no, 1, "trip_distance", 2.5 + tree_no))
        for node_no in rng.sample(range(2, 32), 26):
            nodes.append(
                (model, tree_no, node_no, rng.choice(features), rng.choice(thresholds))
            )
    columns = ("model", "tree_no", "node_no", "feature", "threshold")
    return [dict(zip(columns, node), node_value=rng.uniform(-1, 1)) for node in nodes]
