"""Generators for a small synthetic test dataset consisting mostly of edge cases."""

import json
import random
from datetime import datetime, timedelta
from urllib.parse import urlencode

import pyarrow as pa
import pyarrow.parquet as pq

from liftline.schema import GENDERS, NUMERIC_INPUTS, POINT_COLUMNS

NAN = float("nan")
TEXT, TIME = pa.string(), pa.timestamp("us")
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()

# Chosen so that the cutoff falls in New York's daylight saving time (DST) gap.
LAST_PURCHASE = datetime(2024, 3, 24, 2, 30)
CUTOFF = LAST_PURCHASE - timedelta(days=14)

_LINE_SCHEMA = {
    "client_id": TEXT,
    "transaction_id": TEXT,
    "transaction_datetime": TIME,
    **dict.fromkeys(["purchase_sum", *POINT_COLUMNS], DOUBLE),
    "product_id": TEXT,
    "product_quantity": DOUBLE,
    "trn_sum_from_iss": DOUBLE,
}
_NODE_SCHEMA = {
    "feature": TEXT,
    "threshold": DOUBLE,
    "left_child": INT,
    "right_child": INT,
    "cover": DOUBLE,
    "p_buy": DOUBLE,
}
SCHEMAS = {
    "loyalty_members": {
        "client_id": TEXT,
        "age": LONG,
        "gender": TEXT,
        "first_issue_date": TEXT,
        "first_redeem_date": TEXT,
    },
    "products": {
        "product_id": TEXT,
        "category": TEXT,
        "net_weight": DOUBLE,
        "is_own_trademark": INT,
        "is_alcohol": INT,
    },
    "purchases": {**_LINE_SCHEMA, "store_id": TEXT, "loaded_at": TIME},
    "purchases_delta": {
        "till_note": TEXT,
        "loaded_at": TIME,
        **dict(reversed(_LINE_SCHEMA.items())),
    },
    "uplift_train": {"client_id": TEXT, "treatment_flg": INT, "target": INT},
    "uplift_test": {"client_id": TEXT},
    "holdout_scores": {
        "client_id": TEXT,
        "algo": TEXT,
        "treatment_flg": INT,
        "target": INT,
        "p_treatment": DOUBLE,
        "p_control": DOUBLE,
    },
    "forest_trees": {
        "tree_id": LONG,
        "arm": TEXT,
        "nodes": pa.list_(pa.struct(_NODE_SCHEMA)),
    },
    "scoring_requests": {
        "request_id": LONG,
        "received_at": TIME,
        "channel": TEXT,
        "body": TEXT,
    },
}

CARD_DATES = [
    "2023-05-01 12:00:00",
    "2023-05-01T23:59:59",
    "2022-02-28",
    "  2021-11-07 01:30:00 ",
    "2024-03-10 02:30:00",
    "2024-03-10 03:30:00",
    "2024-02-29",
    "0001-01-01",
    "9999-12-31 23:59:59",
    "1582-10-10",
    None,
]
INVALID_DATES = [
    "",
    "2023",
    "2023-02-29",
    "0000-01-01",
    "2023-5-1",
    "2023-05-01 24:00:00",
    "2023-05-01 12:00:60",
    "2023-05-01t12:00:00",
    "2023-05-01 12:00:00Z",
    "2023-05-01 12:00:00.5",
    "2023-05-01\n",
    "\t2023-05-01",
    "２０２３-05-01",
    "01.05.2023",
]

VALID_REQUEST = {
    "age": 37,
    "gender": "M",
    "n_transactions_pre": 6,
    "total_revenue_pre": 3146.66,
    "avg_basket_value_pre": 524.44,
    "n_product_lines": 31,
    "n_distinct_products": 24,
    "total_quantity": 40.5,
    "total_iss_sum": 3100.0,
    "tenure_days": 210,
    "recency_days_pre": 3.0,
    "has_redeemed": 1,
}


def write_table(path, name, rows):
    """Write a list of dicts to one Parquet file, using the schema of table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), path)


def write_data_dir(data_dir, rows_by_table):
    """Write every table to ``data_dir``. Tables missing from ``rows_by_table`` are empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def generate_tables(seed=7):
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    member_ids = [
        "house",
        "House",
        "house ",
        "",
        "0012345e67",
        "é",
        "😀",
        "￮",
        "a'b\\c",
    ]
    member_ids += [f"m{i:02}" for i in range(70)]
    client_ids = [*member_ids, "stranger", "visitor"]
    buyer_ids = [*["house"] * 35, *member_ids[:60], "stranger", None]
    purchases = _generate_purchase_lines(rng, buyer_ids, 400, LAST_PURCHASE)
    delta_lines = _generate_purchase_lines(
        rng, [*buyer_ids, "m65", "visitor"], 60, LAST_PURCHASE + timedelta(days=3)
    )
    till_notes = [None, "", ' two\nlines, "quoted" ', "ü"]
    return {
        "loyalty_members": [
            _generate_member(rng, client_id) for client_id in member_ids
        ],
        "products": [
            {
                "product_id": f"p{i}",
                "category": ("tea", "Tea", "", None)[i % 4],
                "net_weight": rng.choice(
                    [0.0, -0.0, 10.0, 0.0005, 25_000_000.0, NAN, None]
                ),
                "is_own_trademark": rng.choice([0, 1, None]),
                "is_alcohol": rng.choice([0, 0, 1, None]),
            }
            for i in range(11)
        ],
        "purchases": purchases,
        "purchases_delta": [
            {**line, "till_note": rng.choice(till_notes)}
            for line in delta_lines + rng.sample(purchases, 40)
        ],
        "uplift_train": [
            {
                "client_id": client_id,
                "treatment_flg": rng.choice([*[0, 1] * 8, None, 2]),
                "target": rng.choice([*[0, 1] * 8, None, -1]),
            }
            for client_id in client_ids[3:]
        ]
        + [{"client_id": "guest", "treatment_flg": 1, "target": 1}],
        "uplift_test": [
            {"client_id": client_id} for client_id in client_ids[:30] + client_ids[-15:]
        ],
        "holdout_scores": _generate_predictions(rng, client_ids),
        "forest_trees": [
            {"tree_id": 9 - i, "arm": arm, "nodes": generate_tree(rng, depth)}
            for i, (arm, depth) in enumerate(
                zip(["treatment", "control"] * 4, range(7))
            )
        ],
        "scoring_requests": [
            {
                "request_id": i,
                "received_at": CUTOFF
                + timedelta(minutes=rng.choice([-31, -30, 0, 29, 30, 9000])),
                "channel": channel,
                "body": body,
            }
            for i, (channel, body) in enumerate(generate_request_bodies())
        ],
    }


def generate_tree(rng, depth, features=None):
    """Generate the nodes of a valid decision tree. A path may split on a feature repeatedly."""
    features = features or [
        *NUMERIC_INPUTS[:3],
        *NUMERIC_INPUTS[-4:],
        f"gender_{GENDERS[0]}",
    ]
    nodes = []

    def build_subtree(remaining_depth):
        node_index = len(nodes)
        node = {"cover": float(rng.randint(1, 90)), "p_buy": rng.random()}
        nodes.append(node)
        if remaining_depth and (node_index == 0 or rng.random() < 0.8):
            node["feature"] = rng.choice(features)
            node["threshold"] = rng.choice([0.0, 0.5, 2.0, 4.0, 30.0, 45.0, 300.005])
            node["left_child"], node["right_child"] = build_subtree(
                remaining_depth - 1
            ), build_subtree(remaining_depth - 1)
            node["cover"] = (
                nodes[node["left_child"]]["cover"] + nodes[node["right_child"]]["cover"]
            )
        return node_index

    build_subtree(depth)
    return nodes


def generate_request_bodies():
    """Generate ``(channel, body)`` pairs, most of them deliberately malformed."""
    json_body = json.dumps(VALID_REQUEST)
    form_body = urlencode(VALID_REQUEST)
    literals = [
        "45",
        "45.0",
        "45.5",
        "4.5e1",
        "-0",
        "-1",
        "13",
        "14",
        "120",
        "121",
        "1e-30",
        "1e999",
    ]
    literals += [
        "2147483648",
        "9007199254740993",
        "9223372036854775807",
        "9223372036854775808",
    ]
    literals += [
        "45.00000000000000001",
        "4503599627370496.5",
        "1e-400",
        "9007199254740993.0",
        "0e-9",
    ]
    literals += [
        "4500e-2",
        "-9.223372036854775808E+18",
        "0.9223372036854775807e19",
        "1e19",
        "1e18",
    ]
    literals += [
        "true",
        "false",
        "null",
        "[45]",
        '{"age": 45}',
        '{"a": 1, "a": 2}',
        "0.5",
        "1",
    ]
    strings = [
        " 45 ",
        "+45",
        "45.",
        ".5",
        "",
        " ",
        "45d",
        "0x2D",
        "NaN",
        "Infinity",
        "4_5",
        "45\n",
    ]
    strings += [
        "true",
        "null",
        "４５",
        "1e",
        "1e-999999999",
        "F",
        "f",
        " F",
        "Ｆ",
        "a=b&c",
    ]
    bodies = []
    for field in (
        "age",
        "gender",
        "tenure_days",
        "share_alcohol_lines",
        "has_redeemed",
    ):
        for value in [*literals, *map(json.dumps, strings)]:
            bodies.append(("api", f'{json_body[:-1]}, "{field}": {value}}}'))
        bodies += [
            ("form", f"{form_body}&{urlencode({field: text})}")
            for text in literals + strings
        ]
    json_bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        "[]",
        f"[{json_body}]",
        json_body[:-1],
    ]
    json_bodies += [
        f" \n{json_body}\t",
        f"{json_body} x",
        f"{json_body},{json_body}",
        f"{json_body}]",
    ]
    json_bodies += [
        f'{json_body},{{"_end":1}}]',
        json_body.replace('"', "'"),
        f"{json_body[:-1]},}}",
    ]
    json_bodies += [
        json_body.replace("37", "NaN"),
        json_body.replace("37", "037"),
        form_body,
    ]
    json_bodies += [
        json_body.replace('"age"', '"Age"'),
        json_body.replace('"age"', '"\\u0061ge"'),
    ]
    json_bodies += [
        json.dumps(
            {"note": "x" * 50_000, "_end": 1, "inner": {"age": 3}, **VALID_REQUEST}
        )
    ]
    json_bodies += [
        f'{json_body[:-1]}, "n": {extra}}}'
        for extra in ("9" * 1_500, "1.", "01", "1 2")
    ]
    json_bodies += [
        json.dumps({'a"': ': 5, "age": 5,', "b": {"age": 1.5}, **VALID_REQUEST})
    ]
    form_bodies = [
        None,
        "",
        form_body,
        f"{form_body}&",
        f"{form_body}&ping",
        f"{form_body}&note=100%",
        f"Age=3&{form_body}",
    ]
    form_bodies += [
        form_body.replace("age=", "%61ge="),
        form_body.replace("&has_redeemed=1", ""),
        json_body,
    ]
    bodies += [("api", body) for body in json_bodies] + [
        ("form", body) for body in form_bodies
    ]
    return [
        *bodies,
        ("Form", form_body),
        ("Form", json_body),
        ("api", json_body),
        ("api", json_body),
    ]


def _generate_member(rng, client_id):
    return {
        "client_id": client_id,
        "age": rng.choice([*range(20, 70, 5), 13, 14, 120, 121, -5, None]),
        "gender": rng.choice([*GENDERS * 3, "f", "M ", "", "it's", None]),
        "first_issue_date": rng.choice(CARD_DATES * 8 + INVALID_DATES),
        "first_redeem_date": rng.choice(CARD_DATES + INVALID_DATES),
    }


def _generate_purchase_lines(rng, buyer_ids, n_receipts, max_timestamp):
    boundary_timestamps = [
        max_timestamp,
        CUTOFF,
        CUTOFF + timedelta(seconds=1),
        CUTOFF - timedelta.resolution,
        None,
    ]
    amounts = [0.0, -0.0, 0.1, 0.2, -49.99, 120.5, 1999.99, 3146.66, NAN, None]
    lines = []
    for i in range(n_receipts):
        timestamp = max_timestamp - timedelta(minutes=rng.randrange(70 * 24 * 60))
        prices = [rng.randrange(90_000) / 100 for _ in range(9)]
        receipt = {
            "client_id": rng.choice(buyer_ids),
            "transaction_id": f"t{rng.randrange(900)}",
            "transaction_datetime": boundary_timestamps[i % 5] if i < 40 else timestamp,
            "purchase_sum": rng.choice(amounts + prices),
            **{
                name: rng.choice([0.0, -0.0, 1.5, -30.0, NAN, None])
                for name in POINT_COLUMNS
            },
            "store_id": rng.choice(["s1", "s2", None]),
        }
        for _ in range(rng.randint(1, 4)):
            line = {
                **receipt,
                "product_id": rng.choice([*(f"p{n}" for n in range(14)), None, None]),
                "product_quantity": rng.choice([0.0, 1.0, 2.0, 1 / 3, NAN, None]),
                "trn_sum_from_iss": rng.choice(amounts),
                "loaded_at": max_timestamp
                + timedelta(hours=rng.randrange(3), microseconds=120_000),
            }
            if receipt["purchase_sum"] is None:
                line["purchase_sum"] = rng.choice([NAN, None])
            elif receipt["purchase_sum"] == 0:
                line["purchase_sum"] = rng.choice([0.0, -0.0])
            lines += [line] * rng.choice([1, 1, 1, 2])
    rng.shuffle(lines)
    return lines


def _generate_predictions(rng, client_ids):
    client_ids_by_algo = {
        "random_forest": client_ids,
        "logistic_regression": client_ids[:45],
        "automl": client_ids[10:],
        'Random_Forest, "v2"\n': client_ids[:4],
        "it's alone": ["nobody else"],
    }
    rows = [
        {
            "client_id": client_id,
            "algo": algo,
            "treatment_flg": rng.choice([*[0, 1] * 5, None, 2]),
            "target": rng.randint(0, 1),
            "p_treatment": rng.choice([0.0, 0.5, 0.5, 1.0, rng.random()]),
            "p_control": rng.choice([0.0, 0.5, 0.5, 1.0, rng.random()]),
        }
        for algo, algo_client_ids in client_ids_by_algo.items()
        for client_id in algo_client_ids
    ]
    duplicate_score_rows = [
        {**row, "algo": "boosted_trees"}
        for row in rows
        if row["algo"] == "random_forest"
    ]
    constant_score_rows = [
        {**row, "algo": "flat", "p_treatment": 0.3, "p_control": 0.2}
        for row in duplicate_score_rows[:30]
    ]
    return rows + duplicate_score_rows + constant_score_rows
