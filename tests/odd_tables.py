"""Small edge-case datasets for the standard tables. All data, including the corrupted text, is synthetic."""

import datetime as dt
import itertools
import json
import math
import random

from ratecast.spec import QUOTES
from tests.support import write_rows

START = dt.datetime(2024, 3, 1)
NAN, INF = math.nan, math.inf

RATE_TEXTS = [
    "71,5",
    " 71.5",
    "+71,5 ",
    "7,15E+01",
    "-0",
    ",5",
    "5,",
    "1e-999",
    "1e999",
    "1.071,5",
    "1 071,5",
    "71,5d",
    "71f",
    "0x1p3",
    "inf",
    "Infinity",
    "٧١",
    "71\n",
    "\t71",
    "71\u00a0",
    ",",
    "-",
    " ",
    "1e",
    "1_0",
    "USD_RUB",
    " NA",
    "Na",
    None,
    "",
    "NA",
    "#N/A N/A",
    "nan",
    "None",
]
DATE_TEXTS = [
    "2024-02-29",
    "2023-02-29",
    " 2024-01-05 ",
    "2024-01-05 00:00:00",
    "2024-01-05 00:00:01",
    "2024-1-5",
    "05.01.2024",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "1500-02-29",
    "9999-12-31",
    "2024-13-01",
    "2024-01-05\n",
    None,
    "NULL",
]
REMARKS = [
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "crlf\r\nline",
    "lone\rreturn",
    "\r",
    "\n",
    "  padded  ",
    " ",
    '"',
    '""',
    '"quoted"',
    "#hash",
    "закрытие",
    "tab\t",
    "nul\x00byte",
    "\ufeffmark",
    "x" * 25_000,
    None,
    "n/a",
]


def quotes(seed=1):
    """Generate series of varying length, including a long one and one dominated by duplicates of a single quote."""
    rng, ids, rows = random.Random(seed), itertools.count(1), []
    for series_id, length in enumerate(
        [400, 90, 60, 40, 14, 13, 12, 9, 8, 7, 2, 1, 30, 30], start=-1
    ):
        rates = [70.0, 80.0, 90.0]
        for step in range(length):
            rates = [
                round(rate + rng.choice([0, 1, 1, 1]) * rng.gauss(0, 0.5), 4)
                for rate in rates
            ]
            observed = [
                (
                    rng.choice([None, NAN, INF, -INF])
                    if length > 30 and rng.random() < 0.01
                    else r
                )
                for r in rates
            ]
            observed = {11: [0.1, 0.2, 0.3], 12: [rates[0], None, rates[2]]}.get(
                series_id, observed
            )
            quoted_at = START + dt.timedelta(hours=step * 4000 // length)
            received_at = quoted_at + dt.timedelta(days=rng.choice([0] * 12 + [3, 200]))
            rows += [(next(ids), series_id, quoted_at, *observed, received_at)] * (
                2 if length > 30 and rng.random() < 0.05 else 1
            )
            if length > 30 and rng.random() < 0.05:
                corrected = rng.choice([None, rates[0] + 1, rates[0] - 1])
                delay = dt.timedelta(rng.choice([0, 150]))
                rows.append(
                    (
                        next(ids),
                        series_id,
                        quoted_at,
                        corrected,
                        *rates[1:],
                        received_at + delay,
                    )
                )
    rows += [
        next(
            row
            for row in rows
            if row[1] == 1 and row[2] > START + dt.timedelta(days=50)
        )
    ] * 350
    rng.shuffle(rows)
    return rows


def raw_rates(seed=2):
    rng, rows = random.Random(seed), []

    def add_row(
        series_id, usd="70,1", eur="80,2", gbp="90,3", date="2024-01-09", remark="close"
    ):
        rows.extend(
            [(len(rows) * 3 - 50, series_id, usd, eur, gbp, date, remark)]
            * rng.choice([1, 1, 1, 2])
        )

    for text in RATE_TEXTS:
        add_row(1, usd=text)
        add_row(rng.choice([1, 2]), gbp=text, eur=rng.choice(RATE_TEXTS))
        add_row(1)
    for text in DATE_TEXTS:
        add_row(3, date=text)
    for text in REMARKS:
        add_row(4, remark=text)
    add_row(5, remark=None)
    add_row(6, usd="x")
    add_row(6, gbp="y")
    add_row(7)
    rows += [rows[-1]] * 90
    rng.shuffle(rows)
    return rows


def rate_files(seed=3):
    rng = random.Random(seed)
    header = b"USD_RUB;EUR_RUB;GBP_RUB"
    contents = [
        b"",
        b"\r\n  \n",
        header,
        b"\xef\xbb\xbf",
        b"\xef\xbb\xbf  \n" + header + b"\n1;2;3",
        b"\xef\xbb\xbf\xef\xbb\xbf" + header + b"\n1;2;3",
        b"\xef\xbb\xbfGBP_RUB;EUR_RUB;USD_RUB\n1;2;3\xff\n4;5;6",
        header
        + b"\r1;2;3\r\r 4 ;5;6;7\r8;9\r\t\r"
        + header
        + b"\r;;\rNA;1;2\r1;2;3\x0b\r",
        b'"GBP_RUB";"USD_RUB";"EUR_RUB";"a;""b"""\n"1,5";2;"3";"x;y"\n1;2;3;""\n1;2;3;""""\n1;2;3;"NA"\n"1;2";3;4;5',
        b'"a;b;c;d"\n"1;2;3;4"\n"1;2;3"\n"1;2"\n"1;2;3;NA"\n1;2;3\n"4;5;6";7\n""\n"x;2;3"',
        b'"a;b"\n"1;2"',
        b"date;USD_RUB;EUR_RUB;GBP_RUB;USD_RUB\nd;1;2;3;4\n;1;2;3;4\nd;1;2;3;oops\nd;1;2;3",
        b"usd_rub;EUR_RUB ;GBP_RUB;\n1;2;3;4\n1;2;3;",
        b";;\n1;2;3",
        b"USD_RUB;EUR_RUB\n1;2",
        b"a\tb\tc\n1\t2\t3",
        "Доллар;Евро;Фунт;Ёж №1\n1;2;3;ЂЃ‚ѓ…\n".encode("windows-1251"),
        b"D\xf3lar;Euro;Libra;\x98\n1;2;3;\x85\xa3\n",
        "USD_RUB;EUR_RUB;GBP_RUB;И\n1;2;3;a\u2028b\u0085c\U0001f4b1\n".encode(),
        b"a\xc0\x80b\n\xed\xa0\x80\n\xf4\x90\x80\x80\n\xe2\x82\n \xff \n\xef\xbf\xbd\xe2\xe2\x82\xac",
    ]
    fuzz_bytes = b"\x80\xbf\xc2\xe0\xa0\xed\xf0\x90\xf4\x98\n ;1"
    contents += [
        bytes(rng.choices(fuzz_bytes, k=rng.randint(1, 12))) for _ in range(150)
    ]
    for _ in range(8):
        lines = (
            ";".join(f"{rng.uniform(60, 99):.3f}".replace(".", ",") for _ in range(3))
            for _ in range(30)
        )
        contents.append(header + b"\n" + "\n".join(lines).encode())
    rng.shuffle(contents)
    return [
        (
            f"{rng.choice(['a', 'Z', 'я', '～', '\U0001f4b1'])}{i}.csv",
            rng.choice([1, 1, 1, 2, 3, 10 + i]),
            START + dt.timedelta(rng.randint(0, 30)),
            content,
        )
        for i, content in enumerate(contents)
    ]


def make_request_body(rng, **overrides):
    """Build a request body from valid defaults. Overrides are raw JSON text; None omits the field."""
    values = {name: f"{rng.uniform(60, 99):.4f}" for name in QUOTES.names} | {
        "day_of_week": "2",
        "is_weekend": "0",
    }
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}'
            for name, text in (values | overrides).items()
            if text is not None
        )
        + "}"
    )


def score_requests(seed=4):
    rng = random.Random(seed)
    values = [
        "true",
        "false",
        '"true"',
        '"tru\\u0065"',
        "null",
        "NaN",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "-NaN",
        "INF",
        "+INF",
        "nan",
        "True",
        "1true",
        "truefalse",
        "1e999",
        "1e30",
        "-3e29",
        "1E-400",
        "-0",
        "2.0",
        "2.5",
        '"2.0"',
        '" 7 "',
        '"\\t7"',
        '"\\u0037"',
        '"7,5"',
        '"7d"',
        '"NaN"',
        '""',
        '"+.5"',
        "+1",
        "01",
        "1.",
        ".5",
        "[1]",
        '{"v": 1}',
        "1" * 40,
        "9" * 400,
        '"\\x"',
        '"a\nb"',
        "[1,]",
        "[NaN, true]",
        None,
    ]
    names = ("EUR_RUB_MA_5", "is_weekend", "other")
    payloads = [
        make_request_body(rng, **{name: text}) for text in values for name in names
    ]
    body = make_request_body(rng)
    payloads += [
        None,
        "",
        " ",
        "{}",
        "null",
        "17",
        '"text"',
        "[]",
        f"[{body}]",
        body[:-1],
        body[:200],
        body.replace('"', "'"),
        "\ufeff" + body,
        "\ufeff\ufeff" + body,
        " \ufeff" + body,
        f"\r\n\t {body} \n",
        body + "x",
        body + body,
        body + ",",
        f"{body},{body}",
        body + "]}",
        body + "]} x",
        body + '],"x":[1',
        '1],"items":[' + body,
        body + "\x00",
        "\x0c" + body,
        body[:-1] + ",}",
        body + " // note",
        body.replace("USD_RUB", "usd_rub", 1),
        body.replace("USD_RUB", "USD\\u005fRUB"),
        body[:-1] + ', "USD_RUB": 1}',
        body[:-1] + ', "USD_RUB": null}',
        '{"USD_RUB": [], ' + body[1:],
        '{"USD_RUB": 90.5, "EUR_RUB": 98.2}',
        f'{{"nested": {body}}}',
        json.dumps(json.loads(body), indent=2),
        make_request_body(rng, note=json.dumps('true \\" NaN \\'), is_weekend="true"),
        make_request_body(rng, corrupt="1", items="2"),
        make_request_body(
            rng, note=json.dumps('"true", ' * 10_000), is_weekend="false"
        ),
    ]
    oversized_fields = [
        {"big": "7" * 1200},
        {"deep": "[" * 1100 + "]" * 1100},
        {"k" * 60_000: "1"},
    ]
    for extra in oversized_fields:
        payloads += [
            make_request_body(rng, **extra),
            make_request_body(rng, **extra, USD_RUB=None, EUR_RUB="NaN", GBP_RUB="[1]"),
        ]
    payloads += [
        make_request_body(rng, USD_RUB="70." + "5" * 1200),
        make_request_body(rng, deep="[" * 1100 + "]" * 1099 + "}"),
    ]
    payloads += [make_request_body(rng) for _ in range(20)]
    rows = [
        (
            i,
            rng.choice([None, 1, 1, 2, 3]),
            START + dt.timedelta(minutes=rng.randint(0, 4000)),
            payload,
        )
        for i, payload in enumerate(payloads)
    ]
    return rows + rng.sample(rows, 30) + [rows[-1]] * 60


def model_bundles(seed=5):
    rng = random.Random(seed)

    def make_bundle(names=QUOTES.names, **overrides):
        return {
            "model_name": "LogisticRegression",
            "saved_at": START,
            "feature_names": list(names),
            "scaler_means": [
                0.0 if "change" in str(name) or "week" in str(name) else 80.0
                for name in names
            ],
            "scaler_scales": [rng.uniform(5, 10) for _ in names],
            "weights": [rng.gauss(0, 0.3) for _ in names],
            "intercept": 0.1,
        } | overrides

    two_features = ("USD_RUB", "is_weekend")
    rows = [
        make_bundle(),
        make_bundle(two_features),
        make_bundle(two_features, weights=[0.0, 0.0], intercept=0.0),
        make_bundle(two_features, scaler_scales=[-2.0, 1.0]),
        make_bundle([*reversed(QUOTES.names), "USD_RUB"]),
        make_bundle(weights=None),
        make_bundle(intercept=None, scaler_means=None),
        make_bundle(scaler_scales=None),
        make_bundle(feature_names=None),
        make_bundle(()),
        make_bundle(two_features, weights=[1.0]),
        make_bundle(("usd_rub", "USD_RUB", "usd_rub")),
        make_bundle(("USD_RUB", None)),
        make_bundle(two_features, weights=[NAN, 1.0]),
        make_bundle(two_features, scaler_means=[None, 1.0]),
        make_bundle(two_features, scaler_scales=[-0.0, 1.0]),
        make_bundle(intercept=INF),
    ]
    return [{"bundle_id": 10 + i, **row} for i, row in enumerate(rows)]


def model_runs():
    return [
        (
            run_id,
            run_id // 3,
            run_id % 2,
            "RandomForest",
            START,
            None if run_id == 4 else 100,
            None,
        )
        for run_id in range(15)
    ]


def logged_scores(seed=6):
    rng, rows = random.Random(seed), []

    def add_score(run_id, fold_no, outcome, score, copies=1):
        observed_at = START + dt.timedelta(rng.randint(0, 90))
        rows.extend(
            [(len(rows), run_id, fold_no, 1, observed_at, outcome, score)] * copies
        )

    for _ in range(600):
        outcome = rng.randint(0, 1)
        add_score(
            0,
            None,
            outcome,
            0.5 + (rng.random() + outcome / 4) * 1e-9,
            rng.choice([1, 1, 2]),
        )
        add_score(
            1,
            rng.choice([None, None, 0, 1]),
            outcome,
            rng.choice([0.0, -0.0, 0.15, 0.35, 0.5, 0.55, 1.0]),
        )
    for run_id, fold_no in itertools.product((2, 3, 99), (None, -1, 0, 7)):
        for _ in range(15):
            outcome = rng.choice([0, 0, 1, 1, None, -1])
            add_score(
                run_id,
                fold_no,
                outcome,
                rng.choice([rng.random()] * 8 + [None, NAN, 1.5, -1.0]),
            )
    for run_id, fold_no in itertools.product((6, 7, 8), (None, 0)):
        for outcome, score in [(0, 0.2), (1, 0.4), (0, 0.6), (1, 0.8)]:
            add_score(run_id, fold_no, outcome, score)
    for run_id, fold_no, outcome, score in [
        (5, None, 1, 0.9),
        (5, 0, 0, 0.1),
        (5, 1, 0, 0.1),
        (5, 1, 1, 0.2),
        (9, None, 1, 0.1),
        (9, None, 0, 0.9),
        (10, 0, 1, 0.9),
        (10, 0, 0, 0.1),
        (11, None, None, 0.5),
        (12, None, 0, 0.3),
        (12, None, 1, 0.3),
    ]:
        add_score(run_id, fold_no, outcome, score)
    add_score(3, None, 1, 0.7, copies=700)
    rng.shuffle(rows)
    return rows


def events(seed=7):
    rng = random.Random(seed)
    return [
        (
            rng.randint(0, 3),
            rng.choice([None, *(START + dt.timedelta(day) for day in range(20))]),
            rng.choice([None, 1, 1, 1, 1, 2, rng.randint(3, 8)]),
            rng.choice([None, NAN, -INF, *[rng.random()] * 60]),
        )
        for _ in range(600)
    ]


def write_all_tables(data_dir):
    tables = {"rate_history": quotes()} | {
        builder.__name__: builder()
        for builder in (
            raw_rates,
            rate_files,
            score_requests,
            model_bundles,
            model_runs,
            logged_scores,
            events,
        )
    }
    for name, rows in tables.items():
        write_rows(data_dir, name, rows, files=4)
    return str(data_dir)
