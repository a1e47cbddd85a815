"""Small edge-case test tables. All names, values and corrupted lines are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from tillcast.schema import DATA_COLUMNS, EXPORT_HEADER, MEASURES

HOT_CITY = "Brimwich"
CITIES = [
    None,
    "",
    "null",
    "N/A",
    "brimwich",
    "Brimwich ",
    "Thèvre",
    "Thèvre",
    "Dun, Upper",
    "long " * 400,
]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
BRANDS = [
    None,
    "",
    'Big "Q"',
    "Back\\slash",
    "#1 Diner",
    "Nosh",
    "Nosh",
    "Nosh",
    "Ｐlim",
    "🍔 Plim",
]
SERVICE_TYPES = [
    None,
    "",
    "Dine_In",
    "other_types",
    "dine_in",
    "dine_in",
    "drive_thru",
    "delivery",
    "food_court",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2019-02-29",
    "2015-3-7",
    " 2012-06-01",
    "2015-03-07 00:00:00",
    "0000-00-00",
    "2014",
]
EDGE_CASE_DATES += ["2020-02-29", "2022-12-31", "2023-06-15", "1970-01-01"]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def make_restaurant(record_id, **overrides):
    """Build a valid restaurant row with every measure set to 1 unless overridden."""
    row = {
        "record_id": record_id,
        "revenue": 100.0,
        "city": "A",
        "brand": "B",
        "service_type": "kiosk",
    }
    return row | {"open_date": "2020-01-01"} | dict.fromkeys(MEASURES, 1.0) | overrides


def restaurants(count=240, seed=1):
    """Generate skewed rows: a third of the base rows share one city, and a third of the output duplicates one record.

    Revenue is linear in ``x1`` plus noise, and ``x2`` is ``-x1``. ``x3`` is constant, ``x4`` varies little around
    three billion, ``x5`` is constant wherever revenue is finite, and ``x6`` is nearly always zero.
    """
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        row = {name: float(rng.randint(0, 30)) for name in MEASURES}
        row |= {
            "x1": round(rng.gauss(50, 15), 2),
            "x3": 0.1,
            "x4": 3e9 + rng.randint(0, 90_000),
            "x5": 7.0,
        }
        row |= {
            "record_id": i * 3 - 30,
            "revenue": round(
                20_000 * row["x1"] + rng.gauss(0, 50_000), rng.choice([2, 2, 2, -5])
            ),
            "city": HOT_CITY if i % 3 == 0 else rng.choice(CITIES),
            "brand": rng.choice(BRANDS),
            "service_type": rng.choice(SERVICE_TYPES),
            "open_date": f"{rng.randint(1996, 2022)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
            "x2": -row["x1"],
            "x6": float(i % 50 == 0),
        }
        if i % 9 == 4:
            row["open_date"] = EDGE_CASE_DATES[i // 9 % len(EDGE_CASE_DATES)]
        if i % 11 == 5:
            row |= {
                rng.choice(["x1", "x7", "x100", "x200"]): rng.choice(NON_FINITE_VALUES)
                for _ in range(2)
            }
        if i % 17 == 6:
            row |= {
                "revenue": NON_FINITE_VALUES[i // 17 % len(NON_FINITE_VALUES)],
                "x5": 8.0,
            }
        rows.append(row)

    template_row = rows[0]
    variants = [
        {"city": "No revenue", "revenue": None},
        {"city": "Single", "revenue": 0.0},
        {"city": "Half cent", "revenue": 1_000_000.01},
        {"city": "Half cent", "revenue": 1_000_000.02},
        *[
            {"city": name, "revenue": 700_000.1}
            for name in ("Flat", "Flat twin")
            for _ in range(3)
        ],
        {"revenue": -250_000.555},
        {"revenue": 3_000_000.0},
        *[
            {"x8": None, "x9": 1.0},
            {"x8": 1.0, "x9": None},
            {"x8": math.nan, "x9": 1.0},
            {"x8": 0.0, "x9": 1.0},
        ]
        * 2,
        {"x8": -0.0, "x9": 1.0},
        {"city": None, "brand": "Nosh"},
        {"city": "Nosh", "brand": None},
        *[{}] * (count // 2),
    ]
    rows += [
        template_row | variant | {"record_id": 2**40 + i}
        for i, variant in enumerate(variants)
    ]
    rng.shuffle(rows)
    return rows


def planned_restaurants():
    rows = [
        {"plan_id": row.pop("record_id"), **row}
        for row in restaurants(count=60, seed=2)
    ]
    for row in rows[::5]:
        row |= {"city": "Newton", "service_type": "pop_up"}
    rows[1] |= {"city": None, "brand": "Unheard of", "service_type": None}
    return rows


def csv_line(row, quoting=csv.QUOTE_MINIMAL):
    non_finite_literals = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
    fields = [row[name] for name in DATA_COLUMNS]
    fields = [
        (
            non_finite_literals.get(str(value), value)
            if isinstance(value, float)
            else value
        )
        for value in fields
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def make_export_lines(lines_by_file):
    """Build ``export_lines`` rows from a mapping of file name to data lines, prepending a header to each file."""
    lines = (
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, data_lines in lines_by_file.items()
        for line_no, text in enumerate([",".join(EXPORT_HEADER), *data_lines], 1)
    )
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def export_lines():
    rows = restaurants(count=60, seed=3)
    measures_csv = ",1" * 200
    corrupted_lines = [
        "",
        ",",
        "," * 204,
        "," * 205,
        "5,A,B,kiosk,2020-01-01" + measures_csv[:-2],
        "5,A,B,kiosk,2020-01-01" + measures_csv + ",note" * 30_000,
        '5,"Open quote,B,kiosk,2020-01-01' + measures_csv,
        "5,A,B,kiosk,2020-01-01" + measures_csv[:-1] + '"12',
        '"","",""""," a ",""' + measures_csv,
        '1.5E+6,Mid "quote" here, padded ,"a,""b"",c",2020-01-01' + measures_csv,
        "+.5,A,B,kiosk,2020-01-01,5.,-1e-3" + measures_csv[4:],
        *(
            f"{invalid_revenue},A,B,kiosk,2020-01-01" + measures_csv
            for invalid_revenue in [
                "n/a",
                '"1,204"',
                " 1",
                "12d",
                "0x1p3",
                "nan",
                "1e",
                ".",
            ]
        ),
        "5,A,B,kiosk,2020-01-01,1,?,Inf" + measures_csv[6:],
    ]
    lines = make_export_lines(
        {
            "plain.csv": [csv_line(row) for row in rows[:70]],
            "all quoted/ü=%.csv": [csv_line(row, csv.QUOTE_ALL) for row in rows[70:]],
            "_corrupted.csv": corrupted_lines,
            "header_only.csv": [],
        }
    )
    random.Random(4).shuffle(lines)
    return lines


def revenue_forecasts():
    rng = random.Random(5)
    rows = []
    for restaurant in restaurants(count=200, seed=6):
        model, noise_stddev = rng.choice(
            [("close", 5e4), ("rough", 4e5), ("Rough", 4e5), ("Ｗild", 9e6)]
        )
        rows.append(
            {
                name: restaurant[name]
                for name in ("city", "brand", "service_type", "revenue")
            }
            | {
                "forecast_id": restaurant["record_id"],
                "model_name": model,
                "booked_at": datetime(2022, 3, 12, 23, 59, 59, 999_999)
                + timedelta(hours=rng.randint(0, 96)),
                "prediction": round(
                    (restaurant["revenue"] or 0) + rng.gauss(0, noise_stddev), 2
                ),
            }
        )
    for i, row in enumerate(rows[:12]):
        row |= (
            {"booked_at": None}
            if i < 6
            else {"prediction": NON_FINITE_VALUES[i % len(NON_FINITE_VALUES)]}
        )
    rare_models = [
        ("once", 5.0, 9e6),
        ("flat", 8e5, 1e5),
        ("flat", 8e5, 1e5),
        ("never", 5.0, None),
    ]
    for i, (model, revenue, prediction) in enumerate(rare_models):
        overrides = {
            "forecast_id": 10**15 + i,
            "model_name": model,
            "revenue": revenue,
            "prediction": prediction,
        }
        rows.append(rows[20] | overrides)
    return rows + rows[::7]


def build_all_tables():
    builders = (restaurants, planned_restaurants, export_lines, revenue_forecasts)
    return {builder.__name__: builder() for builder in builders}
