"""Edge-case rows appended to the test tables. All are synthetic and intentionally malformed."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
FIRST_ID = 900_000

_CENSUS_LINE = "41, Company, 1200, Upper, 6, Partnered, Desk-work, Head, Black, Female, 0, 0, 40, Norvalia, >50K"
_CREDIT_LINE = (
    "A12 24 A30 A410 1874 A61 A72 3 A93 A101 4 A121 21 A143 A152 1 A173 1 A191 A201 2"
)
_FIRES_HEADER = "X,Y,month,day,FFMC,DMC,DC,ISI,temp,RH,wind,rain,area"
_FIRES_LINE = "8,2,jan,fri,93.9,128.5,563.4,8.3,12.9,60,3.7,0.0,1.25"
_FILES = [
    (
        "wine_red",
        [
            '"ph";"ph";"quality"',
            "3.1;9;5",
            "3.;1;+5",
            "1e3;1;-0.5",
            ";;",
            "1;2",
            "3.1\n;9;5",
        ],
    ),
    ("wine_white", [None, "1;2;3"]),
    ("Wine_red", ['"ph"', "3.3"]),
    (
        "fires",
        [
            f"{_FIRES_HEADER},X",
            f"{_FIRES_LINE},text",
            _FIRES_LINE.replace("jan", "lone") + ",",
            _FIRES_LINE.replace("fri", "") + ",1",
        ],
    ),
    ("fires", [_FIRES_HEADER, f"{_FIRES_LINE};", _FIRES_LINE]),
    (
        "notes",
        [
            'a,"b,c",d,e',
            '1,"say ""hi"", twice",,007',
            '-2,"",,1.50',
            "",
            '3,"' + 'x"",' * 3000 + '",,4',
        ],
    ),
    ("notes", ["only", "", "٣", "12"]),
]


def _generate_file_lines() -> Iterator[dict]:
    for file_id, (dataset, lines) in enumerate(_FILES, start=FIRST_ID):
        for line_no, line in enumerate(lines, start=1):
            if line is not None:
                yield {
                    "file_id": file_id,
                    "line_no": line_no,
                    "dataset": dataset,
                    "raw_line": line,
                }


# Final (population, worst-group) errors of a sweep's capped runs, including duplicate, collinear and dominated points.
_SWEEP_POINTS = [
    (1, 9),
    (1, 10),
    (2, 5),
    (2, 5),
    (3, 4.5),
    (4, 3),
    (5, 2),
    (6, 2),
    (7, 8),
]


def _generate_sweep_history() -> Iterator[dict]:
    for run_id, (population_error, worst_group_error) in enumerate(
        [(1, 3), *_SWEEP_POINTS], start=FIRST_ID
    ):
        for round_no in (1, 2, 5):
            row = {"run_id": run_id, "round_no": round_no, "split_name": "train"}
            errors = {
                ("b", "é"): worst_group_error,
                ("b", "z"): worst_group_error,
                ("population", "x"): 0,
                ("a", ""): INF,
            }
            for (group_type, value), error in {
                **errors,
                ("population", "all"): population_error,
            }.items():
                metric = "0/1 Loss" if value == "all" else "FP"
                yield {
                    **row,
                    "metric": metric,
                    "group_type": group_type,
                    "group_value": value,
                    "round_error": error,
                }


_SWEEP_SETTINGS = {"sweep_id": FIRST_ID, "learner": "paired", "loss": "FP"}
_HIDDEN_UNIT = {"bias": -1.0, "weights": [0.02, 0.1, 0.1, 0.0, 0.3]}

# Each entry overrides columns in a copy of the table's first complete row. It gets a new ID unless it specifies one.
EDGE_CASE_OVERRIDES = {
    "predictions": [
        *({"probability": value} for value in (0.0, 0.5, 1.0, NAN, INF, -1e-9, None)),
        *({"race": value} for value in ("", " White", "white", "Ünknown", None)),
        {"outcome": -1},
        *[
            {
                "prediction_id": FIRST_ID - 1,
                "scored_at": datetime(1999, 12, 31, 23, 59, 59),
            }
        ]
        * 50,
        *(
            {"model_id": FIRST_ID, "race": race, "outcome": 1, "probability": 0.25}
            for race in ("é", "z", "Z")
        ),
        {"model_id": FIRST_ID + 1, "race": None, "sex": None, "age_band": None},
    ],
    "screenings": [
        {
            "case_id": -5,
            "race": "Only repeat offenders",
            "two_year_recid": 1,
            "age": 19,
            "priors_count": 12,
        },
        {
            "race": "Only repeat offenders",
            "two_year_recid": 1,
            "age": 22,
            "priors_count": 9,
        },
        {"race": "asian", "two_year_recid": 0, "age": 70},
        {"c_charge_degree": "m", "c_charge_desc": ""},
        {"two_year_recid": 2},
        {"age": None},
    ],
    "bike_rentals": [
        {"temperature": INF},
        {"humidity": NAN},
        {"seasons": "Lone season", "station_id": FIRST_ID},
        {"rented_bike_count": -2600},
        *[{"rental_id": FIRST_ID - 1, "functioning_day": "it's ${odd} \\ '"}] * 300,
    ],
    "bank_calls": [
        {"job": "", "y": "no"},
        {"call_month": "dec", "marital": "new ' level", "loan": "maybe"},
        {"call_month": "jan", "education": "\U0001f393"},
        {"call_month": "jan", "education": "ｅ"},
        {"job": None},
    ],
    "card_accounts": [
        {"limit_bal": INF},
        {"bill_amt1": -1_000_000.0},
        {"default_next_month": 3},
        {"sex": None},
    ],
    "communities": [
        dict.fromkeys(
            ["racepctblack", "racepctwhite", "racepctasian", "racepcthisp"], NAN
        ),
        {
            "racepctblack": None,
            "racepctwhite": 0.4,
            "racepctasian": 0.4,
            "racepcthisp": NAN,
        },
        {"racepcthisp": INF, "indicator_01": -INF},
        {"population": 0.0},
        {"violentcrimesperpop": NAN},
    ],
    "census_lines": [
        {"raw_line": line}
        for line in (
            _CENSUS_LINE.replace(" Norvalia", ' "Nor\\"valia\\ '),
            _CENSUS_LINE.replace(" Norvalia", "Nor\r\nva\rlia\n"),
            _CENSUS_LINE.replace("41,", ","),
            _CENSUS_LINE.replace("41,", " ,"),
            _CENSUS_LINE.replace("41,", "41\n,"),
            _CENSUS_LINE.replace("41,", "-007  ,"),
            _CENSUS_LINE.replace("1200", "1234567890"),
            _CENSUS_LINE + "\n",
            None,
        )
    ],
    "credit_lines": [
        {"raw_line": line}
        for line in (
            "\t" + _CREDIT_LINE.replace(" ", " \x0b\f") + "\r\n",
            _CREDIT_LINE.replace(" ", " ", 1),
            _CREDIT_LINE[:-1] + "01",
            _CREDIT_LINE[:-1] + "-1",
            _CREDIT_LINE.replace("A30", "A3٠"),
            _CREDIT_LINE.replace("A30", "4"),
            "",
        )
    ],
    "csv_lines": list(_generate_file_lines()),
    "run_settings": [
        {**_SWEEP_SETTINGS, "relaxed": None, "equal_error": None},
        *(
            {**_SWEEP_SETTINGS, "relaxed": True, "gamma": gamma}
            for gamma in (NAN, INF, None, 0.0, 4.4995, 2.0, 2.0, 9.0, 1.0)
        ),
        {"sweep_id": None, "learner": "linear", "loss": "My-Log-Loss"},
        {"sweep_id": None, "learner": "linear", "loss": None, "equal_error": True},
        {"sweep_id": None, "learner": None, "loss": None},
    ],
    "court_cases": [
        {"court_id": -1, "failed_to_appear": 1},
        {"court_id": None},
        {"failed_to_appear": 9},
        {"age": None},
    ],
    "lineitem": [
        {"l_partkey": None},
        {"l_partkey": -5, "l_tax": NAN},
        {"l_extendedprice": INF},
        {"l_returnflag": None},
        *[{"l_orderkey": FIRST_ID, "l_linenumber": None, "l_quantity": -0.0}] * 2,
        *({"l_partkey": 2**60 + offset, "l_suppkey": -offset} for offset in (1, 2)),
        *(
            {"l_linestatus": status}
            for status in ("", "f", "\uffff", "\U00010000", "x" * 100, "x" * 101)
        ),
    ],
    "round_errors": list(_generate_sweep_history()) * 2,
    "saved_models": [
        {"coefficients": [30.0, 0.0, 0.0, 0.0, 0.0], "intercept": -900.0},
        {"coefficients": [1.0, None, 1.0, 1.0, 1.0]},
        {"intercept": INF},
        {"learner": "mlp", "coefficients": [2.0], "hidden_units": [_HIDDEN_UNIT]},
        {
            "learner": "mlp",
            "coefficients": [2.0, 1.0],
            "hidden_units": [_HIDDEN_UNIT, None],
        },
        {
            "learner": "mlp",
            "coefficients": [2.0],
            "hidden_units": [{**_HIDDEN_UNIT, "weights": [1.0]}],
        },
        {"learner": "mlp", "hidden_units": None},
    ],
}


def write_tables_with_edge_cases(source: Path, target: Path) -> None:
    for name, overrides in EDGE_CASE_OVERRIDES.items():
        table = pq.read_table(source / f"{name}.parquet")
        base_row = (
            (table if name == "saved_models" else table.drop_null())
            .slice(0, 1)
            .to_pylist()[0]
        )
        id_column = table.column_names[0]
        new_rows = [
            {**base_row, id_column: row_id, **override}
            for row_id, override in enumerate(overrides, start=FIRST_ID)
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(new_rows, table.schema)]),
            target / f"{name}.parquet",
        )
