"""Small raw tables covering data quality edge cases. All rows and malformed values are synthetic."""

import random
from datetime import datetime

HOT_STUDENT_ID = "0000000000"
STUDENTS = [f"{number:011d}" for number in range(1, 41)]
EDGE_CASE_IDS = [
    None,
    None,
    "",
    " 00000000001",
    "4711.0",
    "ab",
    "AB",
    "nan",
    "\U0001f393",
    "\uff21",
]

TERMS = [
    f"HK{number} {year}-{year + 1}"
    for year in range(2021, 2024)
    for number in (1, 2, 3)
]
EDGE_CASE_TERMS = [
    None,
    "",
    "20231",
    " 020232\t",
    "99999999999",
    "2023-2024 HK2",
    "HK01 2023-2024",
    "hk1 2022-2023",
    " HK2 \x0b 2023-2024\n",
    "HK1 2023\u20132024",
    "HK1 23-24",
    "HK1 2024-2025",
    "1HK2 7",
    "HK1 0000",
    "to be settled " * 300 + "2022, term 2",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "3,25",
    "3.25d",
    "18 TC",
    " 3.5\t",
    "2\n",
    "2\u00a0",
    "\u0663",
    ".5",
    "3.",
    "+12",
    "-1",
    "-3",
    "0",
    "-0.0",
    "12.7",
    "2.5E+00",
    "99",
    "1e9",
    "1e999",
]
EDGE_CASE_RATES = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -0.2,
    0.0,
    1.0,
    1.3,
    87.0,
]

METHODS = ["1", "100", "100", "3", "100 ", "01", "tt", "TT", "nan", "", None]
GROUPS = ["A00", "A00", "A01", "D01", "a00", None]
MAJORS = ["IT", "ME", "EE", "\U0001f393", "\uff21", None]
AREAS = ["1", "2", "2NT", None]
FACULTIES = [
    "C\u01a1 kh\u00ed",
    "Co\u031b khi\u0301",
    'moved, see "note"\r\nand\nabove\\',
    None,
]


def make_edge_case_tables(seed=5):
    """Return a mapping of raw table names to lists of row tuples."""
    rng = random.Random(seed)

    def maybe_replace(value, replacements, probability=0.15):
        return rng.choice(replacements) if rng.random() < probability else value

    def random_student_id():
        return maybe_replace(
            maybe_replace(rng.choice(STUDENTS), EDGE_CASE_IDS),
            [HOT_STUDENT_ID],
            probability=1 / 3,
        )

    def random_term():
        return maybe_replace(rng.choice(TERMS), EDGE_CASE_TERMS)

    def random_decimal(low, high):
        return maybe_replace(f"{rng.uniform(low, high):.2f}", EDGE_CASE_NUMBERS)

    def random_credits():
        registered = rng.randint(4, 24)
        completed = maybe_replace(registered, range(registered + 3), probability=0.6)
        return maybe_replace(str(registered), EDGE_CASE_NUMBERS), maybe_replace(
            str(completed), EDGE_CASE_NUMBERS
        )

    def make_admission(student_id):
        year = maybe_replace(rng.randint(2020, 2023), [None, 999])
        method_and_group = rng.choice(METHODS), rng.choice(GROUPS)
        attributes = rng.choice(MAJORS), rng.choice(AREAS), rng.choice(FACULTIES)
        return (
            student_id,
            year,
            *method_and_group,
            random_decimal(18, 30),
            random_decimal(16, 26),
            *attributes,
        )

    def add_row_ids(rows):
        ids = rng.sample(range(-50, 5_000), len(rows) - 1) + [2**62]
        return [(row_id, *row) for row_id, row in zip(ids, rows)]

    records = [
        (
            random_student_id(),
            random_term(),
            random_decimal(0, 4),
            random_decimal(1, 4),
            *random_credits(),
        )
        for _ in range(600)
    ]
    admissions = [
        make_admission(student_id)
        for student_id in [
            *STUDENTS[3:],
            *STUDENTS[5:9],
            *EDGE_CASE_IDS[:6],
            HOT_STUDENT_ID,
        ]
    ]
    admissions.append(
        ("newcomer", 2024, "new route", "X99", "25", "20", "AI", "9", "Law")
    )
    registrations = [
        (random_student_id(), random_term(), random_credits()[0]) for _ in range(90)
    ]
    registrations += [("newcomer", "HK1 2024-2025", "15"), (STUDENTS[0], None, "-3")]
    forecasts = [
        (
            student_id,
            random_term(),
            *(maybe_replace(rng.uniform(0.3, 1.1), EDGE_CASE_RATES) for _ in range(3)),
        )
        for student_id in [*STUDENTS * 8, *EDGE_CASE_IDS * 3, *[HOT_STUDENT_ID] * 5]
    ]
    return {
        "academic_records": add_row_ids(records + records[:15]),
        "admissions": add_row_ids(admissions),
        "registrations": add_row_ids(registrations),
        "past_forecasts": add_row_ids(forecasts),
        "experiment_runs": experiment_runs(),
        "imported_runs": imported_runs(),
        "saved_models": saved_models(),
        "saved_trees": saved_trees(),
    }


def imported_runs():
    """Return runs whose metric names vary in case or whitespace, or collide with a param column."""
    metrics = [
        ("Rmse", 1.5),
        ("rmse ", float("inf")),
        ('a,"b', -1.0),
        ("param_depth", 0.25),
    ]
    params = [("path", "C:\\x\r\n"), ("seed", "007"), ("limit", "NaN"), ("never", None)]
    return [
        ("cased", datetime(2023, 1, 1), metrics, params),
        ("overruled", datetime(2023, 1, 2), [("param_depth", 9.0)], [("depth", None)]),
    ]


def saved_models():
    """Return two models; the newer one has its own feature order and category encodings."""
    encodings = [("major", "IT", 7), ("major", "nan", 3), ("faculty", "Law", 0)]
    return [
        (9, 0.5, ["major_code", "entry_score", "prev_gpa"], encodings),
        (2, 0.0, ["prev_gpa"], []),
    ]


def saved_trees():
    """Return trees covering both null directions, an encoded category split and a leaf-only tree."""

    def make_split(node_id, feature_index, threshold, missing_left, left, right):
        return node_id, feature_index, threshold, missing_left, left, right, None

    def make_leaf(node_id, value):
        return node_id, None, None, None, None, None, value

    gpa_nodes = [
        make_leaf(5, 0.2),
        make_split(0, 2, 2.0, False, 4, 5),
        make_split(4, 1, 25.0, True, 1, 8),
    ]
    major_nodes = [
        make_split(0, 0, 3.0, True, 1, 2),
        make_leaf(1, 0.0),
        make_split(2, 1, 22.0, False, 3, 4),
    ]
    return [
        (1, 9, 1.0, [*gpa_nodes, make_leaf(1, -0.6), make_leaf(8, -0.1)]),
        (2, 9, 0.5, [*major_nodes, make_leaf(3, 0.1), make_leaf(4, 0.8)]),
        (3, 9, 0.1, [make_leaf(0, 0.3)]),
        (4, 2, 1.0, [make_leaf(0, 9.0)]),
    ]


def experiment_runs():
    """Return runs with duplicate, missing and conflicting names."""
    valid_run = (
        "plain",
        datetime(2024, 3, 10, 2, 30),
        [("RMSE", 3.0)],
        [("depth", "6")],
    )
    return [
        valid_run,
        valid_run,
        ("no lists", datetime(2024, 12, 31, 23, 59, 59, 999_999), None, None),
        (
            "no values",
            datetime(2025, 1, 1),
            [("RMSE", float("nan")), None],
            [("depth", None)],
        ),
        (
            "odd names",
            datetime(2025, 3, 1, 14, 5, 9),
            [
                ("RMSE", 1),
                ("rmse", 2),
                (None, 5),
                ("RMSE", 4),
                ("", 6),
                ("val.m\u00e6 `x`", 0.5),
            ],
            [
                ("note", 'two\nlines, "quoted"'),
                ("depth", "3"),
                ("depth", None),
                ("", ""),
            ],
        ),
        (
            "clashes",
            datetime(2025, 4, 1),
            [("param_depth", 1.0), ("experiment", 2.0)],
            None,
        ),
        ("no metrics", datetime(2025, 5, 1), None, [("depth", "4")]),
        ("empty lists", datetime(2025, 6, 1), [], []),
    ]
