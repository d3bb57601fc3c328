"""Generate small input tables of edge-case rows. All data, including the corrupted lines, is synthetic."""

import csv
import io
import random
from datetime import timedelta

from holdfast.models.trees import NODE_COLUMNS
from holdfast.schemas import FLAG_COLUMNS, SESSION_COLUMNS, TIER_LEVELS
from tests.builders import INF, NAN, SCORE_TYPES, START_TIME, add_parquet_file

EDGE_CASE_STRINGS = [
    "unknown",
    " padded ",
    'say "hi", twice',
    "café",
    "café",
    "\U0001f3b2",
    "～",
    "a.b`c'${d}\\",
]
CATEGORY_LEVELS = {
    "game_type": ["poker", "Poker", "sports_betting", "roulette"],
    "sport_type": ["football", "x" * 3000],
    "country": ["BR", "BR", "BR", "DE"],
    "device_type": ["mobile", "Mobile", "desktop"],
    "payment_method": ["card", "crypto"],
    "vip_tier": ["bronze"] * 6 + list(TIER_LEVELS)[:4],
    "campaign_type": ["none", "cashback", "welcome_bonus"],
}
FORM_FIELDS = {
    "first_session_won": "int",
    "first_session_length": "double",
    "first_session_games_played": "int",
    "first_session_bonus_used": "int",
    "first_session_hour": "int",
}
LINE_TYPES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

# Three trees: one splits on a feature twice, one splits on a feature missing from all tables, and one is a single leaf.
TREE_NODES = [
    (10, 0, False, "first_session_length", 15.0, 11, 12, 100, 0.0),
    (11, 0, True, "", 0.0, 11, 11, 30, 0.4),
    (12, 0, False, "first_session_won", 0.5, 13, 14, 70, 0.0),
    (13, 0, False, "first_session_length", 45.0, 15, 16, 50, 0.0),
    (14, 0, True, "", 0.0, 14, 14, 20, -0.7),
    (15, 0, True, "", 0.0, 15, 15, 45, 0.1),
    (16, 0, True, "", 0.0, 16, 16, 5, -0.3),
    (3, 1, False, "first_session_retired", 0.5, 1, 2, 100, 0.0),
    (1, 1, False, "first_session_won", 0.5, 4, 5, 90, 0.0),
    (2, 1, True, "", 0.0, 2, 2, 10, 0.9),
    (4, 1, True, "", 0.0, 4, 4, 60, 0.05),
    (5, 1, True, "", 0.0, 5, 5, 30, -0.15),
    (20, 2, True, "", 0.0, 20, 20, 100, -0.125),
]


def write_edge_case_tables(output_dir):
    """Write each of the seven input tables as two Parquet files."""
    rng = random.Random(7)
    sessions = _generate_sessions(rng)
    tables = {
        "bet_sessions": (sessions, SESSION_COLUMNS),
        "session_csv_lines": (_generate_export_lines(rng, sessions), LINE_TYPES),
        "stored_features": _generate_features(rng),
        "model_scores": _generate_scores(rng),
        "what_if_requests": _generate_requests(rng),
        "linear_model": _build_linear_model(),
        "tree_model": (list(TREE_NODES), NODE_COLUMNS),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        add_parquet_file(output_dir / f"{name}.parquet", rows[::2], schema)
        add_parquet_file(output_dir / f"{name}.parquet", rows[1::2], schema)


def _generate_value(rng, name, dtype):
    if rng.random() < 0.1:
        return None
    if dtype == "string":
        return rng.choice(
            EDGE_CASE_STRINGS if rng.random() < 0.2 else CATEGORY_LEVELS[name]
        )
    if dtype == "int":
        return rng.randrange(
            2 if name in FLAG_COLUMNS else 7 if name == "day_of_week" else 24
        )
    return rng.choice(
        [
            NAN,
            0.0,
            0.0,
            -5.0,
            15.0,
            45.0,
            rng.randrange(1, 4000) / 4,
            rng.randrange(1, 4000) / 4,
        ]
    )


def _generate_session(rng, user_id, timed=True):
    # 12-hour steps make timestamp ties common and span the transition to daylight saving time.
    timestamp = (
        START_TIME + timedelta(hours=12 * rng.randrange(70), minutes=150)
        if timed and rng.random() > 0.05
        else None
    )
    row = {
        "user_id": user_id,
        "session_id": f"s{rng.getrandbits(40):x}",
        "timestamp": timestamp,
    }
    row["date"] = timestamp and timestamp.date()
    return row | {
        name: _generate_value(rng, name, dtype)
        for name, dtype in SESSION_COLUMNS.items()
        if name not in row
    }


def _generate_sessions(rng):
    """Generate sessions for regular users, a skewed account with a third of the rows, and 40 copies of one session."""
    rows = [
        _generate_session(rng, f"u{i}")
        for i in range(70)
        for _ in range(rng.choice([1, 1, 2, 3, 4, 7]))
    ]
    rows += [_generate_session(rng, "untimed", timed=False) for _ in range(3)] + [
        _generate_session(rng, None) for _ in range(15)
    ]
    rows += [
        _generate_session(rng, "shared") | {"bet_amount": rng.randrange(400) / 4}
        for _ in range(140)
    ]
    return rows + rng.sample(rows, 10) + [_generate_session(rng, "u3")] * 40


def _format_csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        ["NaN" if field != field else field for field in fields]
    )
    return buffer.getvalue()


def _generate_export_lines(rng, sessions):
    """Generate lines for CSV files with different headers and a mix of new, updated and malformed records."""
    headers = {
        "a.csv": list(SESSION_COLUMNS),
        "b.csv": [*sorted(SESSION_COLUMNS), "note"],
        "c.csv": [
            name
            for name in SESSION_COLUMNS
            if name not in ("is_holiday", "withdrawal_amount")
        ],
    }
    overrides = [
        {"timestamp": "2024-03-10T02:30:00Z"},
        {"timestamp": "2024-03-01 23:30:00-03:30"},
        {"timestamp": "2024-03-01"},
        {"date": "2023-02-29"},
        {"hour": "7.0"},
        {"bet_amount": "1e3"},
        {"is_weekend": "True"},
        {"bonus_used": "yes"},
        {"session_id": None},
    ]
    rows = [("empty.csv", 5, "user_id,session_id")]
    for file_name, header in headers.items():
        records = [
            _generate_session(rng, f"n{rng.randrange(12)}") | override
            for override in overrides + [{}] * 12
        ]
        records += [
            session | {"country": file_name} for session in sessions[:4] + sessions[:2]
        ]
        lines = [
            _format_csv_line(header),
            *(_format_csv_line(map(record.get, header)) for record in records),
        ]
        lines += ["", "cut,short", lines[0], lines[-1] + ",extra"]
        rows += [(file_name, 3 + 2 * i, line) for i, line in enumerate(lines)]
    return rows


def _generate_features(rng):
    valid_values = {
        "first_session_won": [0.0, 1.0],
        "first_session_length": [1.0, 15.0, 27.5, 45.0, 46.25, 480.0],
        "first_session_vip_tier_encoded": [-0.0, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0],
        "first_session_hour_sin": [-1.0, 0.25, 0.5],
        "first_session_constant": [0.0],
    }
    invalid_values = [None, NAN, INF, -INF]
    rows = [
        (
            f"u{i}",
            *(
                rng.choice(invalid_values if rng.random() < 0.15 else choices)
                for choices in valid_values.values()
            ),
        )
        for i in range(10, 70)
    ]
    schema = {
        "user_id": "string",
        **dict.fromkeys(valid_values, "double"),
        "target": "int",
    }
    return [(*row, rng.randrange(2)) for row in rows], schema


def _generate_scores(rng):
    """Generate scores covering bin and band boundaries, a constant model, and a model with only positive labels."""
    samplers = {
        "edges": lambda: rng.randrange(21) / 20,
        "hundredths": lambda: rng.choice([0.28, 0.29, 0.56, 0.57, 0.58]),
        "smooth": rng.random,
        "baseline_zero": lambda: 0.0,
        "churners_only": rng.random,
    }
    rows = []
    for model, sampler in samplers.items():
        for i in range(50):
            probability = sampler()
            label = 1 if model == "churners_only" else rng.choice([0, 0, 1, 1, 1, None])
            rows.append((f"u{i}", model, label, int(probability > 0.5), probability))
    rows += [*rng.sample(rows, 20), ("u1", "failed", 1, None, None)]
    return rows, SCORE_TYPES


def _generate_requests(rng):
    field_values = [[0, 1], [5.0, 15.0, 45.0, 60.0], [10, 11], [0, 1], [0, 13]]
    field_values += [[*TIER_LEVELS, "Gold"], ["email", "phone", "fax"]]
    rows = [
        (7 * i, *(rng.choice([*choices, None]) for choices in field_values))
        for i in range(60)
    ]
    return rows + rows[:5], {
        "request_id": "bigint",
        **FORM_FIELDS,
        "vip_tier": "string",
        "campaign_type": "string",
    }


def _build_linear_model():
    rows = [
        ("intercept", 0, 0.0, 1.0, 0.3),
        ("first_session_won", 1, 0.0, 1.0, -0.9),
        ("first_session_length", 2, 27.0, 30.0, -0.4),
        ("first_session_hour_sin", 3, -0.5, 0.9, 0.6),
        ("first_session_retired", 4, 1.0, 2.0, 0.2),
    ]
    return rows, {
        "feature": "string",
        "feature_no": "int",
        "center": "double",
        "spread": "double",
        "weight": "double",
    }
