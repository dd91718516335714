"""Small hand-made swipe timelines, one badge per case, with the attendance
each policy must give them.  Dates are January 2026 unless a month is given.
The badge codes are made up for the tests."""

from __future__ import annotations

import datetime as dt

from presence.schemas import BADGE_SWIPES


def t(day: int, hh: int, mm: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2026, month, day, hh, mm)




CASES = {
    "A": [("IN", t(5, 9)), ("OUT", t(5, 12)), ("IN", t(5, 13)), ("OUT", t(5, 17))],
    "B": [("IN", t(5, 22)), ("OUT", t(6, 2))],
    "C": [("IN", t(5, 20))],
    "D": [("IN", t(5, 8)), ("IN", t(5, 10)), ("OUT", t(5, 12))],
    "E": [("IN", t(5, 18)), ("IN", t(8, 9)), ("OUT", t(8, 11))],
    "F": [("IN", t(5, 23)), ("OUT", t(6, 0))],
    "G": [("OUT", t(5, 7)), ("IN", t(5, 15))],
    "H": [("IN", t(5, 20)), ("OUT", t(7, 6))],
    "I": [("IN", t(31, 22)), ("OUT", t(1, 3, month=2))],
    "J": [("IN", t(5, 9)), ("OUT", t(5, 9))],
    "K": [("IN", t(5, 9)), (None, t(5, 11))],
}


def case_rows(cases=CASES):
    rows, next_id = [], 1
    for name, events in cases.items():
        for kind, when in events:
            rows.append((next_id, f"CASE_{name}", when, kind, when))
            next_id += 1
    return rows


def case_frame(spark, cases=CASES):
    return spark.createDataFrame(case_rows(cases), BADGE_SWIPES)


def d(day: int, month: int = 1) -> dt.date:
    return dt.date(2026, month, day)


# (badge, day) -> (hours, sessions, first in, last out, mean)
STRICT = {
    ("CASE_A", d(5)): (7, 2, t(5, 9), t(5, 17), 3.5),
    ("CASE_B", d(5)): (2, 1, t(5, 22), t(6, 0), 2),
    ("CASE_B", d(6)): (2, 1, t(6, 0), t(6, 2), 2),
    ("CASE_D", d(5)): (2, 1, t(5, 10), t(5, 12), 2),
    ("CASE_E", d(8)): (2, 1, t(8, 9), t(8, 11), 2),
    ("CASE_F", d(5)): (1, 1, t(5, 23), t(6, 0), 1),
    ("CASE_H", d(5)): (4, 1, t(5, 20), t(6, 0), 4),
    ("CASE_H", d(6)): (24, 1, t(6, 0), t(7, 0), 24),
    ("CASE_H", d(7)): (6, 1, t(7, 0), t(7, 6), 6),
    ("CASE_I", d(31)): (2, 1, t(31, 22), t(1, 0, month=2), 2),
    ("CASE_I", d(1, 2)): (3, 1, t(1, 0, month=2), t(1, 3, month=2), 3),
}

WEEK = (d(4), d(10))
IMPUTED = {
    ("CASE_A", d(5)): STRICT[("CASE_A", d(5))],
    ("CASE_B", d(5)): STRICT[("CASE_B", d(5))],
    ("CASE_B", d(6)): STRICT[("CASE_B", d(6))],
    ("CASE_C", d(5)): (4, 1, t(5, 20), t(6, 0), 4),
    ("CASE_D", d(5)): (18, 2, t(5, 8), t(6, 0), 9),
    ("CASE_E", d(5)): (6, 1, t(5, 18), t(6, 0), 6),
    ("CASE_E", d(8)): STRICT[("CASE_E", d(8))],
    ("CASE_F", d(5)): STRICT[("CASE_F", d(5))],
    ("CASE_F", d(6)): (0, 0, t(6, 0), t(6, 0), 0),
    ("CASE_G", d(5)): (9, 1, t(5, 15), t(6, 0), 9),
    ("CASE_H", d(5)): STRICT[("CASE_H", d(5))],
    ("CASE_H", d(6)): STRICT[("CASE_H", d(6))],
    ("CASE_H", d(7)): STRICT[("CASE_H", d(7))],
    ("CASE_J", d(5)): (0, 0, t(5, 9), t(5, 9), 0),
    ("CASE_K", d(5)): (2, 1, t(5, 9), t(5, 11), 2),
    ("NO_ATTENDANCE", d(4)): (0, 0, None, None, 0),
    ("NO_ATTENDANCE", d(9)): (0, 0, None, None, 0),
    ("NO_ATTENDANCE", d(10)): (0, 0, None, None, 0),
}

LITERAL_E = {
    d(5): (6, 1, t(5, 18), t(6, 0), 6),
    d(6): (0, 0, t(6, 0), t(6, 0), 0),
    d(7): (-24, 0, t(7, 0), t(6, 0), -24),
    d(8): (-46, 1, t(8, 0), t(8, 11), -23),
}

ENVELOPE = {
    ("CASE_A", d(5)): (8, 1, t(5, 9), t(5, 17), 8),
    ("CASE_B", d(5)): (None, 1, t(5, 22), None, None),
    ("CASE_B", d(6)): (None, 1, None, t(6, 2), None),
    ("CASE_C", d(5)): (None, 1, t(5, 20), None, None),
    ("CASE_D", d(5)): (4, 1, t(5, 8), t(5, 12), 4),
    ("CASE_E", d(5)): (None, 1, t(5, 18), None, None),
    ("CASE_E", d(8)): (2, 1, t(8, 9), t(8, 11), 2),
    ("CASE_F", d(5)): (None, 1, t(5, 23), None, None),
    ("CASE_F", d(6)): (None, 1, None, t(6, 0), None),
    ("CASE_G", d(5)): (-8, 1, t(5, 15), t(5, 7), -8),
    ("CASE_H", d(5)): (None, 1, t(5, 20), None, None),
    ("CASE_H", d(7)): (None, 1, None, t(7, 6), None),
    ("CASE_I", d(31)): (None, 1, t(31, 22), None, None),
    ("CASE_I", d(1, 2)): (None, 1, None, t(1, 3, month=2), None),
    ("CASE_J", d(5)): (0, 1, t(5, 9), t(5, 9), 0),
    ("CASE_K", d(5)): (None, 1, t(5, 9), None, None),
}

# badge -> (hours, sessions) for 2026-01
MONTHLY = {
    "CASE_A": (7, 2), "CASE_B": (4, 1), "CASE_D": (4, 2), "CASE_E": (65, 2), "CASE_F": (1, 1),
    "CASE_H": (34, 1), "CASE_I": (5, 1), "CASE_J": (0, 1), "CASE_K": (2, 1),
}


def as_dict(rows):
    """Fact rows -> {(badge, day): (hours, sessions, first in, last out, mean)}."""
    return {(r.badge_id, r.date_id): (r.total_hours, r.total_sessions, r.first_in_time,
                                      r.last_out_time, r.avg_session_hours) for r in rows}


def same(got: dict, want: dict) -> bool:
    if set(got) != set(want):
        return False
    for k, w in want.items():
        g = got[k]
        for a, b in zip(g, w):
            if a is None or b is None:
                if a is not b and not (a is None and b is None):
                    return False
            elif isinstance(b, (int, float)) and not isinstance(b, bool):
                if abs(float(a) - float(b)) > 1e-9:
                    return False
            elif a != b:
                return False
    return True
