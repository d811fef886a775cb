"""Small test tables covering edge cases. All names and malformed strings are synthetic."""

import random
from datetime import date, datetime, timedelta

from tests.support import as_staged, make_stored_shift

BADGE_ID = 777
MAX_LONG = 2**63 - 1

NAMES = [
    "Ewa Żak",
    "ewa  żak ",
    "Ewa Żuk",
    "Ewa Żuka",
    "Ewa\u00a0Żak",
    "Jan Łoś",
    "Jan Łoś",
    "李 明",
    "\U00020000 明",
    "Ola\u0085Bąk",
    "Ola\u200bBąk",
    "Ola\u001cBąk",
    "Rene\u0301 Lis",
    "Anna Lis-Kot",
    "O'Nara",
    "Igor7",
    "#",
    " ",
    "",
    None,
    "x" * 255,
    '"Uma; Ryś"',
    "Two\r\nLines",
    "A",
    "B",
    "\x00Żak",
]

DATES = [
    "2.01.2023",
    "02.01.2023",
    "3.01.2023  ",
    " 3.01.2023",
    "29.02.2024",
    "29.02.2023",
    "31.04.2023",
    "0.01.2023",
    "2.1.2023",
    "2.01.23",
    "2023-01-02",
    "2023-1-2",
    "02/01/2023",
    "2/1.2023",
    "1.01.0000",
    "２.01.2023",
    "2.01.2023\n",
    "2.01.2023 8:00:00",
    "",
    None,
]

TIMES = [
    "08:00:00",
    "8:00:00",
    "  8:00:00",
    "8:00:00 ",
    "\t8:00:00",
    "08:00:00.5",
    "08:00:00,50",
    "08:00:00.0000001",
    "08:00:00.000",
    "08:00:00.",
    "23:59:59.9999999",
    "00:00:00",
    "24:00:00",
    "24:00",
    "08:00:60",
    "08:60:00",
    "8:00",
    "22:00",
    "7:05:00 AM",
    "",
    None,
]

EDGE_CASE_IDS = ["", " ", "+7", "007", " 7 ", "-0", "-3", "2147483647", "-2147483648"]
INVALID_IDS = [
    "2147483648",
    "7.0",
    "1e3",
    "x",
    "\t7",
    "７",
    "+",
    "7 7",
    '"7"',
    "\ufeffid",
]


def tables() -> dict[str, list[tuple]]:
    """Return deterministic rows for all eight tables."""
    rng = random.Random(7)
    stored = _make_stored_worktimes(rng)
    return {
        "stored_employees": [
            *enumerate(NAMES),
            (BADGE_ID, "Agency Badge"),
            (MAX_LONG, "Max Id"),
        ],
        "stored_worktimes": stored,
        "stored_errors": _make_stored_errors(),
        "temp_employees": [
            *(
                (employee_id, name)
                for employee_id, name in enumerate(NAMES)
                if employee_id not in (3, 4, 24)
            ),
            (4, "New Name"),
            (40, "New Comer"),
            (-1, "Adam#"),
            (-2, None),
            (BADGE_ID, "Agency Badge"),
        ],
        "temp_worktimes": _make_staged_worktimes(rng, stored),
        "employee_lines": _make_employee_lines(),
        "worktime_lines": _make_worktime_lines(rng),
        "report_requests": [
            (1, "absent", 1, 2023),
            (2, "hours", 1, 2023),
            (3, "hours", 1, 2023),
            (4, "overtime", 12, 2022),
            (5, "absent", 13, 2023),
            (6, "hours", 0, 2023),
            (7, "absent", None, None),
            (8, "Hours", 1, 2023),
            (9, None, 1, 2023),
            (-10, "absent", 1, 2**31 - 1),
            (11, "overtime", 2, 2031),
        ],
    }


def _make_stored_worktimes(rng: random.Random) -> list[tuple]:
    shifts = [
        (0, "2022-12-31 22:00:00", 8),
        (0, "2023-01-31 22:00:00", 10),
        (0, "2023-03-26 02:30:00", 3.5),
        (0, "2022-10-30 01:30:00", 9),
        (1, "2023-01-02 08:00:00", 8),
        (1, "2023-01-02 16:00:00", 8),
        (1, "2023-01-03 00:00:00", 0),
        (1, "2023-01-03 02:00:00", 1),
        (1, "2023-01-03 14:00:00", 1),
        (1, "2023-01-03 08:00:00.900000", 0.001),
        (2, "2022-11-05 13:00:00", 24 * 150),
        (2, "2023-01-10 08:00:00", 8),
        (3, "2022-06-01 08:00:00", 8),
        (5, "2023-01-04 09:00:00", 0),
        (6, "2023-01-04 16:00:00", -8.3),
        (None, "2023-01-04 09:00:00", 8),
        (99, "2023-01-04 09:00:00", 9),
        (-5, "1969-12-31 23:00:00", 12),
        (MAX_LONG, "2023-01-09 08:00:00", 9),
    ]
    shifts += [(7, "2023-01-05 08:00:00", 8.5)] * 3
    shifts += [
        (8, datetime(2022, 12, 24, 6) + timedelta(day), 8 + day / 60)
        for day in range(14)
    ]
    shifts += [(8, "2023-02-01 06:00:00", 30), (8, "2023-02-08 06:00:00", 1)]
    shifts += [(employee_id, "2023-02-06 08:00:00", 9) for employee_id in range(9, 23)]
    for pair, num_days in (((9, 10), 5), ((10, 11), 6), ((12, 13), 4)):
        for day in range(num_days):
            start = datetime(2023, 3, 1 + day, 7, pair[0], 13)
            shifts += [(employee_id, start, 8) for employee_id in (*pair, pair[0])]
    for _ in range(150):
        start = datetime(2022, 12, 20) + timedelta(minutes=30 * rng.randrange(48 * 50))
        shifts.append((BADGE_ID, start, rng.choice([0, 0.5, 2, 4, 8, 8, 12, 30])))
    rng.shuffle(shifts)
    ids = sorted(rng.sample(range(400), len(shifts)))
    day = date(2023, 1, 20)
    return [
        *(
            make_stored_shift(shift_id, *shift)
            for shift_id, shift in zip(ids, shifts, strict=True)
        ),
        (-4, 14, day, "08:00:00", None, None),
        (2**21, 15, day, "8:00:00", day, "16:00:00"),
        (2**21 - 1, 15, day, "08:00:00", day, "24:00:00"),
        (2**42 + 5, 16, day, "08:00:00.5", day, "16:00:00\n"),
        (2**42 + 7, 3, None, "08:00:00", day, "16:00:00"),
        (MAX_LONG, None, None, None, None, None),
    ]


def _make_staged_worktimes(rng: random.Random, stored: list[tuple]) -> list[tuple]:
    rows = [as_staged(row) for row in stored[:30]]
    rows += [
        as_staged(make_stored_shift(row[0], 1, "2023-04-03 08:00:00", 9))
        for row in stored[30:60]
    ]
    fields = [(day, "08:00:00", day, "16:40:00") for day in DATES]
    fields += [
        ("2.01.2023", start, "2.01.2023", stop)
        for start in TIMES
        for stop in TIMES[::3]
    ]
    fields += [
        (rng.choice(DATES), rng.choice(TIMES), rng.choice(DATES), rng.choice(TIMES))
        for _ in range(100)
    ]
    fields += [("1.01.0001", "00:00:00", "", ""), ("", "", "1.01.0001", "00:00:00")]
    fields += [("26.03.2023", "02:30:00", "26.03.2023", "06:00:00")] * 3
    employee_ids = [0, 1, 2, 5, 12, 15, 18, 19, 40, 99, -1, None, BADGE_ID]
    rows += [
        (1000 + 2 * index, rng.choice(employee_ids), *row)
        for index, row in enumerate(fields)
    ]
    return [
        *rows,
        (-2, 6, "9.05.2023", "08:00:00", "9.05.2023", "16:00:00"),
        (5_000_000_000, 6, "9.05.2023", "18:00:00", "9.05.2023", "02:00:00"),
        (5_000_000_001, 7, "9.05.0203", "08:00:00", "9.05.0203", "16:00:00"),
        (5_000_000_002, 7, "31.12.9999", "08:00:00", "31.12.9999", "23:59:59"),
    ]


def _make_stored_errors() -> list[tuple]:
    messages = [
        "Employee ID -1 is invalid",
        "Employee (id: 3); Employee full name is empty",
        "Employee (id: 41); Employee full name contains invalid characters",
        "WorkTime ID -4 is invalid",
        "WorkTime (id: 1000); Employee ID -1 is invalid",
        "WorkTime (id: 1001); Employee ID null is invalid",
        "WorkTime (id: 1003); Employee ID null does not exist",
        "WorkTime (id: 0001005); Employee ID 99 does not exist",
        "WorkTime (id: 900); Start date and time is invalid",
        "WorkTime (id: 900); Start date and time is invalid",
        "WorkTime (id: 901); Stop date and time is invalid\n",
        "WorkTime (id: 902); Start date and time is after stop date and time",
        "WorkTime (id: 903); Stop date and",
        "worktime (id: 904); Stop date and time is invalid",
        "WorkTime (id: 9223372036854775808); Stop date and time is invalid",
        "WorkTime (id: 905); Employee ID 9223372036854775808 does not exist",
        "WorkTime (id: %d); Stop date and time is invalid",
        "checked by hand",
        "",
        None,
    ]
    return [(3 * index + 1, message) for index, message in enumerate(messages)]


def _files_to_line_rows(
    files: list[tuple[datetime, list[str]]], header: str
) -> list[tuple]:
    return [
        (
            (arrival - datetime(2022, 12, 6)).days * 10**11 + file_index,
            line_number,
            arrival,
            line,
        )
        for file_index, (arrival, lines) in enumerate(files)
        for line_number, line in enumerate(
            [["\ufeff" + header, header, ""][file_index % 3], *lines], 1
        )
    ]


def _make_employee_lines() -> list[tuple]:
    names = [name for name in NAMES if name is not None and "\n" not in name]
    files = [
        (
            datetime(2022, 12, 1),
            ["", "   ", *(f"{n};{name}" for n, name in enumerate(names))],
        ),
        (datetime(2022, 12, 2), []),
        (
            datetime(2022, 12, 19),
            ["30;On Time", "-3;Minus", "31", f"{BADGE_ID};Agency Badge"],
        ),
        (datetime(2023, 1, 2, 0, 0, 1), ["32;Just Late", "33;Once", "+033;Twice"]),
        (datetime(2023, 1, 9), ["1;Changed Name", "2;Bad1", "34;Late Comer"]),
        (datetime(2023, 1, 9), ["1;Changed Again", "34;Late Comer"]),
        (datetime(2023, 2, 1), [f"1;{names[1]}", "35;" + "ż" * 256, "\t", "36,Comma"]),
        (datetime(2023, 2, 2), [f"{raw_id};Bad Id" for raw_id in INVALID_IDS]),
        (datetime(2023, 3, 26, 2, 30), ["37;" + "\U00020000" * 255]),
    ]
    return _files_to_line_rows(files, "employee_id;full_name")


def _make_worktime_lines(rng: random.Random) -> list[tuple]:
    def make_line(shift_id: object, week: int) -> str:
        start = datetime(2022, 11, 28, 6) + timedelta(
            days=7 * week + rng.randrange(-20, 9)
        )
        employee_id = rng.choice(
            [0, 1, 2, 12, 30, 32, 33, 34, 37, 99, -3, BADGE_ID, BADGE_ID]
        )
        _, _, *fields = as_staged(
            make_stored_shift(0, 0, start, rng.choice([0, 7.5, 8.7, 20, -1]))
        )
        if rng.random() < 0.15:
            fields[rng.choice([1, 3])] = rng.choice(TIMES[:-1])
        return ";".join(map(str, [shift_id, employee_id, *fields]))

    contents = [
        [make_line(100 + 20 * week + n, week) for n in range(20)] for week in range(6)
    ]
    # A chain of files spanning February 1, each sharing shift IDs only with the previous file.
    contents += [
        [make_line(100 + 20 * week + n, week) for n in range(22)]
        for week in range(6, 13)
    ]
    contents += [
        contents[5],
        [make_line(100 + 20 * 7 + n, 7) for n in range(10)],
        [],
        [
            "",
            " ",
            "500",
            "501;1",
            "502;1;2.01.2023;08:00:00;2.01.2023;16:00:00;note;more",
        ],
        [make_line(raw_id, 7) for raw_id in EDGE_CASE_IDS],
        [make_line(raw_id, 7) for raw_id in INVALID_IDS]
        + [make_line(600, 7), "601;x;" + "y" * 300],
        ["602;1;;;;" + "z" * 256, "603;1;" + "z" * 255],
        [make_line(600, 7), make_line(603, 7), make_line("", 7)],
    ]
    arrivals = (
        datetime(2022, 12, 5) + timedelta(weeks=week) for week in range(len(contents))
    )
    header = "id;employee_id;start_date;start_time;stop_date;stop_time"
    return _files_to_line_rows(list(zip(arrivals, contents, strict=True)), header)
