"""A small synthetic input batch and its manually computed expected results."""

# The last value of each row lists the validation rules that it violates.
EMPLOYEES = [
    (-1, "Adam#", "E1,E3"),
    (0, "Ewa Żak", ""),
    (1, "Jan Łoś", ""),
    (2, "Ola Bąk", ""),
    (3, "Igor Sęk7", "E3"),
    (4, "", "E2"),
    (5, " ", ""),
    (6, "Anna Lis-Kot", "E3"),
    (7, "Jan Łoś", ""),
    (8, "Uma Ryś", ""),
]

WORKTIMES = [
    (-2, 0, "9.01.2023", "08:00:00", "9.01.2023", "16:00:00", "W1"),
    (1, 0, "2.01.2023", "08:00:00", "2.01.2023", "16:00:00", ""),
    (2, 1, "02.01.2023", "8:00:00", "02.01.2023", "16:40:00", ""),
    (3, 1, "3.01.2023", "08:00:00", "3.01.2023", "16:40:00", ""),
    (4, 2, "31.01.2023", "22:00:00", "1.02.2023", "08:00:00", ""),
    (5, 8, "31.12.2022", "22:00:00", "1.01.2023", "06:00:00", ""),
    (6, 8, "2.01.2024", "08:00:00", "2.01.2024", "16:00:00", ""),
    (7, 7, "4.01.2023", "09:00:00", "4.01.2023", "09:00:00", ""),
    (8, 0, "2.01.2023", "12:00:00", "2.01.2023", "18:00:00", ""),
    (9, 2, "5.01.2023", "08:00:00.9", "5.01.2023", "08:00:01.1", ""),
    (10, 0, "31.02.2023", "08:00:00", "1.03.2023", "16:00:00", "W3"),
    (11, 0, "6.01.2023", "08:00:00", "6.01.2023", "24:00:00", "W4,W5"),
    (12, 0, "6.1.2023", "08:00:00", "2023-01-06", "16:00:00", "W3,W4"),
    (13, 0, "6.01.2023", "16:00:00", "6.01.2023", "08:00:00", "W5"),
    (14, 999, "9.01.2023", "08:00:00", "9.01.2023", "16:00:00", "R1"),
    (15, 3, "9.01.2023", "08:00:00", "9.01.2023", "16:00:00", "R1"),
    (16, -1, "9.01.2023", "08:00:00", "9.01.2023", "16:00:00", "W2"),
    (17, 999, "9.01.2023", "", "9.01.2023", "16:00:00", "W3"),
    (18, 8, "26.03.2023", "02:30:00", "26.03.2023", "06:00:00", ""),
]

STAGED_EMPLOYEES = [row[:-1] for row in EMPLOYEES]
STAGED_WORKTIMES = [row[:-1] for row in WORKTIMES]

EXPECTED_LOG = [
    "Employee ID -1 is invalid",
    "Employee (id: -1); Employee full name contains invalid characters",
    "Employee (id: 3); Employee full name contains invalid characters",
    "Employee (id: 4); Employee full name is empty",
    "Employee (id: 6); Employee full name contains invalid characters",
    "WorkTime ID -2 is invalid",
    "WorkTime (id: 10); Start date and time is invalid",
    "WorkTime (id: 11); Stop date and time is invalid",
    "WorkTime (id: 11); Start date and time is after stop date and time",
    "WorkTime (id: 12); Start date and time is invalid",
    "WorkTime (id: 12); Stop date and time is invalid",
    "WorkTime (id: 13); Start date and time is after stop date and time",
    "WorkTime (id: 14); Employee ID 999 does not exist",
    "WorkTime (id: 15); Employee ID 3 does not exist",
    "WorkTime (id: 16); Employee ID -1 is invalid",
    "WorkTime (id: 17); Start date and time is invalid",
]

# Keyed by (month, year): absent employees, then hours and overtime per employee, descending.
EXPECTED_REPORTS = {
    (1, 2023): (
        [5, 8],
        [(1, "17.333333"), (0, "14.000000"), (2, "10.000277"), (7, "0.000000")],
        [(2, "2.000000"), (1, "1.333332"), (0, "0.000000"), (7, "0.000000")],
    ),
    (2, 2023): ([0, 1, 2, 5, 7, 8], [], []),
    (3, 2023): ([0, 1, 2, 5, 7], [(8, "3.500000")], [(8, "0.000000")]),
    (12, 2022): ([0, 1, 2, 5, 7], [(8, "8.000000")], [(8, "0.000000")]),
    (13, 2023): ([0, 1, 2, 5, 7, 8], [], []),
    (None, 0): ([0, 1, 2, 5, 7, 8], [], []),
}
