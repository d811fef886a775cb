"""Test individual validation rules. All names and malformed values are synthetic."""

from datetime import date

from shiftbook import schemas
from shiftbook.validation.rules import check_employees, check_shift_rows
from tests.support import frame, collect_sorted_rows

NAME_CASES = {
    "Żó ł": "",
    "李 明": "",
    "\U00020000": "",
    " ": "",
    "A\u00a0B": "",
    "A\u0085B": "",
    "A\tB": "",
    "": "E2",
    None: "E2",
    "A#": "E3",
    "A1": "E3",
    "A-B": "E3",
    "O'N": "E3",
    "e\u0301": "E3",
    "A\u200bB": "E3",
    "A\u001cB": "E3",
}

PARSEABLE_DATETIMES = {
    ("2.01.2023", "08:00:00"): (date(2023, 1, 2), "08:00:00"),
    ("02.01.2023", "8:00:00"): (date(2023, 1, 2), "08:00:00"),
    ("29.02.2024 ", " 8:00:00"): (date(2024, 2, 29), "08:00:00"),
    ("26.03.2023", "2:30:00"): (date(2023, 3, 26), "02:30:00"),
    ("10.10.1582", "8:00:00.5"): (date(1582, 10, 10), "08:00:00.500000"),
    ("1.01.0001", "8:00:00,05"): (date(1, 1, 1), "08:00:00.050000"),
    ("2.01.2023", "23:59:59.9999999"): (date(2023, 1, 2), "23:59:59.999999"),
    ("2.01.2023", "08:00:00.0000009"): (date(2023, 1, 2), "08:00:00"),
}

UNPARSEABLE_DATES = [
    "2.1.2023",
    "2.01.23",
    "29.02.2023",
    "1.01.0000",
    " 2.01.2023",
    "",
    None,
]
UNPARSEABLE_TIMES = [
    "24:00:00",
    "08:00:60",
    "08:00",
    "8:00:00 ",
    "8:00:00\n",
    "8:00:00.",
    "",
    None,
]


def test_names_allow_only_letters_and_whitespace(spark):
    result = check_employees(frame(spark, enumerate(NAME_CASES), schemas.EMPLOYEES))
    assert dict(collect_sorted_rows(result.select("full_name", "rules"))) == NAME_CASES


def test_parseable_datetimes_are_normalized(spark):
    staged = [(row_id, 1, *raw, *raw) for row_id, raw in enumerate(PARSEABLE_DATETIMES)]
    result = collect_sorted_rows(
        check_shift_rows(frame(spark, staged, schemas.STAGED_WORKTIMES))
    )
    assert [row[2:] for row in result] == [
        (*normalized, *normalized, "") for normalized in PARSEABLE_DATETIMES.values()
    ]


def test_unparseable_stop_also_fails_ordering_rule(spark):
    valid = ("2.01.2023", "08:00:00")
    invalid_datetimes = [(day, valid[1]) for day in UNPARSEABLE_DATES] + [
        (valid[0], t) for t in UNPARSEABLE_TIMES
    ]
    staged = [(1, 1, *invalid, *valid) for invalid in invalid_datetimes]
    staged += [(2, 1, *valid, *invalid) for invalid in invalid_datetimes]
    staged += [(3, 1, *invalid, *invalid) for invalid in invalid_datetimes]
    result = check_shift_rows(frame(spark, staged, schemas.STAGED_WORKTIMES))
    assert set(collect_sorted_rows(result.select("id", "rules"))) == {
        (1, "W3"),
        (2, "W4,W5"),
        (3, "W3,W4"),
    }


def test_ordering_rule_uses_nanosecond_precision(spark):
    cases = [
        (".5", ",50", ""),
        (".5", ".49", "W5"),
        (".0000001", "", "W5"),
        (".000", "", ""),
    ]
    cases += [
        (".000000001", "", "W5"),
        (".0000000009", "", ""),
        (".1234567899", ".123456789", ""),
    ]
    staged = [
        (row_id, 1, "2.01.2023", f"8:00:00{start}", "2.01.2023", f"08:00:00{stop}")
        for row_id, (start, stop, _) in enumerate(cases)
    ]
    result = collect_sorted_rows(
        check_shift_rows(frame(spark, staged, schemas.STAGED_WORKTIMES))
    )
    assert [row[-1] for row in result] == [rules for _, _, rules in cases]
