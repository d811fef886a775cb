"""Reference implementation of conversation repair, using exhaustive search over edit scripts."""

import re
from hashlib import sha256
from itertools import pairwise

_WHITESPACE = " \t\n\x0b\x0c\r"


def detect_faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        stripped = text.rstrip(_WHITESPACE)
        if not stripped:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def find_min_cost_repair(rows, faults):
    """Return the minimum ``(cost, audit, turns)``, pruning to the best script per role sequence."""

    def extend_scripts(scripts, edits):
        for cost, audit, turns in scripts:
            for edit_code, edit_cost, added_turns in edits:
                yield cost + edit_cost, audit + edit_code, turns + added_turns

    def encode_roles(script):
        return "".join(role[:1] or "?" for role, _ in script[2])

    def add_inserts_and_prune(scripts):
        scripts, inserts = list(scripts), [
            ("I", 2, [(role, "")]) for role in ("user", "assistant")
        ]
        for _ in range(2):
            scripts += list(extend_scripts(scripts, inserts))
        viable = (
            script
            for script in scripts
            if re.fullmatch("s?(ua)*u?", encode_roles(script))
        )
        return {
            encode_roles(script): script for script in sorted(viable, reverse=True)
        }.values()

    scripts = add_inserts_and_prune([(0, "", [])])
    for (_, role, text), fault in zip(rows, faults, strict=True):
        edits, penalty = [("D", 3, [])], fault == "truncated"
        if fault not in ("blank", "duplicate"):
            edits.append(("K", penalty, [(role, text)]))
            edits += [
                ("R", 2 + penalty, [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        scripts = add_inserts_and_prune(extend_scripts(scripts, edits))
    return min(
        script for script in scripts if re.fullmatch("(s?(ua)+)?", encode_roles(script))
    )


def reference_repair(rows):
    """Return the report and repaired turns for one conversation's ``(turn, role, text)`` rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    faults = detect_faults(rows)
    cost, audit, turns = find_min_cost_repair(rows, faults)
    report = (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(rows)
        ),
        cost,
        audit,
        sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )
    return report, turns
