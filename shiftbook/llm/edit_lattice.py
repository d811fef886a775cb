"""Find the minimum-cost edits that make a conversation's roles alternate.

A valid conversation is either empty or an optional system turn followed by user-assistant pairs.
Each lattice node combines the number of turns consumed with a state of that grammar, and each edge
is one edit. A turn is encoded as two characters: its role's initial and its defect code.
"""

from array import array
from collections.abc import Callable, Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

SOUND = "-"
BLANK = "B"
DUPLICATE = "D"
TRUNCATED = "T"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_INFINITE_COST = 1 << 60


class EditCosts(NamedTuple):
    """Edit costs and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Edit(NamedTuple):
    """A lattice edge. ``role`` is the role that the edit assigns to the turn, if any."""

    letter: str
    cost: int
    before: int
    after: int
    role: str | None = None

    @property
    def stride(self) -> int:
        """The change in node index along this edge, where a node is ``4 * n_consumed + state``."""
        return self.after - self.before + (0 if self.letter == INSERT else len(_STATES))


def find_min_cost_edits(turn_codes: Sequence[str], costs: EditCosts) -> list[Edit]:
    """Return the minimum-cost edit sequence, breaking ties by the ASCII order of the edit codes.

    Runs bidirectional Dijkstra search, always expanding the frontier with the smaller radius. The
    search continues until the sum of the radii exceeds the best path cost, so that all tied meeting
    nodes are found. The lexicographically smallest path is then reconstructed one edit at a time
    without storing candidate paths, which keeps memory under 100 bytes per turn.
    """
    lattice = _Lattice(turn_codes, costs)
    forward = _Frontier(lattice.size, [0], lattice.leaving)
    backward = _Frontier(lattice.size, lattice.goals, lattice.entering)
    min_cost = backward.cost[0]
    while forward.radius() + backward.radius() <= min_cost:
        for node in (
            forward if forward.radius() <= backward.radius() else backward
        ).settle():
            min_cost = min(min_cost, forward.cost[node] + backward.cost[node])

    # Propagate the cost to the goal backwards from each meeting node along all shortest paths.
    cost_to_goal = backward.cost
    stack = [
        node
        for node in range(lattice.size)
        if forward.cost[node] + cost_to_goal[node] == min_cost
    ]
    while stack:
        node = stack.pop()
        for edit, predecessor in lattice.entering(node):
            new_cost = edit.cost + cost_to_goal[node]
            if (
                forward.cost[predecessor] + new_cost == min_cost
                and new_cost < cost_to_goal[predecessor]
            ):
                cost_to_goal[predecessor] = new_cost
                stack.append(predecessor)

    edits, node = [], 0
    while node not in lattice.goals:
        optimal_edges = (
            edge
            for edge in lattice.leaving(node)
            if edge[0].cost + cost_to_goal[edge[1]] == min_cost
        )
        edit, node = min(optimal_edges)
        edits.append(edit)
        min_cost -= edit.cost
    return edits


class _Lattice:
    def __init__(self, turn_codes: Sequence[str], costs: EditCosts):
        edits_by_code = {code: _candidate_edits(code, costs) for code in {*turn_codes}}
        self._edits = [*map(edits_by_code.get, turn_codes), []]
        self._inserts = [
            _expected_role_edit(INSERT, costs.insert, state) for state in _STATES
        ]
        self.size = len(_STATES) * (len(turn_codes) + 1)
        self.goals = [
            self.size - len(_STATES) + state for state in (_START, _AFTER_ASSISTANT)
        ]

    def leaving(self, node: int) -> list[tuple[Edit, int]]:
        n_consumed, state = divmod(node, len(_STATES))
        edits = self._inserts + self._edits[n_consumed]
        return [(edit, node + edit.stride) for edit in edits if edit.before == state]

    def entering(self, node: int) -> list[tuple[Edit, int]]:
        n_consumed, state = divmod(node, len(_STATES))
        edits = self._inserts + (self._edits[n_consumed - 1] if n_consumed else [])
        return [(edit, node - edit.stride) for edit in edits if edit.after == state]


class _Frontier:
    """State for one search direction: the lowest known cost per node and a priority queue."""

    def __init__(
        self, size: int, start_nodes: list[int], get_edges: Callable[[int], list]
    ):
        self.cost = array("q", [_INFINITE_COST]) * size
        self._heap = [(0, node) for node in start_nodes]
        self._edges = get_edges
        for node in start_nodes:
            self.cost[node] = 0

    def radius(self) -> int:
        return self._heap[0][0] if self._heap else 2 * _INFINITE_COST

    def settle(self) -> Iterator[int]:
        """Pop the lowest-cost node, relax its edges and yield the neighbours whose cost improved."""
        cost, node = heappop(self._heap)
        if cost == self.cost[node]:
            for edit, neighbour in self._edges(node):
                if cost + edit.cost < self.cost[neighbour]:
                    self.cost[neighbour] = cost + edit.cost
                    heappush(self._heap, (cost + edit.cost, neighbour))
                    yield neighbour


def _expected_role_edit(edit_code: str, cost: int, state: int) -> Edit:
    """Build an edit that assigns the next expected role in the given state."""
    if state == _AFTER_USER:
        return Edit(edit_code, cost, state, _AFTER_ASSISTANT, "assistant")
    return Edit(edit_code, cost, state, _AFTER_USER, "user")


def _candidate_edits(turn_code: str, costs: EditCosts) -> list[Edit]:
    role_code, defect_code = turn_code
    edits = [Edit(DELETE, costs.delete, state, state) for state in _STATES]
    if defect_code in (BLANK, DUPLICATE):
        return edits
    penalty = costs.truncated if defect_code == TRUNCATED else 0
    if role_code == "s":
        edits.append(Edit(KEEP, penalty, _START, _AFTER_SYSTEM))
    for state in _STATES:
        rerole = _expected_role_edit(REROLE, costs.rerole + penalty, state)
        has_expected_role = role_code == rerole.role[0]
        edits.append(
            Edit(KEEP, penalty, state, rerole.after) if has_expected_role else rerole
        )
    return edits
