"""Min-cost flow solver for filling the quotas of sources that share documents."""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping

Source = Hashable
Pattern = tuple[Source, ...]


def solve_min_cost_flow(
    capacities: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_repeats: int,
    steps: int,
) -> dict[Pattern, dict[Source, int]]:
    """Compute a min-cost maximum flow from membership patterns to their sources.

    A pattern's marginal cost increases with use: each pass is split into ``steps`` arcs of
    increasing cost, and all other arcs have zero cost. Any augmenting path through the cheapest
    unsaturated arc is therefore a shortest one, so successive shortest paths reduces to adding arcs
    in cost order and augmenting until no path remains. The flow is optimal for any increasing
    sequence of arc costs.
    """
    graph = _ResidualGraph(capacities, quotas)
    for level in range(max_repeats * steps):
        for pattern, capacity in capacities.items():
            graph.push(
                pattern, capacity * (level + 1) // steps - capacity * level // steps
            )
    return {
        pattern: {
            s: amount for s in pattern if (amount := graph.inflow[s].get(pattern))
        }
        for pattern in capacities
    }


class _ResidualGraph:
    """The residual graph between patterns and sources."""

    def __init__(self, capacities: Mapping[Pattern, int], quotas: Mapping[Source, int]):
        self.room = {
            source: quotas.get(source, 0)
            for pattern in capacities
            for source in pattern
        }
        self.inflow: dict[Source, dict[Pattern, int]] = defaultdict(
            lambda: defaultdict(int)
        )
        self._cut_off: set[Source] = set()

    def push(self, pattern: Pattern, supply: int) -> None:
        """Push up to ``supply`` units of flow, rerouting other patterns' flow if needed."""
        while supply and (path := self._path_from(pattern)):
            reverse_arcs = [
                (next_pattern, source)
                for (_, source), (next_pattern, _) in zip(path, path[1:])
            ]
            last_source = path[-1][1]
            amount = min(
                supply,
                self.room[last_source],
                *(self.inflow[s][p] for p, s in reverse_arcs),
            )
            for arcs, delta in ((path, amount), (reverse_arcs, -amount)):
                for origin, source in arcs:
                    self.inflow[source][origin] += delta
            self.room[last_source] -= amount
            supply -= amount

    def _path_from(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the forward arcs of an augmenting path to a source with remaining quota.

        Sources with no augmenting path never regain one, so later searches skip them.
        """
        queue, visited = deque([(start, [])]), set()
        while queue:
            pattern, path = queue.popleft()
            for source in pattern:
                if source in visited or source in self._cut_off:
                    continue
                visited.add(source)
                new_path = [*path, (pattern, source)]
                if self.room[source]:
                    return new_path
                queue.extend(
                    (neighbour, new_path)
                    for neighbour, flow in self.inflow[source].items()
                    if flow
                )
        self._cut_off |= visited
        return []
