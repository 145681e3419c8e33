"""Compute source quotas and fill them at minimum cost from documents that may belong to several sources.

This is the small optimization problem behind a data mix. It uses only the total size of each source membership
pattern, never individual documents, and produces integer token allocations.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

SourceKey = Hashable
SourcePattern = tuple[SourceKey, ...]


def compute_capped_shares(
    weights: Mapping[SourceKey, float], caps: Mapping[SourceKey, int], total: int
) -> dict[SourceKey, Fraction]:
    """Allocate ``total`` by weight, capping each share and redistributing the excess proportionally."""
    shares = dict.fromkeys(caps, Fraction(0))
    active_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        shares[source] = min(
            Fraction(caps[source]),
            remaining * active_weights[source] / remaining_weight,
        )
        remaining = remaining - shares[source]
        remaining_weight = remaining_weight - active_weights[source]
    return shares


class _FlowNetwork:
    """Flow network that routes tokens from patterns to their sources. Only supply edges have a capacity and a cost."""

    def __init__(self, supplies: Mapping[SourcePattern, int]):
        self.flow: dict[SourcePattern, Counter[SourceKey]] = {
            pattern: Counter() for pattern in supplies
        }
        self._supplies, self._spare = supplies, Counter()
        # Patterns that may have residual capacity, keyed by source. Those with the fewest sources are used first.
        self._stocked: dict[SourceKey, list[SourcePattern]] = defaultdict(list)
        # Residual edges: recipient source -> donor source -> patterns through which flow may be rerouted.
        self._takeovers: dict[SourceKey, dict[SourceKey, list[SourcePattern]]] = (
            defaultdict(lambda: defaultdict(list))
        )

    def open_next_use(self) -> None:
        self._spare.update(self._supplies)
        for pattern in sorted(self._supplies, key=len, reverse=True):
            for source in pattern:
                self._stocked[source].append(pattern)

    def _send(self, pattern: SourcePattern, source: SourceKey, amount: int) -> None:
        if not self.flow[pattern][source]:
            for recipient in pattern:
                self._takeovers[recipient][source].append(pattern)
        self.flow[pattern][source] += amount

    def augment(self, target: SourceKey, demand: int) -> int:
        """Push up to ``demand`` tokens to ``target`` along one shortest augmenting path and return the amount pushed.

        The path may reroute a pattern's tokens from another source, which then draws from a different pattern.
        Exhausted patterns are removed lazily, so the search cost depends only on the number of sources.
        """
        paths: dict[SourceKey, list[tuple[SourcePattern, SourceKey, SourceKey]]] = {
            target: []
        }
        queue = deque([target])
        while queue:
            source = queue.popleft()
            available, path = self._stocked[source], paths[source]
            while available and not self._spare[available[-1]]:
                available.pop()
            if available:
                amount = min(
                    demand,
                    self._spare[available[-1]],
                    *(self.flow[pattern][donor] for pattern, donor, _ in path),
                )
                self._spare[available[-1]] -= amount
                self._send(available[-1], source, amount)
                for pattern, donor, recipient in path:
                    self.flow[pattern][donor] -= amount
                    self._send(pattern, recipient, amount)
                return amount
            for donor, shared_patterns in self._takeovers[source].items():
                while shared_patterns and not self.flow[shared_patterns[-1]][donor]:
                    shared_patterns.pop()
                if shared_patterns and donor not in paths:
                    paths[donor] = [*path, (shared_patterns[-1], donor, source)]
                    queue.append(donor)
        return 0


def route_tokens(
    supplies: Mapping[SourcePattern, int],
    quotas: Mapping[SourceKey, int],
    max_repeats: int,
) -> dict[SourcePattern, dict[SourceKey, int]]:
    """Allocate each pattern's tokens to its sources using min-cost max-flow.

    A pattern's tokens can be used up to ``max_repeats`` times, with each use costing more than the previous one. All
    other edges have zero cost, so any augmenting path from the lowest reachable repeat level is a cheapest one. The
    successive shortest path algorithm therefore adds one repeat level at a time, and the result is optimal for any
    convex repetition cost. If the quotas are infeasible, they are filled as far as the supplies allow.
    """
    network = _FlowNetwork(supplies)
    unmet_quotas = dict(quotas)
    for _ in range(max_repeats):
        network.open_next_use()
        for source in unmet_quotas:
            while unmet_quotas[source] and (
                pushed := network.augment(source, unmet_quotas[source])
            ):
                unmet_quotas[source] -= pushed
    return {pattern: dict(+allocation) for pattern, allocation in network.flow.items()}
