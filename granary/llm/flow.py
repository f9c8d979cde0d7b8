"""Small optimisation routines for data mixing: compute per-source targets and allocate words to them."""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None

# The sources that a document belongs to.
SourcePattern = tuple[Source, ...]


def allocate_capped_shares(
    total: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess to the other sources until none exceeds its cap."""
    shares = dict.fromkeys(caps, Fraction(0))
    active_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        shares[source] = min(
            total * active_weights[source] / remaining_weight, Fraction(caps[source])
        )
        total = total - shares[source]
        remaining_weight = remaining_weight - active_weights[source]
    return shares


def _find_augmenting_path(
    target: Source,
    suppliers: Mapping[Source, list[SourcePattern]],
    flows: Mapping[SourcePattern, Counter],
    residual: Mapping[SourcePattern, int],
) -> list[tuple[SourcePattern, Source, int]]:
    """Find a shortest augmenting path to ``target`` by breadth-first search, or return an empty list if none exists.

    Each arc's flow either increases (1) or decreases (-1). The first arc's pattern has residual capacity. Each later
    pattern reroutes flow from the source just supplied to the next one.
    """
    paths, queue = {target: []}, deque([target])
    while queue:
        source = queue.popleft()
        for pattern in suppliers[source]:
            if residual[pattern] > 0:
                return [(pattern, source, 1), *paths[source]]
            for neighbour in +flows[pattern]:
                if neighbour not in paths:
                    paths[neighbour] = [
                        (pattern, neighbour, -1),
                        (pattern, source, 1),
                        *paths[source],
                    ]
                    queue.append(neighbour)
    return []


def solve_min_cost_flow(
    sizes: Mapping[SourcePattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps_per_epoch: int = 8,
) -> dict[SourcePattern, Counter]:
    """Allocate each pattern's words to its sources so that quotas are met with the least repetition.

    This is a minimum-cost maximum flow problem. Words enter a pattern through parallel arcs of increasing cost, each
    with a capacity of ``1 / steps_per_epoch`` of its size, up to ``max_epochs`` times its size in total. They flow to
    its sources at no cost, and each source's outflow is capped by its quota. Only the first arc of a path has a cost,
    so successive shortest paths reduces to adding the arcs in cost order and augmenting as far as possible after each.
    """
    flows = {pattern: Counter() for pattern in sizes}
    deficits = dict(quotas)
    suppliers = defaultdict(list)
    for pattern in sizes:
        for source in pattern:
            suppliers[source].append(pattern)
    for step in range(1, max_epochs * steps_per_epoch + 1):
        residual = {
            pattern: size * step // steps_per_epoch - flows[pattern].total()
            for pattern, size in sizes.items()
        }
        for target in quotas:
            while deficits[target] > 0 and (
                path := _find_augmenting_path(target, suppliers, flows, residual)
            ):
                supplier = path[0][0]
                reverse_capacities = (
                    flows[pattern][source] for pattern, source, sign in path if sign < 0
                )
                bottleneck = min(
                    deficits[target], residual[supplier], *reverse_capacities
                )
                for pattern, source, sign in path:
                    flows[pattern][source] += sign * bottleneck
                deficits[target] -= bottleneck
                residual[supplier] -= bottleneck
    return {pattern: +flow for pattern, flow in flows.items()}
