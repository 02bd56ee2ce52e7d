"""Plan byte transfers between shards as a minimum-cost flow problem.

The network has a few arcs per shard, so its size scales with the number of files, not the number of rows.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple

# Cost per byte. Two moves cost more than any single move, so bytes moved are minimized first, then cross-zone bytes.
_WITHIN_ZONE, _ACROSS_ZONES = 2, 3


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int


class Transfer(NamedTuple):
    """Bytes assigned from an old shard to a new one. Nothing moves if ``source`` equals ``target``."""

    source: int
    target: int
    bytes: int


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc in a minimum-cost maximum flow, using successive shortest paths."""
    # In the residual graph, arc 2i is the forward direction of arc i and 2i + 1 is its reverse.
    heads = [node for arc in arcs for node in (arc.head, arc.tail)]
    costs = [cost for arc in arcs for cost in (arc.cost, -arc.cost)]
    residuals = [amount for arc in arcs for amount in (arc.capacity, 0)]
    outgoing = defaultdict(list)
    for arc_id in range(len(heads)):
        outgoing[heads[arc_id ^ 1]].append(arc_id)

    while True:
        # Breaking ties by hop count keeps zero-cost cycles out of the shortest paths.
        distance, queue, in_queue = {source: (0, 0)}, deque([source]), {source}

        def distance_via(arc_id: int) -> tuple[int, int]:
            cost, hops = distance[heads[arc_id ^ 1]]
            return cost + costs[arc_id], hops + 1

        while queue:
            in_queue.remove(node := queue.popleft())
            for arc_id in outgoing[node]:
                head = heads[arc_id]
                if residuals[arc_id] and (
                    head not in distance or distance_via(arc_id) < distance[head]
                ):
                    distance[head] = distance_via(arc_id)
                    if head not in in_queue:
                        in_queue.add(head)
                        queue.append(head)
        if sink not in distance:
            return residuals[1::2]
        admissible = {
            node: [
                arc
                for arc in reversed(outgoing[node])
                if residuals[arc] and distance_via(arc) == distance[heads[arc]]
            ]
            for node in distance
        }
        _push_blocking_flow(admissible, heads, residuals, source, sink)


def _push_blocking_flow(
    admissible: dict,
    heads: list,
    residuals: list[int],
    source: Hashable,
    sink: Hashable,
) -> None:
    """Push flow along the ``admissible`` residual arcs, which form a DAG, until no augmenting path remains."""
    path: list[int] = []
    while path or admissible[source]:
        node = heads[path[-1]] if path else source
        if node == sink:
            bottleneck = min(residuals[arc_id] for arc_id in path)
            for arc_id in path:
                residuals[arc_id] -= bottleneck
                residuals[arc_id ^ 1] += bottleneck
            path.clear()
        elif not admissible[node]:
            admissible[heads[path.pop() ^ 1]].pop()
        elif residuals[admissible[node][-1]]:
            path.append(admissible[node][-1])
        else:
            admissible[node].pop()


def plan_min_cost_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Redistribute old shards of ``sizes`` into new shards 0, 1, ... of ``capacities``, moving the fewest bytes.

    ``zones`` optionally maps shards to zones; ties are then broken in favour of the least cross-zone traffic.
    Transfers are sorted by source, with the bytes that stay in place listed first.
    """
    total, zones = sum(sizes.values()), zones or {}
    if total > sum(capacities):
        raise ValueError("the new shards cannot hold the old ones")

    def get_hubs(shard: int) -> list[tuple[Hashable, int]]:
        """Return a shard's (hub, cost) pairs. Routing through hubs avoids an arc for every pair of shards."""
        return [
            (("hub",), _ACROSS_ZONES),
            *([(("hub", zones[shard]), _WITHIN_ZONE)] if shard in zones else []),
        ]

    in_place_arcs = [
        Arc(("old", shard), ("new", shard), total, 0)
        for shard in sorted(sizes)
        if 0 <= shard < len(capacities)
    ]
    send_arcs = [
        Arc(("old", shard), hub, total, cost)
        for shard in sorted(sizes)
        for hub, cost in get_hubs(shard)
    ]
    receive_arcs = [
        Arc(hub, ("new", shard), total, 0)
        for shard in range(len(capacities))
        for hub, _ in get_hubs(shard)
    ]
    supply_arcs = [
        Arc("source", ("old", shard), size, 0) for shard, size in sorted(sizes.items())
    ]
    demand_arcs = [
        Arc(("new", shard), "sink", capacity, 0)
        for shard, capacity in enumerate(capacities)
    ]
    arcs = [*in_place_arcs, *send_arcs, *receive_arcs, *supply_arcs, *demand_arcs]
    flow = dict(zip(arcs, min_cost_flow(arcs, "source", "sink")))

    transfers = [
        Transfer(arc.tail[1], arc.head[1], flow[arc])
        for arc in in_place_arcs
        if flow[arc]
    ]
    receivers_by_hub = defaultdict(deque)
    for arc in filter(flow.get, receive_arcs):
        receivers_by_hub[arc.tail].append(arc)
    for send_arc in send_arcs:
        while flow[send_arc]:
            receive_arc = receivers_by_hub[send_arc.head][0]
            amount = min(flow[send_arc], flow[receive_arc])
            transfers.append(Transfer(send_arc.tail[1], receive_arc.head[1], amount))
            flow[send_arc] -= amount
            flow[receive_arc] -= amount
            if not flow[receive_arc]:
                receivers_by_hub[send_arc.head].popleft()
    return sorted(
        transfers,
        key=lambda transfer: (transfer.source, transfer.source != transfer.target),
    )
