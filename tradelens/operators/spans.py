"""Joining points in time with the spans that hold them.

The time line has 2**levels whole-number places. Halving it again and again gives
nodes: 1 is the whole line, and 2n and 2n + 1 are the halves of n. Every span is
made up of a few nodes, at most two of each size, and a place lies in one node of
each size. A place lies in a span exactly if they share a node, and then share only
one. So an ordinary join on the node finds what was in force at a time, without
comparing every span with every place, and sums can be taken per node before the join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def span_nodes(first: str, end: str, levels: int) -> Column:
    """The nodes that make up the places from ``first`` up to, without, ``end``; none if empty or null."""
    nodes = []
    for level in range(levels + 1):
        low = F.shiftright(F.col(first).cast("bigint") + ((1 << level) - 1), level)
        high = F.shiftright(F.col(end).cast("bigint"), level)
        base = 1 << (levels - level)
        nodes.append(F.when((low < high) & (low % 2 == 1), low + base))
        nodes.append(F.when((low < high) & (high % 2 == 1), high + (base - 1)))
    return F.array_compact(F.array(*nodes))


def place_nodes(place: str, levels: int) -> Column:
    """The nodes that hold a place, from its own up to the whole line."""
    leaf = F.col(place).cast("bigint") + (1 << levels)
    return F.array(*(F.shiftright(leaf, level) for level in range(levels + 1)))
