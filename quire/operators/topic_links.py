"""Links between the topics of two models, whose numbers mean nothing across fits."""

from __future__ import annotations


def jaccard(a: list[str], b: list[str]) -> float:
    """Terms in both lists, divided by terms in either; 1 for two empty lists."""
    either = set(a) | set(b)
    return len(set(a) & set(b)) / len(either) if either else 1.0


def _better_ring(gain: list[list[float]], partner: list[int]) -> list[int]:
    """Rows that gain in sum if each takes the partner of the next one; empty if there are none.

    A row that takes another's partner changes the sum by an edge weight between the two, so
    such a ring is a cycle of positive weight, which keeps growing the longest paths.
    """
    size = len(gain)
    total, came_from = [0.0] * size, [-1] * size
    grown = -1
    for _ in range(size):
        grown = -1
        for row in range(size):
            for other in range(size):
                through = total[row] + gain[row][partner[other]] - gain[row][partner[row]]
                if through > total[other] + 1e-12:
                    total[other], came_from[other], grown = through, row, other
        if grown < 0:
            return []
    for _ in range(size):  # from anywhere behind the ring into it
        grown = came_from[grown]
    ring = [grown]
    while came_from[ring[-1]] != grown:
        ring.append(came_from[ring[-1]])
    return ring[::-1]


def best_pairing(gain: list[list[float]]) -> list[int]:
    """The column for each row of a square table, each column once, with the largest possible sum."""
    partner = list(range(len(gain)))
    while partner and (ring := _better_ring(gain, partner)):
        taken = [partner[row] for row in ring[1:] + ring[:1]]
        for row, column in zip(ring, taken, strict=True):
            partner[row] = column
    return partner


def linked_topics(new: list[list[str]], old: list[list[str]]) -> list[tuple[int, list[str], int, list[str], float]]:
    """``(topic, terms, old_topic, old_terms, jaccard)``: each new topic and the old one it continues.

    Both models have the same number of topics. Every old topic is used once, and the terms
    that paired topics share are as many as any such pairing allows.
    """
    alike = [[jaccard(terms, before) for before in old] for terms in new]
    return [(i, new[i], j, old[j], alike[i][j]) for i, j in enumerate(best_pairing(alike))]
