"""Brute-force, single-machine statement of the integer k-means rule.

Used only by the tests to check the distributed implementation on small
inputs. Vectors are Python lists; ``None`` is a blank element.
"""

from __future__ import annotations


def distance(row: list, centroid: list, width: int = 24) -> int:
    total = 0
    for i in range(width):
        x = row[i] if i < len(row) else None
        if x is None:
            continue
        d = x - centroid[i]
        total += d * d
    return total


def nearest(row: list, model: list[tuple[int, list]], skip_zero: bool = True, width: int = 24) -> tuple[int, int]:
    best = None
    for cluster, centroid in model:
        d = distance(row, centroid, width)
        if skip_zero and d == 0:
            continue
        if best is None or (d, cluster) < best:
            best = (d, cluster)
    if best is None:
        return 0, 0
    return best[1], best[0]


def tdiv(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def update(rows: list[list], labels: list[int], model: list[tuple[int, list]], anchor: bool = True, width: int = 24):
    out = []
    for cluster, c in model:
        members = [r for r, lab in zip(rows, labels) if lab == cluster]
        if not members:
            out.append((cluster, list(c)))
            continue
        n = len(members)
        s = [sum((r[i] if i < len(r) and r[i] is not None else 0) for r in members) for i in range(width)]
        hit = any(distance(r, c, width) == 0 for r in members)
        if not anchor or hit:
            out.append((cluster, [tdiv(s[i], n) for i in range(width)]))
        else:
            out.append((cluster, [tdiv(s[i] + c[i], n + 1) for i in range(width)]))
    return out


def run(rows: list[list], seeds: list[int] | None, model=None, k: int = 4, rounds: int = 30, anchor: bool = True, width: int = 24):
    """Returns (labels of the last round, model after it, model history).

    ``seeds`` are the row indexes of the seed rows in seed order.
    """
    if model is None:
        model = [(j, [(rows[s][i] if i < len(rows[s]) and rows[s][i] is not None else 0) for i in range(width)]) for j, s in enumerate(seeds)]
    history = [model]
    labels = []
    for r in range(1, rounds + 1):
        labels = [nearest(row, model, True, width)[0] for row in rows]
        if r == 1 and seeds is not None:
            for j, s in enumerate(seeds):
                labels[s] = j
        model = update(rows, labels, model, anchor, width)
        history.append(model)
    return labels, model, history
