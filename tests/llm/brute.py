"""Connected components of few items, the plain way."""

from __future__ import annotations


def components(ids, links) -> dict:
    smallest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            if smallest[a] != low or smallest[b] != low:
                smallest[a] = smallest[b] = low
                changed = True
    return smallest
