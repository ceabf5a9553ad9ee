"""Brute-force graph answers in plain Python for small test graphs."""

from collections import deque


def components(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    out, seen = {}, set()
    for start in adj:
        if start in seen:
            continue
        group, todo = [], [start]
        seen.add(start)
        while todo:
            x = todo.pop()
            group.append(x)
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        least = min(group)
        for x in group:
            out[x] = (least, len(group))
    return out


def busiest_origin(edges):
    counts = {}
    for a, _ in edges:
        counts[a] = counts.get(a, 0) + 1
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]


def bfs(edges, start):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    dist, todo = {start: 0}, deque([start])
    while todo:
        x = todo.popleft()
        for y in adj.get(x, ()):
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    return dist


def pagerank(edges, d=0.85, rounds=500):
    w = {}
    for a, b in edges:
        w[(a, b)] = w.get((a, b), 0) + 1
    nodes = sorted({x for e in edges for x in e})
    n = len(nodes)
    out = {}
    for (a, _), c in w.items():
        out[a] = out.get(a, 0) + c
    s = {x: 1.0 / n for x in nodes}
    for _ in range(rounds):
        dangling = sum(s[x] for x in nodes if x not in out)
        new = {x: (1 - d) / n + d * dangling / n for x in nodes}
        for (a, b), c in w.items():
            new[b] += d * s[a] * c / out[a]
        s = new
    return s
