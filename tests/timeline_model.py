"""A plain sequential model of one game's timeline, written as a loop over the
two event lists. The library computes the same thing with window functions and
joins over all games at once; the tests compare the two."""

from __future__ import annotations

THROWS = {18, 19, 20, 22, 23, 24}
PULLS = {7, 8, 9}
US = {12, 19}
THEM = {15, 23}
ENDS = {28, 29, 30, 31, 32, 33}


def split_points(log):
    """Points of one log: dicts with point_no, quarter, received, outcome, ords."""
    points, cur, quarter = [], None, 0
    for ord_, e in enumerate(log):
        t = e["type"]
        if cur is None and t in (1, 2):
            cur = {"point_no": len(points) + 1, "quarter": quarter, "received": t == 2,
                   "open": t, "ords": []}
        if cur is not None:
            cur["ords"].append(ord_)
            outcome = "us" if t in US else "them" if t in THEM else "none" if t in ENDS else None
            if outcome is not None:
                cur["outcome"] = outcome
                points.append(cur)
                cur = None
        if t in ENDS:
            quarter += 1
    if cur is not None:
        cur["outcome"] = "none"
        points.append(cur)
    return points


def possessions(log, point):
    """(ord, k, seq) of each throw of a log's point."""
    out, k, seq, open_run = [], 0, 0, False
    for ord_ in point["ords"]:
        t = log[ord_]["type"]
        if t in PULLS:
            open_run = False
        elif t in THROWS:
            if not open_run:
                k, seq, open_run = k + 1, 0, True
            seq += 1
            out.append((ord_, k, seq))
            if t != 18:
                open_run = False
    return out


def pair(home_points, away_points):
    """Game points: list of dicts with the H and A log points (or None)."""
    def keyed(points):
        out, scored, seen = {}, 0, {}
        for p in points:
            is_scored = p["outcome"] != "none"
            base = (scored, is_scored)
            seen[base] = seen.get(base, 0) + 1
            out[(scored, is_scored, seen[base])] = p
            if is_scored:
                scored += 1
        return out

    h, a = keyed(home_points), keyed(away_points)
    game = []
    for key in sorted(set(h) | set(a)):
        hp, ap = h.get(key), a.get(key)
        if hp and hp["received"]:
            receiver = "H"
        elif ap and ap["received"]:
            receiver = "A"
        elif hp and hp["open"] == 1:
            receiver = "A"
        else:
            receiver = "H"
        scorer = None
        if ap and ap["outcome"] != "none":
            scorer = "A" if ap["outcome"] == "us" else "H"
        elif hp and hp["outcome"] != "none":
            scorer = "H" if hp["outcome"] == "us" else "A"
        game.append({"H": hp, "A": ap, "receiver": receiver, "scorer": scorer,
                     "quarter": (hp or ap)["quarter"]})
    home = away = 0
    for i, g in enumerate(game, start=1):
        g["point_id"], g["home_score"], g["away_score"] = i, home, away
        home += g["scorer"] == "H"
        away += g["scorer"] == "A"
    return game


def build(home, away):
    """Everything the tests compare, for one game's two logs."""
    logs = {"H": home, "A": away}
    pts = {s: split_points(logs[s]) for s in logs}
    game = pair(pts["H"], pts["A"])
    woven, defenders = {}, {}
    pid = 0
    for g in game:
        runs = {}
        for s in ("H", "A"):
            runs[s] = []
            if g[s] is None:
                continue
            for ord_, k, seq in possessions(logs[s], g[s]):
                if k > len(runs[s]):
                    runs[s].append([])
                runs[s][-1].append((ord_, seq))
        first = g["receiver"]
        second = "A" if first == "H" else "H"
        order = []
        for i in range(max(len(runs[first]), len(runs[second]))):
            for s in (first, second):
                if i < len(runs[s]):
                    order.append((s, runs[s][i]))
        for s, run in order:
            pid += 1
            for ord_, seq in run:
                woven[(s, ord_)] = (g["point_id"], pid, seq)
        for s in ("H", "A"):
            other = "A" if s == "H" else "H"
            if g[s] is None:
                continue
            mine = [o for o in g[s]["ords"] if logs[s][o]["type"] in (20, 22)]
            mine_c = [o for o in g[s]["ords"] if logs[s][o]["type"] == 23]
            theirs, theirs_c = [], []
            if g[other] is not None:
                theirs = [logs[other][o]["defender"] for o in g[other]["ords"]
                          if logs[other][o]["type"] == 11]
                theirs_c = [logs[other][o]["defender"] for o in g[other]["ords"]
                            if logs[other][o]["type"] == 12]
            for n, o in enumerate(mine):
                defenders[(s, o)] = (True, theirs[n]) if n < len(theirs) else (False, None)
            for n, o in enumerate(mine_c):
                defenders[(s, o)] = (True, theirs_c[n]) if n < len(theirs_c) else (False, None)
    return {"points": pts, "game": game, "woven": woven, "defenders": defenders}
