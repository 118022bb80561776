"""Plain statements of the operators' results, over small lists of rows."""

import hashlib
import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups(nodes, links):
    """Smallest reachable node of each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def contamination(docs, items, window=10):
    windows = []
    for item, text in items:
        words = ALNUM.findall(lower(text))
        size = min(window, len(words))
        windows += [(str(item), words[i:i + size]) for i in range(len(words) - size + 1) if size]
    out = {}
    for doc_id, text in docs:
        words = ALNUM.findall(lower(text))
        places = {}
        for i, w in enumerate(words):
            places.setdefault(w, []).append(i)
        hit, named = set(), set()
        for item, w in windows:
            for i in places.get(w[0], []):
                if words[i:i + len(w)] == w:
                    hit |= set(range(i, i + len(w)))
                    named.add(item)
        out[doc_id] = (len(words), len(hit), sorted(named))
    return out


def near_groups(docs, percent=85):
    sets = {}
    for doc_id, text in docs:
        w = SPACED.findall(lower(text))
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    ids = sorted(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {d: (len(sets[d]), g) for d, g in groups(ids, links).items()}


def passages(docs, window=50):
    words = {d: SPACED.findall(t or "") for d, t in docs}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i:i + window]), d)
    out = {}
    for d, w in words.items():
        gone = {j for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < d for j in range(i, i + window)}
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
