"""The operators' results in plain Python, computed the obvious way for small tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def line_dedup(docs: list[tuple], min_docs: int = 5, min_chars: int = 40) -> Counter:
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    out = Counter()
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == doc]
        out[(doc, len(lines), len(lines) - len(kept), digest("\n".join(kept)))] += 1
    return out


def chats(rows: list[tuple]) -> dict:
    """(conv_id, turn, role, text) rows to turns digest, trained characters and their digest."""
    by = defaultdict(list)
    for conv, turn, role, text in rows:
        by[conv].append((turn, role or "", text or ""))
    out = {}
    for conv, turns in by.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        loss = "".join(t for _, r, t in turns if r == "assistant")
        out[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(loss), digest(loss))
    return out


def counts(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines and words in repeated runs of five."""
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(runs)
    inside = {i + j for i, run in enumerate(runs) if seen[run] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def contamination(docs: list[tuple], items: list[tuple], window: int = 13) -> Counter:
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(ASCII_LOWER))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows[tuple(w[i:i + window])].add(str(item))
    sizes = {len(w) for w in windows}
    out = Counter()
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if items_ := windows.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= items_
        out[(doc, len(w), len(hit), len(found), digest(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(w))] += 1
    return out


def near_groups(docs: list[tuple], n: int = 3, percent: int = 90) -> Counter:
    """(id, set size, smallest id reachable); ids may repeat."""
    def grams(text):
        w = WORD.findall((text or "").translate(ASCII_LOWER))
        return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    sets = [grams(t) for _, t in docs]
    holders = defaultdict(list)
    for i, s in enumerate(sets):
        for g in s:
            holders[g].append(i)
    root = list(range(len(docs)))

    def find(x):
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x
    overlap = Counter()
    for same in holders.values():
        overlap.update(combinations(same, 2))
    for (a, b), both in overlap.items():
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            root[find(a)] = find(b)
    rank = lambda i: (docs[i][0] is None, docs[i][0] or 0)
    lowest = {}
    for i in range(len(docs)):
        lowest[find(i)] = min(lowest.get(find(i), i), i, key=rank)
    return Counter((d[0], len(sets[i]), docs[lowest[find(i)]][0]) for i, d in enumerate(docs))


def unigram_scores(docs: list[tuple], training: list[str | None]) -> list[tuple]:
    """(id, tokens, known tokens, training tokens, add-one log10 probability) per document."""
    tokens = lambda t: [*WORD.findall((t or "").translate(ASCII_LOWER)), None]
    seen = Counter(w for t in training for w in tokens(t))
    total = sum(seen.values())
    score = lambda w: math.log10((seen[w] + 1) / (total + len(seen) + 1))
    return [(d, len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)), total, sum(map(score, tokens(t)))) for d, t in docs]
