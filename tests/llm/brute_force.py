"""What the corpus jobs must return, worked out text by text in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

LOWER = {i: i + 32 for i in range(65, 91)}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def components(ids: list, links: list[tuple[int, int]]) -> list:
    """For each position the smallest id it reaches over links between positions."""
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        root[find(a)] = find(b)
    least: dict[int, int] = {}
    for i, key in enumerate(ids):
        least[find(i)] = min(key, least.get(find(i), key))
    return [least[find(i)] for i in range(len(ids))]


def embedding_rows(rows: list[tuple]) -> list[tuple]:
    """rows of (vec_id, embedding, label)."""
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)
    unit = [np.array(v) / np.linalg.norm(v) if usable(v) else None for _, v, _ in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if rows[i][2] is not None and rows[i][2] == rows[j][2]
             and unit[i] is not None and unit[j] is not None and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.93]
    count = Counter(i for link in links for i in link)
    ids = [r[0] for r in rows]
    return [(key, count[i], least, key == least) for i, (key, least) in enumerate(zip(ids, components(ids, links)))]


def repeat_rows(docs: list[tuple], length: int = 400) -> list[tuple]:
    data = [(key, (text or "").encode()) for key, text in docs]
    seen = Counter(text[i : i + length] for _, text in data for i in range(len(text) - length + 1))
    out = []
    for key, text in data:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((key, len(text), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), digest(kept)))
    return out


def simhash_rows(docs: list[tuple]) -> list[tuple]:
    prints = []
    for _, text in docs:
        words = WORD.findall((text or "").translate(LOWER))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    x = np.array(prints, np.uint64)
    links = [(i, int(j)) for i in range(len(x)) for j in np.flatnonzero(np.bitwise_count(x[:i] ^ x[i]) <= 4)]
    ids = [d[0] for d in docs]
    return [(key, f"{p:016x}", least) for key, p, least in zip(ids, prints, components(ids, links))]


def license_rows(docs: list[tuple]) -> list[tuple]:
    """Without the columns that the method adds to."""
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    out = []
    for key, text in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        found = [(i, label) for phrase, label in phrases.items() for p in [phrase.split()] for i in range(len(words)) if words[i : i + len(p)] == p]
        starts = [i for i, _ in found]
        out.append((key, len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))))
    return out


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal_rows(docs: list[tuple]) -> list[tuple]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    out = []
    for key, text in docs:
        found = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if fits(m[0])] for k, (p, fits) in kinds.items()}
        out.append((key, *map(len, found.values()), digest(",".join(s for spans in found.values() for s in spans))))
    return out


def score_rows(docs: list[tuple]) -> list[tuple]:
    tokens = [(key, zlib.crc32(str(key).encode()) % 7 == 2, [*WORD.findall((text or "").translate(LOWER)), None]) for key, text in docs]
    count = Counter(t for _, held, some in tokens if not held for t in some)
    total = sum(count.values())
    return [(key, held, len(some), sum(count[t] > 0 for t in some), total, sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in some))
            for key, held, some in tokens]


def quality_rows(docs: list[tuple]) -> list[tuple]:
    out = []
    for key, text in docs:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        n = len(words)
        out.append((key, n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                    n < 20 or 100 * len(repeated) > 30 * n))
    return out


def secret_rows(docs: list[tuple]) -> list[tuple]:
    kinds = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    out = []
    for key, text in docs:
        found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (p, fits)) in enumerate(kinds.items())
                 for m in re.finditer(p, text or "", re.ASCII) if fits(m)]
        count = Counter(rank for _, rank, _ in found)
        out.append((key, count[0], count[1], count[2], digest(",".join(s for _, _, s in sorted(found)))))
    return out


def check_packing(docs: list[tuple], pieces: list, tokenizer) -> float:
    """Holds the pieces against the documents, whose ids differ; returns the share of padding."""
    ids = {key: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for key, text in docs}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
    assert by_doc.keys() == ids.keys()
    for key, parts in by_doc.items():
        parts.sort(key=lambda p: p.start)
        assert [p.start for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]] and sum(p.length for p in parts) == len(ids[key])
    padded = used = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        size = sum(p.length for p in parts)
        assert [p.offset for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]] and size <= 2048
        used, padded = used + size, padded + (size if size & (size - 1) == 0 else 2048)
    return 1 - used / max(padded, 1)


def overlap_rows(docs: list[tuple], items: list[tuple], window: int = 10) -> list[tuple]:
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = defaultdict(set)
    for key, text in items:
        words = split(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(str(key) if key is not None else "")
    out = []
    for key, text in docs:
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (w := tuple(words[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[w]
        out.append((key, len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit)))
    return out


def divergence_rows(docs: list[tuple]) -> list[tuple]:
    """docs of (text, lang, source)."""
    in_docs, counts = defaultdict(Counter), {}
    for text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        in_docs[lang or ""].update(set(terms))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
    out = []
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= 3]
        groups = {source: c for (of, source), c in counts.items() if of == lang}

        def chances(c: Counter) -> dict:
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        p, q = {source: chances(c) for source, c in groups.items()}, chances(sum(groups.values(), Counter()))
        price = lambda a, b: (a - b) ** 2 // b
        for source in groups:
            pairs = [(-sum(price(p[source][t], p[other][t]) for t in kept), other) for other in groups if other != source]
            terms = [(-price(p[source][t], q[t]), t) for t in kept if groups[source][t] and p[source][t] > q[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda r: (r[0], r[1].encode()))[:200])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(rows, 1)]
    return out


def trie_rows(conversations: list[tuple]) -> list[tuple]:
    """conversations of (conv_id, [(role, text), ...])."""
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(key)
        ends[turns].append(key)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        parts = [below[c] for c in children[node]]
        below[node] = (sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts))
    return [(min(keys), len(node), min(members[node[:-1]]) if node else None, len(keys), len(children[node]), *below[node],
             digest(",".join(map(str, sorted(ends[node]))))) for node, keys in members.items()]
