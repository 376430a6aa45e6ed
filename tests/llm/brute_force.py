"""Plain restatements of what the corpus operators compute, for small inputs."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def corpus(spark, rows, extra=True):
    """Documents from (doc_id, text), with extra columns whose names clash with results."""
    schema = "doc_id long, text string, score string, n_words string, id string, node string"
    full = [(i, t, "s", None, "x", "y") for i, t in rows]
    return spark.createDataFrame(full, schema) if extra else spark.createDataFrame(rows, "doc_id long, text string")


def sample_rows(seed: int = 1, n: int = 60) -> list[tuple]:
    """Invented texts with exact copies, near copies, shared passages and odd cases."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 200))) for _ in range(n)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    rows = [(i, t if i % 3 else f"{t}\n{passage} {t[:40]}") for i, t in enumerate(texts)]
    for i in range(8):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        rows += [(n + 2 * i, texts[i]), (n + 2 * i + 1, " ".join(words))]
    rows += [(900, None), (901, ""), (902, " \n\t "), (903, "a"), (904, "a"), (905, "A b"), (906, "the same " * 300), (907, "x" * 900), (908, "x" * 901)]
    rng.shuffle(rows)
    return rows


def repeated_bytes(rows, size):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - size + 1):
            if data[p : p + size] in seen:
                gone[p : p + size] = [True] * size
            seen.add(data[p : p + size])
        out[doc] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def repeated_passages(rows, size):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words, own = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        gone = [False] * len(words)
        for p in range(len(words) - size + 1):
            window = tuple(words[p : p + size])
            own.add(window)
            if window in seen:
                gone[p : p + size] = [True] * size
        seen |= own
        out[doc] = " ".join(w for w, g in zip(words, gone) if not g)
    return out


def near_groups(rows, percent=85, k=4):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def conversation_audits(rows):
    """{conv_id: (gaps, blank, duplicate, truncated, illegal, cost, audit, digest)} by trying edits in order of cost."""
    allowed = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    def cheapest(turns):
        heap, done = [(0, "", 0, "", ())], set()
        while True:
            cost, audit, i, last, out = heapq.heappop(heap)
            if i == len(turns) and last in ("", "a"):
                return cost, audit, out
            if (i, last) in done:
                continue
            done.add((i, last))
            new = [r for r in ("user", "assistant") if (last, r[0]) in allowed]
            for r in new:
                heapq.heappush(heap, (cost + 5, audit + "I", i, r[0], (*out, f"{r}:")))
            if i < len(turns):
                role, text, fault = turns[i]
                heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))
                if fault not in ("blank", "duplicate"):
                    extra = 5 if fault else 0
                    if (last, role[:1]) in allowed:
                        heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[:1], (*out, f"{role}:{text}")))
                    for r in new:
                        heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, r[0], (*out, f"{r}:{text}")))

    found = {}
    for conv in {r[0] for r in rows}:
        own = [(t is not None, t or 0, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv]
        turns, seen = [], set()
        for _, _, role, text in sorted(own):
            end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            turns.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"))
            seen.add((role, text))
        numbers = {t for given, t, *_ in own if given}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, out = cheapest(turns)
        counts = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
        found[conv] = (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())
    return found
