"""Plain versions of the text operators, for small inputs."""

import hashlib
import math
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def groups(ids, linked):
    """The smallest id that each one reaches."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def simhash(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def statistics(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def phrases(text, known):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    at = [(i, label) for phrase, label in known for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in at]
    return len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in at}))


def without_repeats(texts):
    """Per id: bytes, removed bytes, removed stretches and the digest of the rest."""
    seen, out = set(), {}
    for i in sorted(texts):
        text = (texts[i] or "").encode()
        gone = bytearray(len(text))
        for start in range(len(text) - 99):
            if text[start : start + 100] in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(text[start : start + 100])
        spans = sum(1 for k, g in enumerate(gone) if g and (not k or not gone[k - 1]))
        out[i] = len(text), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(text, gone) if not g)).hexdigest()
    return out


def losses(texts, target, smoothing, copies=2):
    """Tokens and losses of each text, all given ``copies`` times, under models of ``target`` and of all.

    Every pair of words has its own frequency, without the pairs of the text itself.
    """
    words = {i: ["", *re.findall(r"[^ \t-\r]+", (t or "").lower()), ""] for i, t in texts.items()}
    pairs = {i: Counter(zip(ws, ws[1:])) for i, ws in words.items()}
    models = []
    for chosen in (target, set(texts)):
        both, single = Counter(), Counter()
        for i in chosen:
            both.update({p: copies * n for p, n in pairs[i].items()})
            single.update(words[i][1:] * copies)
        models.append((chosen, both, single))
    every = models[1][2]
    found = {}
    for i, ws in words.items():
        sums = []
        for chosen, both, single in models:
            loss = 0.0
            for v, w in zip(ws, ws[1:]):
                others = both[v, w] - (pairs[i][v, w] if i in chosen else 0)
                loss -= math.log((others + smoothing * every[w] / every.total()) / (single[v] + smoothing))
            sums.append(loss / (len(ws) - 2) if len(ws) > 2 else 0.0)
        found[i] = (len(ws) - 2, *sums)
    return found
