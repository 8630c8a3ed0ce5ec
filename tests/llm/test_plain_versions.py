"""Phrase counts and preference pairs against plain versions. All texts and turns are made up for the tests."""

import random

import numpy as np

from postlens.llm import language_id
from postlens.llm.preferences import format_preferences


def phrases(text, learned):
    """Longest stretches that stand in ``learned``, taken one after the other; a code it lacks may stand before each but the first."""
    count, at = int(bytes(text[:1]) not in learned), 0
    while at < len(text):
        begin = end = at + (bytes(text[at : at + 1]) not in learned)
        while end < len(text) and bytes(text[begin : end + 1]) in learned:
            end += 1
        count, at = count + 1, end
    return count


def test_phrase_counts(monkeypatch):
    monkeypatch.setattr(language_id, "PIECE", 10_000)  # texts are parsed whole
    rng = random.Random(9)
    alphabet = language_id.make_alphabet("abcd")
    samples = ["".join(rng.choice("abc ") for _ in range(300)), "".join(rng.choice("bcd ") for _ in range(200))]
    texts = ["".join(rng.choice("abcd ") for _ in range(rng.randrange(1, 90))) for _ in range(60)] + [samples[0][40:90], "d" * 30]
    width = 4 + language_id.OTHER + 1
    codes = [language_id.letter_codes(t, alphabet) for t in texts]
    parsers = [language_id.Parser(language_id.letter_codes(s, alphabet), width) for s in samples]
    learned = [bytes(language_id.letter_codes(s, alphabet).astype(np.uint8)) for s in samples]
    expected = [[phrases(c.astype(np.uint8), s) for s in learned] for c in codes]
    assert language_id.phrase_counts(codes, parsers).tolist() == expected


def plain_pair(chosen, rejected):
    shared = 0
    while shared < min(len(chosen), len(rejected)) and chosen[shared] == rejected[shared]:
        shared += 1
    found = [shared, "".join(f"<|{r}|>\n{t}<|end|>\n" for r, t in chosen[:shared])]
    for turns in (chosen[shared:], rejected[shared:]):
        text, learned = "", []
        for role, said in turns:
            text += f"<|{role}|>\n"
            learned += [(len(text), len(text) + len(said) + 8)] if role == "assistant" else []
            text += f"{said}<|end|>\n"
        found += [text, learned]
    return tuple(found)


def test_preference_pairs(spark):
    rng = random.Random(5)
    talk = lambda n: [(rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no 😀", "line\nline"])) for _ in range(n)]
    pairs = {}
    for i in range(80):
        start = talk(rng.randrange(4))
        pairs[i] = start + talk(rng.randrange(1, 4)), start + talk(rng.randrange(1, 4))
    pairs[80] = pairs[0][0], pairs[0][0]
    frame = lambda side: spark.createDataFrame(
        [(i, k, r or None, t or None) for i, pair in pairs.items() for k, (r, t) in enumerate(pair[side])], "conv_id long, turn long, role string, text string"
    ).repartition(3)
    rows = format_preferences(frame(0), frame(1)).collect()
    spans = lambda mask: [(s.start, s.end) for s in mask]
    found = {r.conv_id: (r.n_shared, r.prompt, r.chosen, spans(r.chosen_mask), r.rejected, spans(r.rejected_mask)) for r in rows}
    assert found == {i: plain_pair(*pair) for i, pair in pairs.items()}
    assert format_preferences(frame(0).limit(0), frame(1)).collect() == []
