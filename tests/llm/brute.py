"""Plain versions of what the corpus operators compute, for small tables."""

from __future__ import annotations

import math
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def shingles(text: str | None) -> set:
    words = WORD.findall(lower(text))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(5))))


def components(texts: dict[int, str | None]) -> dict[int, int]:
    """Smallest id reachable over links of 0.75 similarity."""
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    linked = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def benchmark_hits(text: str | None, items: dict[str, str | None]) -> tuple[set[int], set[str]]:
    words, hit, found = ALPHANUMERIC.findall(lower(text)), set(), set()
    for item, passage in items.items():
        other = ALPHANUMERIC.findall(lower(passage))
        n = min(10, len(other))
        windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item)
    return hit, found


def repeated_words(text: str | None) -> int:
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)})


def quality(text: str | None) -> dict:
    """The measures of a text and whether it fails on its own."""
    words, lines = WORD.findall(text or ""), (text or "").split("\n")
    repeated = repeated_words(text)
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(1 for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i]),
        "n_repeat_words": repeated, "base_failed": len(words) < 50 or 100 * repeated > 50 * len(words),
    }


def licences(text: str | None, phrases: list[tuple[str, str]]) -> dict:
    """Places of licence phrases."""
    words = ALPHANUMERIC.findall(lower(text))
    places = [(i, label) for label, phrase in phrases for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return {
        "n_words": len(words), "n_base": len(places), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted({label for _, label in places})),
    }


def word_likelihoods(texts: dict[int, str | None], training: set[int]) -> dict[int, tuple[int, int, int, float]]:
    """Tokens, known tokens, training tokens and the smoothed log probability of each text; every text has an end token."""
    tokens = {i: [*WORD.findall(lower(text)), None] for i, text in texts.items()}
    counts = Counter(token for i in training for token in tokens[i])
    total = counts.total()
    return {
        i: (len(own), sum(token in counts for token in own), total, sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in own))
        for i, own in tokens.items()
    }
