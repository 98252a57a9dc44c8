"""Finding personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the usual written forms.  A character tagger, trained on what they
find in the corpus and on other ways to write the same, adds further spans.  It
reads overlapping windows; a choice over the whole text settles where they differ.

Every kind holds a digit or an ``@``.  The tagger reads all text within reach of
one; further away nothing can be found.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from augury.llm.batches import change_texts, drawn, id_and_text, map_texts
from augury.llm.char_tagger import Tagger, symbols

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, number of the kind, end

# The forms that always count.  Each starts where a run of its characters does, which keeps the search linear.
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")

MARKER = re.compile(r"[0-9@]")
REACH = 48
WINDOW = 2 * REACH
ROWS = 512


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return len(parts) == 4 and all(len(p) < 4 and int(p or 0) < 256 for p in parts)


def _is_card_long(text: str) -> bool:
    return 12 <= len(_digits(text)) <= 19


def _is_card(text: str) -> bool:
    if not _is_card_long(text):
        return False
    digits = _digits(text)
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> list[Span]:
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not NOT_LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            out.append((start, 0, m.end()))
            done = m.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", done)
    return out


def pattern_spans(text: str, is_card: Callable[[str], bool] = _is_card) -> list[Span]:
    """What the patterns find, kind by kind without overlaps, sorted by start and kind."""
    out = _emails(text)
    for kind, pattern, holds in ((1, IP, _is_ip), (2, CARD, is_card), (3, PHONE, _is_phone)):
        out += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if holds(m[0])]
    return sorted(out)


def _regions(text: str) -> list[tuple[int, int]]:
    """The parts within reach of a digit or ``@``."""
    out: list[list[int]] = []
    at = MARKER.search(text)
    while at:
        start, end = max(0, at.start() - REACH), at.end() + REACH
        if out and start <= out[-1][1]:
            out[-1][1] = end
        else:
            out.append([start, end])
        at = MARKER.search(text, at.end())
    return [(a, min(b, len(text))) for a, b in out]


def _windows(text: str) -> list[tuple[int, int, int, int]]:
    """Overlapping windows over the regions: (start, end, start and end of the region)."""
    return [(s, min(s + WINDOW, b), a, b) for a, b in _regions(text) for s in range(a, max(a + 1, b - REACH), REACH)]


def _tagged(tags: np.ndarray) -> list[Span]:
    """Runs of one tag: k + 1 stands for kind k, 0 for none."""
    cuts = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
    return [(a, int(tags[a]) - 1, b) for a, b in zip(cuts, cuts[1:]) if tags[a]]


def _plausible(text: str, kind: int) -> bool:
    """Whether a tagged span can be of its kind at all."""
    if kind == 0:
        return bool(re.fullmatch(r"[^\s@]+ ?@ ?[^\s@]+\.[^\s@]+", text))
    if kind == 3:
        return _is_phone(text) and bool(re.fullmatch(r"[+(0-9][ ().0-9/-]+[0-9]", text))
    return bool(re.fullmatch(r"[0-9. -]+", text)) and (_is_ip if kind == 1 else _is_card)(text)


def _reconciled(votes: Counter) -> list[Span]:
    """Of all spans that windows propose, those without overlaps that have the most votes and characters."""
    spans = sorted(votes, key=lambda s: s[2])
    ends, best = [s[2] for s in spans], [(0, ())]
    for i, s in enumerate(spans):
        value, chosen = best[bisect_right(ends, s[0], 0, i)]
        best.append(max(best[-1], (value + votes[s] * (s[2] - s[0]), (chosen, s)), key=lambda b: b[0]))
    out, chain = [], best[-1][1]
    while chain:
        chain, s = chain
        out.append(s)
    return out


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text what the patterns find, and that with what the tagger adds."""
    base = [pattern_spans(t) for t in texts]
    places = [(i, *w) for i, t in enumerate(texts) for w in _windows(t)] if tagger else []
    votes: dict[int, Counter] = {}
    for at in range(0, len(places), ROWS):
        part = places[at : at + ROWS]
        tags = tagger.decode(symbols([texts[i][a:b] for i, a, b, *_ in part], WINDOW))
        rows = np.flatnonzero(tags.any(1))
        for (i, a, b, low, high), own in zip([part[r] for r in rows], tags[rows]):
            for s, kind, e in _tagged(own[: b - a]):
                # A span at an edge inside the region may be cut off; the next window has all of it.
                if (s or a == low) and (a + e < b or b == high) and _plausible(texts[i][a + s : a + e], kind):
                    votes.setdefault(i, Counter())[(a + s, kind, a + e)] += 1
    out = []
    for i, own in enumerate(base):
        more = [s for s in _reconciled(votes.get(i, Counter())) if all(s[2] <= b[0] or b[2] <= s[0] for b in own)]
        out.append((own, sorted(own + more)))
    return out


def _rewritten(text: str, kind: int, draw: int) -> str:
    """Another way to write a span, or the same."""
    if kind == 3 and len(digits := _digits(text)) >= 10 and draw % 2:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        return (f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"00{digits[:-10]} {a} {b} {c}")[draw // 2 % 4]
    if kind == 0 and draw % 4 == 1:
        return text.replace("@", " @ ")
    return text


def train(docs: DataFrame, text_col: str = "text", max_texts: int = 3_000, max_windows: int = 1_500) -> Tagger | None:
    """Train a tagger on spans in at most ``max_texts`` texts that hold a digit or ``@``; None without any span.

    Half of the phone numbers and a quarter of the addresses are rewritten, so
    that the tagger learns their surroundings and parts, not just one form.
    """
    marked = docs.select(docs[text_col].cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    held = [r.text for r in drawn(marked, "text", marked.count(), max_texts).collect()]
    r = np.random.default_rng(9)
    parts, labels = [], []
    for text in held:
        spans, done = [], 0
        # No tagger can learn checksums; they are tested on what it finds.
        for s in pattern_spans(text, _is_card_long):
            if s[0] >= done:
                spans.append(s)
                done = s[2]
        out, tags, at = "", [], 0
        for start, kind, end in spans:
            new = _rewritten(text[start:end], kind, int(r.integers(1 << 20)))
            out += text[at:start] + new
            tags += [0] * (start - at) + [kind + 1] * len(new)
            at = end
        out, tags = out + text[at:], tags + [0] * (len(text) - at)
        for a, b, *_ in _windows(out)[:20]:
            parts.append(out[a:b])
            labels.append(tags[a:b] + [0] * (WINDOW - b + a))
    if not any(map(any, labels)):
        return None
    chosen = r.permutation(len(parts))[:max_windows]
    y = np.array([labels[i] for i in chosen])
    return Tagger.new(len(KINDS) + 1).train(symbols([parts[i] for i in chosen], WINDOW), y)


def find_spans(docs: DataFrame, tagger: Tagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text: (doc_id, base, spans), one row per input row.

    Both are arrays of (kind, start, end), in code points, the end exclusive,
    sorted by start and then kind.  ``base`` is what the patterns find, ``spans``
    adds the tagger's.  Null and empty texts hold none.
    """
    one = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    fields = pa.schema([("doc_id", pa.int64()), ("base", one), ("spans", one)])

    def run(ids: list, texts: list[str]) -> list[list]:
        named = [[[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in x] for x in both] for both in all_spans(texts, tagger)]
        return [ids, *map(list, zip(*named))]

    kind = "array<struct<kind: string, start: int, end: int>>"
    return map_texts(id_and_text(docs, id_col, text_col), run, f"doc_id long, base {kind}, spans {kind}", fields)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans, the first names all."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask(docs: DataFrame, tagger: Tagger | None, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in its texts masked."""
    return change_texts(docs, text_col, lambda texts: [masked(t, s) for t, (_, s) in zip(texts, all_spans(texts, tagger))])
