"""Finding benchmark items in documents, with a few edits.

An item with k errors allowed is cut into k + 1 pieces.  k edits can't touch all
of them, so wherever the item occurs, one piece occurs unchanged.  One automaton
finds the pieces of all items in a text; around each hit, Myers' bit-parallel
algorithm computes the edit distance of the whole item.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from augury.llm.batches import filter_texts, id_and_text, map_texts

# Characters of items that one automaton holds; more items are searched for in further passes.
BLOCK_CHARS = 1_000_000


def canonical(text: str) -> str:
    """Lower case, white space as blanks; every character keeps its place."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(x if len(x := c.lower()) == 1 else c for c in text)
    return low.translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32, 160: 32})


def best_match(item: str, text: str, budget: int) -> tuple[int, int] | None:
    """(distance, end) of the closest match of ``item`` in ``text``, the first if several; None above ``budget``."""
    m = len(item)
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, distance = full, 0, m
    best = (m, 0)
    for j, c in enumerate(text, 1):
        eq = where.get(c, 0)
        x = eq | minus
        d = ((((eq & plus) + plus) ^ plus) | eq) & full
        up, down = minus | ~(d | plus) & full, plus & d
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(x | up) & full, up & x
        if distance < best[0]:
            best = (distance, j)
    return best if best[0] <= budget else None


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word reaches across either end of ``text[start:end]``."""
    return not (text[max(0, start - 1) : start + 1].isalnum() and start or text[end - 1 : end + 1].isalnum() and end < len(text))


class Items:
    """A block of items with the automaton of their pieces."""

    def __init__(self, items: tuple[tuple[int, str], ...], error_rate: float):
        self.items = [(item_id, text, int(len(text) * error_rate)) for item_id, text in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item_id, start, end, distance) of the closest match of each item that occurs."""
        if not self.items:
            return []
        text = canonical(text)
        starts: dict[int, set[int]] = defaultdict(set)
        for at, places in self.automaton.iter(text):
            for n, end in places:
                starts[n].add(at + 1 - end)
        return [(self.items[n][0], *found) for n, at in starts.items() if (found := self._closest(n, sorted(at), text))]

    def _closest(self, n: int, starts: list[int], text: str) -> tuple[int, int, int] | None:
        _, item, budget = self.items[n]
        if not budget:
            return next(((at, at + len(item), 0) for at in starts if _whole_words(text, at, at + len(item))), None)
        best, i = None, 0
        while i < len(starts):
            j = i
            while j + 1 < len(starts) and starts[j + 1] - starts[j] <= 2 * budget + 1:
                j += 1
            low, high = max(0, starts[i] - budget), starts[j] + len(item) + budget
            if (hit := best_match(item, text[low:high], budget)) and (best is None or hit[0] < best[2]):
                end = low + hit[1]
                back = best_match(item[::-1], text[max(0, end - len(item) - budget) : end][::-1], budget)
                best = (end - back[1], end, hit[0])
            i = j + 1
        return best


@lru_cache(maxsize=4)
def _block(items: tuple[tuple[int, str], ...], error_rate: float) -> Items:
    return Items(items, error_rate)


def _blocks(items: DataFrame, id_col: str, text_col: str, least_words: int = 1) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items with enough words, in blocks of about BLOCK_CHARS characters; at least one block."""
    known = items.select(items[id_col].cast("long").alias("item_id"), items[text_col].alias("text"))
    known = known.where(F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+")) >= least_words)
    total = known.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_CHARS))
    for block in range(blocks):
        own = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield tuple((r.item_id, canonical(r.text)) for r in own.orderBy("item_id", "text").collect())


def find_items(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find items that occur in documents with at most ``error_rate`` edits per character of the item.

    Returns (doc_id, item_id, start, end, distance) for each document and item
    that it contains, with the closest match, the first of equally close ones.
    Case and kinds of white space don't count.  An item that is too short for an
    edit must occur as whole words.  Null or empty texts, and items without letters
    or digits, match nothing; repeated documents and items each get their rows.
    """
    texts = id_and_text(docs, id_col, text_col)
    schema = "doc_id long, item_id long, start long, end long, distance long"
    fields = pa.schema([(c, pa.int64()) for c in ("doc_id", "item_id", "start", "end", "distance")])

    def searched(held: tuple[tuple[int, str], ...]) -> DataFrame:
        def run(ids: list, batch: list[str]) -> list[list]:
            search = _block(held, error_rate)
            found = [(i, *hit) for i, t in zip(ids, batch) for hit in search.find(t)]
            return [list(c) for c in zip(*found)] or [[] for _ in fields]

        return map_texts(texts, run, schema, fields)

    return reduce(DataFrame.unionByName, map(searched, _blocks(items, item_id_col, item_text_col)))


def remove_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.05,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    least_words: int = 5,
) -> DataFrame:
    """The rows of ``docs`` that contain none of the items, unchanged.

    Items of fewer than ``least_words`` words are left out: clean texts hold such
    phrases too.
    """

    def without(rows: DataFrame, held: tuple[tuple[int, str], ...]) -> DataFrame:
        return filter_texts(rows, text_col, lambda texts: [not _block(held, error_rate).find(t) for t in texts])

    return reduce(without, _blocks(items, item_id_col, item_text_col, least_words), docs)
