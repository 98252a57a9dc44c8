"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams (one to four
characters) that occur in both, whatever their counts: a blended-spectrum
presence kernel.  A Nystroem map over landmark texts turns the kernel into
vectors, and one kernel ridge regression per language is fitted on them.

A kernel row times the weights of its landmarks equals the n-gram presence row
times one fixed matrix, so scoring multiplies presence rows of many windows of
text with that matrix.  Long texts are scored window by window and averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from augury.llm.batches import id_and_text, map_texts

UNDETERMINED = "und"
WINDOW = 1024
ORDERS = (1, 2, 3, 4)
GRAM_BITS = 14
BATCH = 64
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: n-gram buckets x languages; ``bias``: one number per language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray


def windows(text: str) -> list[str]:
    """The text in equal parts of at most WINDOW characters."""
    n = max(1, -(-len(text) // WINDOW))
    return [text[len(text) * i // n : len(text) * (i + 1) // n] for i in range(n)]


def presence(parts: list[str]) -> np.ndarray:
    """Rows of 0 and 1, scaled to length 1: which n-grams, dealt into buckets, each part has."""
    low = [p.lower() for p in parts]
    codes = np.frombuffer(" ".join(low).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(p) + 1 for p in low])
    sizes[-1] -= 1
    owner = np.repeat(np.arange(len(parts)), sizes)
    rows = np.zeros((len(parts), len(ORDERS) << (GRAM_BITS - 2)), np.float32)
    mixed = np.zeros(len(codes), np.uint32)
    for k, (order, multiplier) in enumerate(zip(ORDERS, _MULTIPLIERS)):
        n = len(codes) - order + 1
        if n <= 0:
            break
        mixed = (mixed[:n] * np.uint32(31)) ^ (codes[order - 1 :] * multiplier)
        bucket = ((mixed * np.uint32(0x9E3779B1)) >> np.uint32(34 - GRAM_BITS)).astype(np.int64)
        rows[owner[:n], bucket + (k << (GRAM_BITS - 2))] = 1
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


def fit(texts: list[str], languages: list[str], landmarks: int = 400, ridge: float = 0.3) -> LanguageModel:
    """Fit on labelled windows of text; the first ``landmarks`` of them serve as landmarks."""
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((len(ORDERS) << (GRAM_BITS - 2), 0), np.float32), np.zeros(0, np.float32))
    marks = presence(texts[:landmarks])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    to_map = vectors[:, keep] / np.sqrt(values[keep])
    # Batch by batch, as the presence rows of all texts would take much memory.
    kernel = np.concatenate([presence(texts[i : i + BATCH]) @ marks.T for i in range(0, len(texts), BATCH)])
    mapped = kernel.astype(np.float64) @ to_map
    target = (np.array(languages)[:, None] == np.array(names)[None]).astype(float)
    bias = target.mean(0)
    center = mapped.mean(0)
    seen = mapped - center
    solved = np.linalg.solve(seen.T @ seen + ridge * np.eye(seen.shape[1]), seen.T @ (target - bias))
    return LanguageModel(names, (marks.T @ (to_map @ solved)).astype(np.float32), (bias - center @ solved).astype(np.float32))


def score(texts: list[str], model: LanguageModel) -> Iterator[tuple[str, float]]:
    """The language of each text, and its regression value, held between 0 and 1."""
    parts, owner = [], []
    for i, text in enumerate(texts):
        if model.languages and any(map(str.isalpha, text)):
            own = windows(text)
            parts += own
            owner += [i] * len(own)
    total, size = np.zeros((len(texts), max(1, len(model.languages)))), np.zeros(len(texts))
    for i in range(0, len(parts), BATCH):
        values = presence(parts[i : i + BATCH]) @ model.weights + model.bias
        share = np.array([len(p) for p in parts[i : i + BATCH]], float)
        np.add.at(total, owner[i : i + BATCH], values * share[:, None])
        np.add.at(size, owner[i : i + BATCH], share)
    for values, n in zip(total, size):
        if n:
            best = int(values.argmax())
            yield model.languages[best], float(min(1.0, max(0.0, values[best] / n)))
        else:
            yield UNDETERMINED, 0.0


def equal_share(sizes: list[int], most: int) -> int:
    """How many each may give, so that all give ``most`` together; what small ones lack is left to the others."""
    for i, n in enumerate(sorted(sizes)):
        share = max(1, most // (len(sizes) - i))
        if n >= share:
            return share
        most -= n
    return max(sizes)


def train(
    labelled: DataFrame, text_col: str = "text", language_col: str = "lang", max_windows: int = 6000, landmarks: int = 400
) -> LanguageModel:
    """Fit on at most ``max_windows`` windows of labelled texts, as many of each language where there are enough.

    Windows are drawn by a hash of their text and place, so the same table gives
    the same model.  Rows without a label or a text are left out.
    """
    rows = labelled.select(labelled[text_col].alias("text"), labelled[language_col].alias("language"))
    rows = rows.where(F.col("language").isNotNull() & (F.length("text") > 0))
    cut = rows.select("text", "language", F.posexplode(F.sequence(F.lit(1), F.length("text"), F.lit(WINDOW))).alias("n", "at"))
    cut = cut.select("language", F.substring("text", F.col("at"), F.lit(WINDOW)).alias("part"), "n")
    cut = cut.withColumn("hash", F.xxhash64("part", "n"))
    # Copies share a hash and count once.
    sizes = cut.groupBy("language").agg(F.approx_count_distinct("hash", 0.02).alias("size"))
    totals = {r.language: r.size for r in sizes.toLocalIterator()}
    if not totals:
        return fit([], [])
    # Some more than needed are let through, as the sizes are estimates and the draws vary.
    wanted = 1.2 * equal_share(list(totals.values()), max_windows) + 20
    rate = F.element_at(F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(1.0, wanted / n))]), F.col("language"))
    cut = cut.withColumn("draw", F.pmod("hash", F.lit(1 << 30)) / (1 << 30)).where(F.col("draw") < rate)
    drawn = sorted(cut.select("draw", "part", "language").distinct().collect())
    # The languages take turns, so that the limit and the choice of landmarks treat them alike.
    turns: Counter = Counter()
    held = []
    for r in drawn:
        held.append((turns[r.language], r))
        turns[r.language] += 1
    held = [r for _, r in sorted(held)[:max_windows]]
    return fit([r.part for r in held], [r.language for r in held], landmarks)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Name the language of every whole text: (doc_id, lang_pred, score), one row per input row.

    Texts that are null or have no letter get ``und`` and 0; so does every text
    if the model was fitted on nothing.
    """

    def run(ids: list, texts: list[str]) -> list[list]:
        found = list(score(texts, model))
        return [ids, [x for x, _ in found], [s for _, s in found]]

    fields = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])
    return map_texts(id_and_text(docs, id_col, text_col), run, "doc_id long, lang_pred string, score double", fields)
