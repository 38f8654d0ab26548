"""Language of every word and text by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import SourceTables

UNKNOWN = "und"
#: Words per chain. Longer texts are cut into chains of this many words.
CHAIN = 64
TABLE = 1 << 17
CHUNK_CHARS = 1_000_000


def _letters(codes: np.ndarray) -> np.ndarray:
    """Code points in lower case, with 0 for everything that is no letter."""
    present = np.flatnonzero(np.bincount(codes))
    table = np.zeros(present[-1] + 1, dtype=np.int64)
    for c in present.tolist():
        lower = chr(c).lower()
        table[c] = (ord(lower) if len(lower) == 1 else c) if chr(c).isalpha() else 0
    return table[codes]


def word_features(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of every word (run of letters) of ``texts``.

    Returns three lists of n-gram features with an entry per character, where each
    word's characters begin, its lexicon entry, and the text that it is from.
    A zero stands for the edge of a word, so n-grams that hold one are affixes.
    """
    x = _letters(np.frombuffer((" ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32))
    shifted = lambda a: np.concatenate(([0], a[:-1]))
    used = (x != 0) | (shifted(x) != 0)
    at, x = np.flatnonzero(used), x[used]
    one = shifted(x)
    two = np.where(one == 0, 0, shifted(one))
    three = np.where(two == 0, 0, shifted(two))
    begins = np.flatnonzero((x != 0) & (one == 0))
    mixed = lambda h: ((h * 0x9E3779B97F4A7C1) >> 20) & (TABLE - 1)
    pair = x * 1_000_003 + one
    triple = pair * 1_000_003 + two
    grams = [mixed(pair), mixed(triple + 1), mixed(triple * 1_000_003 + three + 2)]
    if not len(begins):
        return grams, begins, begins, begins
    place = np.arange(len(x)) - np.repeat(begins, np.diff(np.append(begins, len(x))))
    entry = mixed(np.add.reduceat((x + 7) * (place * 2 + 1) * 0x5851F42D4C957 ^ (x << 17), begins))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return grams, begins, entry, np.searchsorted(ends, at[begins], side="right")


@dataclass
class Model:
    """Weights of the features and of moving from one language to the next."""

    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, grams: list[np.ndarray], begins: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Score of each language for each word, from its features alone."""
        per_char = sum(self.weights.take(g, axis=0) for g in grams)
        return np.add.reduceat(per_char, begins, axis=0) + self.weights.take(entry, axis=0)


def forward_backward(scores: np.ndarray, real: np.ndarray, moves: np.ndarray, count_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each label at each place of each chain, and, if asked for, the expected moves between labels.

    ``scores`` is (places, chains, labels); ``real`` marks the places that hold
    a word, which come first in a chain.
    """
    step = np.exp(moves - moves.max()).astype(scores.dtype)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    places, chains, labels = scores.shape
    scaled = lambda a: a / (a @ np.ones((labels, 1), a.dtype))
    chance, expected = np.empty_like(local), np.zeros_like(moves)
    ahead = [scaled(local[0])]
    for t in range(1, places):
        ahead.append(np.where(real[t, :, None], scaled(ahead[-1] @ step * local[t]), ahead[-1]))
    back = np.ones((chains, labels), scores.dtype)
    for t in range(places - 1, -1, -1):
        chance[t] = scaled(ahead[t] * back)
        if t:
            seen = local[t] * back
            if count_moves:
                pairs = ahead[t - 1][:, :, None] * step * seen[:, None, :]
                expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True))[real[t]].sum(axis=0)
            back = np.where(real[t, :, None], scaled(seen @ step.T), back)
    return chance, expected


def train(texts: list[str], langs: list[str], epochs: int = 3, rate: float = 0.2, seed: int = 5) -> Model:
    """Fit the field to labelled texts.

    Texts are cut into runs of 4 to 40 words and the runs of all languages
    shuffled into chains, so the model learns what a switch looks like.
    Weights follow the gradient of the likelihood, each at its own pace.
    """
    random = np.random.default_rng(seed)
    labels = sorted(set(langs))
    runs: list[tuple[str, int]] = []
    for text, lang in zip(texts, langs, strict=True):
        words, at = text.split(), 0
        while at < len(words):
            n = int(random.integers(4, 41))
            runs.append((" ".join(words[at : at + n]), labels.index(lang)))
            at += n
    runs = [runs[i] for i in random.permutation(len(runs))]
    model = Model(labels, np.zeros((TABLE, len(labels)), dtype=np.float32), np.zeros((len(labels), len(labels))))
    pace, move_pace = np.full(model.weights.shape, 1e-2, dtype=np.float32), np.full(model.moves.shape, 1e-2)
    for _ in range(epochs):
        for first in range(0, len(runs), 400):
            part = runs[first : first + 400]
            grams, begins, entry, run = word_features([t for t, _ in part])
            n = len(begins) // CHAIN * CHAIN
            if not n:
                n = len(begins)
            if n < 2:
                continue
            truth = np.eye(len(labels))[np.array([y for _, y in part])[run[:n]]]
            in_chains = lambda a: a[:n].reshape(-1, min(n, CHAIN), len(labels)).swapaxes(0, 1)
            scores, chained = in_chains(model.scores(grams, begins, entry).astype(float)), in_chains(truth)
            chance, expected = forward_backward(scores, np.ones(scores.shape[:2], bool), model.moves, count_moves=True)
            gap = (chained - chance).swapaxes(0, 1).reshape(truth.shape)
            move_gap = np.einsum("tbi,tbj->ij", chained[:-1], chained[1:]) - expected
            stop = begins[n] if n < len(begins) else len(grams[0])
            per_char = np.repeat(gap, np.diff(np.append(begins[:n], stop)), axis=0)
            where = np.concatenate([*(g[:stop] for g in grams), entry[:n]])
            what = np.concatenate([per_char, per_char, per_char, gap])
            slope = np.stack([np.bincount(where, what[:, k], TABLE) for k in range(len(labels))], axis=1).astype(np.float32) / 8
            pace += slope**2
            model.weights += rate * slope / np.sqrt(pace)
            move_pace += move_gap**2
            model.moves += rate * move_gap / np.sqrt(move_pace)
    return model


def label_words(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The text of each word and its chance of being in each language, words in reading order."""
    grams, begins, entry, text = word_features(texts)
    if not len(begins):
        return text, np.zeros((0, len(model.labels)))
    place = np.arange(len(text)) - np.searchsorted(text, text)
    heads = np.flatnonzero(place % CHAIN == 0)
    chain = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(text))))
    spot = (place % CHAIN, chain)
    scores, real = np.zeros((CHAIN, len(heads), len(model.labels)), np.float32), np.zeros((CHAIN, len(heads)), bool)
    scores[spot], real[spot] = model.scores(grams, begins, entry), True
    chance, _ = forward_backward(scores, real, model.moves)
    return text, chance[spot]


def fit_languages(labelled: DataFrame, chars_per_language: int = 1_000_000) -> Model | None:
    """A model from a hashed sample of ``labelled`` (``doc_id``, ``text``, ``lang``), or None if nothing is labelled.

    Whole texts are sampled, about ``chars_per_language`` characters of each
    language, so what reaches the driver depends on the number of languages
    and not on the size of the corpus.
    """
    known = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.sum(F.length("text")).alias("n")).collect() if r["n"]}
    if not sizes:
        return None
    part = F.lit(0.0)
    for lang, n in sizes.items():
        part = F.when(F.col("lang") == lang, min(1.0, chars_per_language / n)).otherwise(part)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < part * (1 << 20)).select("doc_id", "text", "lang").toPandas()
    drawn = drawn.sort_values(["doc_id", "text", "lang"])
    return train(drawn["text"].tolist(), drawn["lang"].tolist()) if len(drawn) else None


def predict_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``n_words`` for each row of ``docs``, from its whole text alone.

    The language with the highest mean chance over the words wins and that mean
    is the score; ``shares`` gives the words labelled with each language, which
    tells a mixed text. Texts that are null or have no letter get ``und`` and 0,
    and so does every text when there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model and (model.labels, model.weights, model.moves))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitted = shared.value and Model(*shared.value)
        for batch in batches:
            texts = batch["text"].fillna("")
            size = texts.str.len().cumsum() // CHUNK_CHARS
            for _, part in texts.groupby(size.to_numpy()):
                yield _judged(fitted, batch.loc[part.index, "doc_id"], part.tolist())

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(predict, "doc_id long, lang_pred string, score double, n_words long, shares map<string,double>")


def _judged(model: Model | None, ids: pd.Series, texts: list[str]) -> pd.DataFrame:
    out = pd.DataFrame({"doc_id": ids.to_numpy(), "lang_pred": UNKNOWN, "score": 0.0, "n_words": 0, "shares": [{} for _ in texts]})
    if model is None:
        return out
    text, chance = label_words(model, texts)
    words = np.bincount(text, minlength=len(texts))
    mean = np.stack([np.bincount(text, chance[:, k], len(texts)) for k in range(len(model.labels))], axis=1) / np.maximum(words, 1)[:, None]
    labelled = np.stack([np.bincount(text[chance.argmax(axis=1) == k], minlength=len(texts)) for k in range(len(model.labels))], axis=1)
    has = words > 0
    out["n_words"] = words
    out["lang_pred"] = np.where(has, np.array(model.labels, dtype=object)[mean.argmax(axis=1)], UNKNOWN)
    out["score"] = np.where(has, mean.max(axis=1).clip(0, 1), 0.0)
    out["shares"] = [{k: n / w for k, n in zip(model.labels, row, strict=True) if n} for row, w in zip(labelled.tolist(), words.tolist(), strict=True)]
    return out


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by hashed id, is held out from training."""
    docs = SourceTables(spark, source_dir).read("documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_words", "shares")
