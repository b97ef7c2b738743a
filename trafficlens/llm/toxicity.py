"""Toxicity scores from a small convolutional text classifier trained in numpy.

A word is embedded as the sum of the hashed embeddings of the word and of its
first characters, so inflected forms of a known stem are recognised.  Filters
one, two and three words wide slide over the whole text, each keeps its largest
response, and a logistic layer turns those into a score.  Thresholds are set
for each language on labelled rows that the training leaves out.

Every labelled row counts.  Where there are many, they are dealt into parts of
a few thousand; each part trains a network from the same start, and the
networks are averaged, word by word weighted by how many texts had the word.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS, DIMENSIONS, WIDTHS, FILTERS = 1 << 17, 8, (1, 2, 3), 8
STEMS = (4, 5)
MAX_KNOWN_WORDS = 200_000
BLOCKS = 64  # in which embeddings are averaged


def word_buckets(word: bytes) -> tuple[int, ...]:
    """Embedding rows of one word: itself and its beginnings, without case and outer punctuation."""
    text = word.decode("utf-8", "replace").lower().strip(".,;:!?\"'()*$%&#|-")
    return tuple(zlib.crc32(part.encode()) % BUCKETS for part in (text, *[f"{text[:n]}-{n}" for n in STEMS]))


def document_buckets(text: str) -> np.ndarray:
    """Embedding rows of every word of a text, one line per word; an empty text has one empty word."""
    known: dict[bytes, tuple[int, ...]] = {}
    return np.array([known.get(w) or known.setdefault(w, word_buckets(w)) for w in text.encode().split() or [b""]], np.int32)


@dataclass
class TextClassifier:
    """Parameters of the network and the score thresholds by language ('' for all others)."""

    embeddings: np.ndarray
    filters: np.ndarray  # offset within all widths x dimension x filter
    weights: np.ndarray
    bias: float = 0.0
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] = field(default_factory=lambda: {"": 0.5})

    def responses(self, projected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter and the word where it begins."""
        n, at, best, places = len(projected), 0, [], []
        for width in WIDTHS:
            span = max(n - width + 1, 1)
            total = np.zeros((span, FILTERS), np.float32)
            for i in range(width):
                part = projected[i:i + span, at + i]
                total[:len(part)] += part
            top = total.argmax(0)
            best.append(total[top, np.arange(FILTERS)])
            places.append(top)
            at += width
        return np.concatenate(best), np.concatenate(places)

    def project(self, buckets: np.ndarray) -> np.ndarray:
        """Each word's contribution to each offset of each filter."""
        return np.einsum("nd,odf->nof", self.embeddings[buckets].sum(1), self.filters, optimize=True)

    def margin(self, projected: np.ndarray) -> float:
        return float(self.responses(projected)[0] @ self.weights + self.bias)

    def probability(self, margin: np.ndarray) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * np.asarray(margin, float) + b, -30, 30)))


def _initial_embeddings(texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Small random values; the first one leans towards the class in whose documents the row occurs."""
    seen = np.ones((2, BUCKETS), np.float32)
    for buckets, label in zip(texts, labels):
        seen[int(label), np.unique(buckets)] += 1
    share = seen / np.maximum(np.bincount(labels.astype(int), minlength=2)[:, None], 1)
    sure = (seen.sum(0) - 2) / (seen.sum(0) + 10)
    embeddings = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] += 0.3 * np.clip(np.log(share[1] / share[0]), -3, 3) * sure
    return embeddings


def train(texts: list[np.ndarray], labels: np.ndarray, languages: list[str]) -> TextClassifier:
    """Fit the network on four fifths of the rows and its scale and thresholds on the rest."""
    labels = np.asarray(labels, np.float32)
    held = np.arange(len(texts)) % 5 == 4
    model = fit_network([texts[i] for i in np.flatnonzero(~held)], labels[~held])
    margins = np.array([model.margin(model.project(texts[i])) for i in np.flatnonzero(held)])
    return calibrate(model, margins, labels[held], np.array(languages, object)[held], np.ones(len(margins)))


def fit_network(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 4, rate: float = 0.05, seed: int = 7) -> TextClassifier:
    """Fit the network's parameters on all given rows."""
    rng = np.random.default_rng(seed)
    model = TextClassifier(_initial_embeddings(texts, labels, rng),
                           rng.normal(0, 0.1, (sum(WIDTHS), DIMENSIONS, FILTERS)).astype(np.float32),
                           np.full(len(WIDTHS) * FILTERS, 0.2, np.float32), -1.0)
    model.filters[:, 0] += 0.5
    starts = np.repeat(np.cumsum([0, *WIDTHS[:-1]]), FILTERS)
    widths = np.repeat(WIDTHS, FILTERS)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in rng.permutation(len(texts)):
            words = texts[i]
            best, places = model.responses(model.project(words))
            margin = float(best @ model.weights + model.bias)
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i]
            if abs(error) < 0.01:
                continue
            slope = error * model.weights
            model.weights -= step * error * best
            model.bias -= step * error
            for offset in range(max(WIDTHS)):
                f = np.flatnonzero((widths > offset) & (places + offset < len(words)))
                rows, at, column = words[places[f] + offset], starts[f] + offset, f % FILTERS
                change = slope[f, None] * model.filters[at, :, column]
                model.filters[at, :, column] -= step * slope[f, None] * model.embeddings[rows].sum(1)
                np.subtract.at(model.embeddings, rows, step * change[:, None, :])
    return model


def calibrate(model: TextClassifier, margins: np.ndarray, labels: np.ndarray, languages: np.ndarray, counts: np.ndarray) -> TextClassifier:
    """``model`` with its scale and thresholds, from rows it was not fitted on; ``counts`` says how many rows each entry stands for."""
    model.scale = _fit_scale(margins, labels, counts)
    scores = model.probability(margins)
    model.thresholds = {"": _best_threshold(scores, labels, counts)}
    for language in {x for x in languages if x}:
        mine = languages == language
        if (labels * counts)[mine].sum() >= 20:
            model.thresholds[language] = _best_threshold(scores[mine], labels[mine], counts[mine])
    return model


def _fit_scale(margins: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make margins probabilities, by penalised Newton steps."""
    x, beta = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(25 if len(margins) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (counts * (p - labels)) + 0.1 * (beta - [1, 0])
        beta = beta - np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
    return (max(float(beta[0]), 0.05), float(beta[1]))


def _best_threshold(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    """The middle of the thresholds with the best F1, between 0.05 and 0.95."""
    grid = np.linspace(0.05, 0.95, 91)
    toxic = labels * counts
    f1 = np.array([2 * toxic[scores >= t].sum() / max(counts[scores >= t].sum() + toxic.sum(), 1) for t in grid])
    return float(np.median(grid[f1 >= f1.max() - 1e-9]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", lang_col: str = "lang", part_rows: int = 8_000, max_broadcast_labels: int = 500_000) -> TextClassifier:
    """Train on all labelled rows where ``usable``, a condition on ``labels``, holds.

    Rows without id or label are left out.  Without any labelled row every
    score is the same.  More than ``part_rows`` rows are trained in parts of
    about that size, which bounds a task's time and memory.
    """
    known = (labels.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")))
    n = known.count()
    rows = (docs.join(F.broadcast(known) if n <= max_broadcast_labels else known, F.col(id_col) == F.col("_id"))
            .select("_id", "_label", F.coalesce(F.col(lang_col), F.lit("")).alias("_lang"), F.col(text_col).alias("_text")))
    if n > part_rows:
        return _train_in_parts(rows, -(-n // part_rows))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(_train_on([r for b in batches for r in b.to_pylist()]))]})

    # In a task: the driver would keep the memory for the rest of the job.
    fitted = _with_words(rows).repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else _train_on([])


def _with_words(rows: DataFrame) -> DataFrame:
    @F.pandas_udf("binary")
    def buckets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: document_buckets(t or "").tobytes())

    return rows.withColumn("_words", buckets("_text")).drop("_text")


def _train_in_parts(rows: DataFrame, parts: int) -> TextClassifier:
    """The average of networks fitted on ``parts`` parts of four fifths of the rows, with scale and thresholds from all the others."""
    held = F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(5)) == 4

    def fit(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        texts, labels, _ = _in_order(part.to_dict("records"))
        model, seen = fit_network(texts, labels), np.full(BUCKETS, 1e-3, np.float32)
        for words in texts:
            seen[np.unique(words)] += 1
        others = np.concatenate([model.filters.ravel(), model.weights, [model.bias]]).astype(np.float32)
        blocks = [*zip(np.split(seen, BLOCKS), np.split(model.embeddings, BLOCKS)), (np.ones(len(others), np.float32), others)]
        return pd.DataFrame([(key[0], i, w.tobytes(), v.astype(np.float32).tobytes()) for i, (w, v) in enumerate(blocks)],
                            columns=["part", "block", "weights", "values"])

    def average(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        total = weight = 0.0
        for w, v in block.sort_values("part")[["weights", "values"]].itertuples(index=False):
            w = np.frombuffer(w, np.float32).astype(float)[:, None]
            total, weight = total + w * np.frombuffer(v, np.float32).reshape(len(w), -1), weight + w
        return pd.DataFrame({"block": [key[0]], "values": [(total / weight).astype(np.float32).tobytes()]})

    fitted = (_with_words(rows.where(~held)).withColumn("part", F.pmod(F.xxhash64("_id", F.lit(2)), F.lit(parts)))
              .groupBy("part").applyInPandas(fit, "part long, block int, weights binary, values binary")
              .groupBy("block").applyInPandas(average, "block int, values binary").collect())
    if not fitted:
        return _train_on([])
    *embeddings, others = [np.frombuffer(r["values"], np.float32) for r in sorted(fitted, key=lambda r: r["block"])]
    filters, weights, bias = np.split(others, [sum(WIDTHS) * DIMENSIONS * FILTERS, len(others) - 1])
    model = TextClassifier(np.concatenate(embeddings).reshape(BUCKETS, DIMENSIONS), filters.reshape(sum(WIDTHS), DIMENSIONS, FILTERS),
                           weights, float(bias[0]))
    # Counted by margins of two decimals, so what comes back doesn't grow with the rows.
    margin = F.round(F.log(F.col("_score") / (1 - F.col("_score"))), 2)
    found = score_toxicity(rows.where(held), model, "_text", "_score").groupBy(margin.alias("margin"), "_label", "_lang").count().collect()
    found.sort()
    columns = [np.array([r[i] for r in found], kind) for i, kind in enumerate((float, float, object, float))]
    return calibrate(model, *columns)


def _in_order(rows: list[dict]) -> tuple[list[np.ndarray], np.ndarray, list[str]]:
    """Words, labels and languages of rows in an order that doesn't depend on how they arrived."""
    rows.sort(key=lambda r: (zlib.crc32(str(r["_id"]).encode()), r["_id"]))
    texts = [np.frombuffer(r["_words"], np.int32).reshape(-1, 1 + len(STEMS)) for r in rows]
    return texts, np.array([r["_label"] for r in rows], np.float32), [r["_lang"] for r in rows]


def _train_on(rows: list[dict]) -> TextClassifier:
    return train(*_in_order(rows))


def score_toxicity(docs: DataFrame, model: TextClassifier, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the toxicity score of each whole text, from 0 to 1.

    Null and empty texts get the score of a text without known words.  A column
    named ``score_col`` is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        network = shared.value
        known: dict[bytes, int] = {}
        table = np.zeros((MAX_KNOWN_WORDS, sum(WIDTHS), FILTERS), np.float32)
        for texts in batches:
            margins = []
            for text in texts:
                words = (text or "").encode().split() or [b""]
                new = list(set(words).difference(known))
                if len(known) + len(new) > MAX_KNOWN_WORDS:
                    known.clear()
                    new = list(set(words))
                if len(new) > len(table):
                    margins.append(network.margin(network.project(document_buckets(text))))
                    continue
                if new:
                    table[len(known):len(known) + len(new)] = network.project(np.array([word_buckets(w) for w in new]))
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                margins.append(network.margin(table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]))
            yield pd.Series(network.probability(np.array(margins)))

    return docs.withColumn(score_col, score(F.col(text_col)))


def is_toxic(model: TextClassifier, score: Column, lang: Column) -> Column:
    """Whether a score reaches the threshold of its language."""
    limits = F.create_map(*[F.lit(x) for pair in model.thresholds.items() for x in pair])
    return score >= F.coalesce(limits[F.coalesce(lang, F.lit(""))], F.lit(model.thresholds[""]))
