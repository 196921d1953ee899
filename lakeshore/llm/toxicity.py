"""Toxic spans by a linear-chain conditional random field.

The field has two states, clean and toxic. A token's features are the word and its first
three to six letters, so inflected and unseen forms of a toxic stem count too. Labels are
given by document; tokens are labelled from them by association: a token is toxic if it
stands in a toxic document and a feature of it is far commoner in toxic documents than in
clean ones. Forward-backward marginals then give each token's chance of being toxic, which
add up to a document's score and to the offsets of its toxic spans.

The model is fitted on the driver from a sample of bounded size. Scoring runs in Arrow
batches over all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"\w+")


def tokens_of(text: str) -> list[str]:
    """The tokens of a text in lower case. They are cut first: changing case can add characters,
    and with them tokens that the text does not have."""
    return _TOKEN.findall(text.lower()) if text.isascii() else [w.lower() for w in _TOKEN.findall(text)]

_AFFIXES = (3, 4, 5, 6)
#: Tokens that one vectorised pass over a chain takes; bounds memory, not results.
_CHUNK = 400_000


def features(word: str) -> list[str]:
    """The word and its stems; a stem ends in ``*`` and is shorter than the word."""
    return [word, *(word[:k] + "*" for k in _AFFIXES if len(word) > k)]


def _scan(steps: np.ndarray) -> np.ndarray:
    """``v[t] = steps[t] @ v[t-1]`` for 2x2 matrices, each ``v`` scaled to sum 1.

    The chain is cut into about ``sqrt(n)`` blocks. All blocks' products are worked out side
    by side, then the vectors at their borders, then those inside, again side by side.
    """
    n = len(steps)
    length = max(1, int(np.sqrt(n)))
    blocks = -(-n // length)
    padded = np.broadcast_to(np.eye(2), (blocks * length, 2, 2)).copy()
    padded[:n] = steps
    padded = padded.reshape(blocks, length, 2, 2)
    product = padded[:, 0].copy()
    for k in range(1, length):
        product = padded[:, k] @ product
        product /= product.sum(axis=(1, 2), keepdims=True)
    border = np.full((blocks, 2), 0.5)
    for b in range(1, blocks):
        v = product[b - 1] @ border[b - 1]
        border[b] = v / v.sum()
    out, v = np.empty((blocks, length, 2)), border
    for k in range(length):
        v = (padded[:, k] @ v[:, :, None])[:, :, 0]
        v /= v.sum(axis=1, keepdims=True)
        out[:, k] = v
    return out.reshape(-1, 2)[:n]


def marginals(emission: np.ndarray, first: np.ndarray, start: np.ndarray,
              move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of the toxic state for each token of a run of documents, and of each pair of
    states for it and the token before.

    ``emission`` holds the tokens' log odds, ``first`` marks each document's first token,
    ``start`` and ``move`` are the first state's and the transitions' factors.
    """
    e = np.clip(emission, -30, 30)
    factor = np.stack([np.exp(-e / 2), np.exp(e / 2)], axis=1)
    steps = np.where(first[:, None, None], start[None, :, None], move.T[None]) * factor[:, :, None]
    ahead = _scan(steps)
    behind = np.full((len(e), 2), 0.5)
    if len(e) > 1:
        behind[:-1] = _scan(steps[:0:-1].transpose(0, 2, 1))[::-1]
    both = ahead * behind
    before = np.vstack([[0.5, 0.5], ahead[:-1]])
    pairs = before[:, :, None] * steps.transpose(0, 2, 1) * behind[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(axis=1), pairs


class ToxicField:
    """A fitted field: feature weights, state factors and the document-level calibration."""

    def __init__(self, weights: dict[str, float], bias: float, start: np.ndarray,
                 move: np.ndarray, calibration: np.ndarray):
        self.weights, self.bias, self.start, self.move = weights, bias, start, move
        self.calibration = calibration
        self._known: dict[str, float] = {}

    def parts(self) -> tuple:
        """What another process needs to build an equal field."""
        return self.weights, self.bias, self.start, self.move, self.calibration

    def emission(self, word: str) -> float:
        value = self._known.get(word)
        if value is None:
            value = self.bias + sum(self.weights.get(f, 0.0) for f in features(word))
            if len(self._known) >= 1_000_000:  # a cache only
                self._known.clear()
            self._known[word] = value
        return value

    def token_chances(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, its tokens' chances of being toxic."""
        known, emission = self._known, self.emission
        out: list[np.ndarray] = []
        batch: list[list[float]] = []
        size = 0

        def flush() -> None:
            sizes = [len(x) for x in batch]
            if size:
                first = np.zeros(size, bool)
                first[np.cumsum([0, *sizes[:-1]])[np.array(sizes) > 0]] = True
                flat = np.fromiter((v for x in batch for v in x), float, size)
                p = marginals(flat, first, self.start, self.move)[0]
            else:
                p = np.empty(0)
            out.extend(np.split(p, np.cumsum(sizes)[:-1]))
            batch.clear()

        for text in texts:
            values = [known[w] if w in known else emission(w) for w in tokens_of(text)]
            batch.append(values)
            size += len(values)
            if size >= _CHUNK:
                flush()
                size = 0
        if batch:
            flush()
        return out

    def document_score(self, chances: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-_summary(chances) @ self.calibration)))

    def spans(self, text: str, chances: np.ndarray) -> list[tuple[int, int, float]]:
        """Runs of tokens that are likelier toxic than not: start, end, highest chance.
        Offsets count code points."""
        if not len(chances) or chances.max() <= 0.5:
            return []
        found: list[tuple[int, int, float]] = []
        follows = False
        for m, p in zip(_TOKEN.finditer(text), chances, strict=False):
            if p > 0.5:
                start, p = (found[-1][0], max(found[-1][2], p)) if follows else (m.start(), p)
                found[len(found) - follows:] = [(start, m.end(), float(p))]
            follows = p > 0.5
        return found


def _summary(chances: np.ndarray) -> np.ndarray:
    """What a document's score depends on: a constant, its likeliest token, and how many
    toxic tokens are expected."""
    if not len(chances):
        return np.array([1.0, 0.0, 0.0])
    return np.array([1.0, chances.max(), np.log1p(chances[chances > 0.01].sum())])


def _without_copies(docs: list[list[str]], toxic: list[int]) -> tuple[list[list[str]], np.ndarray]:
    """One document of each group of near copies, whose words would else look telling only
    because they recur. Copies mostly agree in the two words of lowest checksum; those that do
    are copies if they share more than half of their words."""
    kept: dict[tuple, list[set[str]]] = {}
    chosen = []
    for i, tokens in enumerate(docs):
        own = set(tokens)
        alike = kept.setdefault((toxic[i], *sorted({crc32(w.encode("utf-8", "replace")) for w in own})[:2]), [])
        if not any(2 * len(own & other) > len(own | other) or own == other for other in alike):
            alike.append(own)
            chosen.append(i)
    return [docs[i] for i in chosen], np.array([toxic[i] for i in chosen], bool)


def fit_field(texts: list[str], toxic: list[int], min_documents: int = 3,
              min_share: float = 0.03, min_ratio: float = 12.0, steps: int = 20) -> ToxicField:
    """Fit a field on documents labelled 1 (toxic) or 0.

    A feature is telling if it stands in ``min_documents`` toxic documents and in
    ``min_share`` of them, ``min_ratio`` times as often as in clean ones.
    """
    docs, labels = _without_copies([tokens_of(t) for t in texts], toxic)
    held: list[Counter] = [Counter(), Counter()]
    for tokens, y in zip(docs, labels, strict=True):
        held[int(y)].update({f for w in set(tokens) for f in features(w)})
    scale = (len(labels) - labels.sum() + 1) / (labels.sum() + 1)
    enough = max(min_documents, min_share * labels.sum())
    telling = {f for f, n in held[1].items()
               if n >= enough and n * scale >= min_ratio * (held[0][f] + 0.5)}
    # Features that no document in several shares can carry no weight worth keeping.
    names = {f: i for i, f in enumerate(
        f for f, n in (held[0] + held[1]).items() if n >= min_documents)}

    vocabulary = {w: i for i, w in enumerate({w for tokens in docs for w in tokens})}
    rows = [[names[f] for f in features(w) if f in names] for w in vocabulary]
    word_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature_of = np.array([i for r in rows for i in r], int)
    suspect = np.array([any(f in telling for f in features(w)) for w in vocabulary] or [False])

    sizes = np.array([len(t) for t in docs], int)
    flat = np.fromiter((vocabulary[w] for t in docs for w in t), int, int(sizes.sum()))
    first = np.zeros(len(flat), bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    y = suspect[flat] & np.repeat(labels, sizes) if len(flat) else np.zeros(0, bool)

    weights, bias, seen = np.zeros(len(names)), -4.0, np.full(len(names), 1e-3)
    start, move = np.ones(2), np.ones((2, 2))
    # Each word type's share of the gradient, scaled by how often its features were active.
    for _ in range(steps if len(flat) and y.any() else 0):
        by_word = np.bincount(word_of, weights[feature_of], len(rows)) + bias
        gradient, pair_error, bias_error = np.zeros(len(rows)), np.zeros((2, 2)), 0.0
        for a in range(0, len(flat), _CHUNK):
            part = slice(a, a + _CHUNK)
            w, f, truth = flat[part], first[part].copy(), y[part]
            f[0] = True
            p, pairs = marginals(by_word[w], f, start, move)
            gradient += np.bincount(w, truth - p, len(rows))
            bias_error += float((truth - p).sum())
            inside = ~f
            was = np.concatenate([[False], truth[:-1]])
            real = np.array([[(~was & ~truth & inside).sum(), (~was & truth & inside).sum()],
                             [(was & ~truth & inside).sum(), (was & truth & inside).sum()]])
            pair_error += real - pairs[inside].sum(axis=0)
        slope = np.bincount(feature_of, gradient[word_of], len(names)) - 0.05 * weights
        seen += slope ** 2
        weights += 1.0 * slope / np.sqrt(seen)
        bias += 0.5 * np.clip(bias_error / max(1, y.sum()), -1, 1)
        move *= np.exp(0.3 * np.clip(pair_error / (1 + np.array([[len(y), y.sum()], [y.sum()] * 2])),
                                     -1, 1))
    field = ToxicField({f: float(weights[i]) for f, i in names.items() if abs(weights[i]) > 1e-3},
                       float(bias), start, move, np.zeros(3))
    field.calibration = _logistic(np.array([_summary(c) for c in field.token_chances(texts)])
                                  .reshape(-1, 3), np.array(toxic, bool))
    return field


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-regularised logistic regression by Newton steps."""
    theta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(theta))
        theta = theta + np.linalg.solve(curve, x.T @ (y - p) - 0.1 * theta)
    return theta


def labelled_sample(docs: DataFrame, labels: DataFrame, max_documents: int = 3000,
                    max_characters: int = 6_000_000) -> tuple[list[str], list[int]]:
    """At most ``max_documents`` labelled documents of each class, chosen by a hash of the id,
    with half of ``max_characters`` for each class; a text that no longer fits is passed over.
    Rows without text or label are left out.

    Documents are chosen by id and length, so only the texts of the sample leave their tasks.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")) \
        .filter("toxic in (0, 1)").dropDuplicates(["doc_id"])
    pool = (docs.filter("length(text) > 0").select("doc_id", F.length("text").alias("size"))
            .join(labels, "doc_id").withColumn("order", F.xxhash64("doc_id", F.lit("sample"))))
    chosen: dict[int, int] = {}
    for label in (1, 0):
        room = max_characters // 2
        for row in pool.filter(F.col("toxic") == label).orderBy("order", "doc_id", "size").limit(max_documents).collect():
            if row.size <= room and row.doc_id not in chosen:
                room -= row.size
                chosen[row.doc_id] = label
    ids = docs.sparkSession.createDataFrame([(i,) for i in chosen], "doc_id long")
    texts = {row.doc_id: row.text for row in docs.filter("length(text) > 0").select("doc_id", "text")
             .join(F.broadcast(ids), "doc_id").collect()}  # at most two classes of max_documents
    return [texts[i] for i in chosen], list(chosen.values())


SCORES = "score double, spans array<struct<start: int, end: int, chance: double>>"


def score_toxicity(docs: DataFrame, field: ToxicField) -> DataFrame:
    """All columns of ``docs`` with ``toxic_score`` (0 to 1) and ``toxic_spans``.

    NULL and empty texts have no tokens; they get the score of a document without any sign
    of toxicity and no spans. Each row is scored for itself.
    """
    model = docs.sparkSession.sparkContext.broadcast(field.parts())  # bounded by the sample

    @F.pandas_udf(SCORES)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = ToxicField(*model.value)
        for batch in batches:
            texts = ["" if t is None else t for t in batch]
            chances = fitted.token_chances(texts)
            yield pd.DataFrame({
                "score": [fitted.document_score(c) for c in chances],
                "spans": [[{"start": a, "end": b, "chance": p} for a, b, p in
                           fitted.spans(t, c)] for t, c in zip(texts, chances, strict=True)]})

    return (docs.withColumn("toxic_result", score("text"))
            .withColumns({"toxic_score": F.col("toxic_result.score"),
                          "toxic_spans": F.col("toxic_result.spans")}).drop("toxic_result"))
