"""Scoring texts with a backoff n-gram model run as a weighted automaton.

The model holds every word, 2-gram and 3-gram of the training texts. The automaton's states are
contexts. A state has an arc for each word seen after its context and a failure arc, weighted so
that probabilities add up to one, to the next shorter context. One pass over a text from left to
right follows the arcs and adds up log-probabilities.

Texts are kept in blocks, which hold their n-grams in the smallest form. Each block sends its
different n-grams, sorted and packed, to where the n-grams of one range of hashes are added up, and
gets the sums back in the same order: first the counts, then what follows each context. Texts that
the model was trained on never take a failure arc, as it holds all of their n-grams. So what follows a
context is added up only where other texts hold it too, and sent to these alone.

Words and n-grams are known by 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.storage import stored
from lakeshore.llm.text import ascii_lower, words

#: Taken off each count of a 2-gram or 3-gram, for the words not seen after its context.
DISCOUNT = 0.75
#: Words, on average, whose n-grams are added up together; bounds memory, not results.
_PART_WORDS = 1_000_000
#: N-grams are counted in so many turns, so that only a part of them is in a shuffle at any time.
_TURNS = 2
#: Words of texts that are scored together. A longer text is a block of its own.
_BLOCK_WORDS = 800_000
#: What all texts of a block have in common.
_KIND = ("trained", "asked", "fails")


def _border() -> Column:
    """The hash that stands for the border between texts; no word has a space in it."""
    return F.xxhash64(F.lit(" "))


def word_hashes(text: str) -> Column:
    """The hashes of a text's words in lower case, and of its end."""
    return F.concat(F.transform(words(ascii_lower(F.col(text))), lambda w: F.xxhash64(w)),
                    F.array(_border()))


def joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hashes of n-grams from those of their first words and their last one."""
    mixed = before.view("uint64") * np.uint64(0x9E3779B97F4A7C15) + word.view("uint64")
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(32)).view("int64")


def ngram_hashes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of texts that end in a border: the hashes of the 2-gram and the 3-gram
    that end with it, and whether there is such a 3-gram. A text's first word has none."""
    last = np.concatenate([ids[-1:], ids[:-1]])
    pairs = joined(last, ids)
    return pairs, joined(np.concatenate([pairs[-1:], pairs[:-1]]), ids), last != ids[-1:]


def ranked(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes, sorted, and the place of each hash among them. As ``np.unique`` with its
    inverse, but faster: the first bits of hashes are sorted together with where they stand, which
    leaves few hashes to be put in order."""
    low = np.int64((1 << len(hashes).bit_length()) - 1)
    order = np.sort(hashes & ~low | np.arange(len(hashes))) & low
    flat = hashes[order]
    last = np.argsort(flat, kind="stable")
    order, flat = order[last], flat[last]
    new = np.append(True, flat[1:] != flat[:-1])[:len(flat)]
    place = np.empty(len(flat), "int64")
    place[order] = np.cumsum(new) - 1
    return flat[new], place


def packed(x: np.ndarray) -> bytes:
    """Numbers as bytes, sorted by their place in the number. Small numbers take few places, and
    what is alike in all of them compresses well."""
    x = np.ascontiguousarray(x).astype("<i8", copy=False).view("<u8")
    width = max(1, (int(x.max(initial=0)).bit_length() + 7) // 8)
    places = x.view("u1").reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([width]) + len(x).to_bytes(8) + pa.compress(places, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    width, n = data[0], int.from_bytes(data[1:9])
    places = pa.decompress(data[9:], width * n, "zstd") if n else b""
    out = np.zeros((n, 8), "u1")
    out[:, :width] = np.frombuffer(places, "u1").reshape(width, n).T
    return out.view("<i8").ravel()


def _blocks(texts: DataFrame) -> DataFrame:
    """The texts' hashes in rows of many texts each: the different ``words``, and for each word of
    the texts its ``place`` among them. A block's texts are all ``trained`` on or none of them, all or
    none are ``asked`` for, and the weights of failure arcs are needed for all or none (``fails``)."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        held: dict[tuple[bool, ...], list[tuple]] = {}
        sizes: Counter = Counter()

        def block(kind: tuple[bool, ...]) -> pa.RecordBatch:
            nonlocal number
            number += 1
            texts = held.pop(kind)
            word, place = ranked(np.concatenate([x[1] for x in texts]))
            # Places are small numbers for common words; words as frequent as each other stay sorted.
            order = np.argsort(-np.bincount(place), kind="stable")
            return pa.RecordBatch.from_pylist([{
                "block": number, **dict(zip(_KIND, kind, strict=True)), "size": sizes.pop(kind),
                "doc_ids": [x[0] for x in texts], "sizes": packed(np.array([len(x[1]) for x in texts])),
                "words": packed(np.diff(word[order], prepend=0)), "place": packed(np.argsort(order)[place])}],
                schema=schema)

        for batch in batches:
            ends = batch.column("ids").offsets.to_numpy()
            flat = batch.column("ids").values.to_numpy()
            for doc_id, *kind, a, b in zip(*(batch.column(c).to_pylist() for c in ("doc_id", *_KIND)),
                                           ends[:-1], ends[1:], strict=True):
                kind = tuple(kind)
                if kind in held and sizes[kind] + b - a > _BLOCK_WORDS:
                    yield block(kind)
                held.setdefault(kind, []).append((doc_id, flat[a:b].copy()))
                sizes[kind] += int(b - a)
        for kind in list(held):
            yield block(kind)

    schema = pa.schema([("block", pa.int64()), *((c, pa.bool_()) for c in _KIND), ("size", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), *((c, pa.binary()) for c in ("sizes", "words", "place"))])
    return texts.select("doc_id", *_KIND, word_hashes("text").alias("ids")).mapInArrow(
        gather, "block long, trained boolean, asked boolean, fails boolean, size long, doc_ids array<long>, "
                "sizes binary, words binary, place binary")


def _keys(ids: np.ndarray) -> np.ndarray:
    """The words, then the 2-grams, then the 3-grams of a block."""
    pairs, triples, inside = ngram_hashes(ids)
    return np.concatenate([ids, pairs, triples[inside]])


def _words(block: dict) -> np.ndarray:
    return np.cumsum(unpacked(block["words"]))


def _ids(block: dict) -> np.ndarray:
    return _words(block)[unpacked(block["place"])]


def _border_key(part: int, parts: int) -> np.int64:
    """The smallest key of a part."""
    return np.int64((part << 64) // parts - (1 << 63))


def _shares(block: dict, key: np.ndarray, a: np.ndarray, b: np.ndarray, parts: int) -> pa.RecordBatch:
    """A block's sorted keys with two numbers each, cut into ``parts`` equal ranges of all keys."""
    ends = [0, *np.searchsorted(key, [_border_key(i, parts) for i in range(1, parts)]).tolist(), len(key)]
    rows = [(i, x, y) for i, (x, y) in enumerate(pairwise(ends)) if x < y]
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _, _ in rows], pa.int32()),
         pa.array([block["block"]] * len(rows), pa.int64()),
         *(pa.array([block[c]] * len(rows), pa.bool_()) for c in _KIND),
         pa.array([packed(np.diff(key[x:y], prepend=0)) for _, x, y in rows], pa.binary()),
         *(pa.array([packed(v[x:y]) for _, x, y in rows], pa.binary()) for v in (a, b))],
        ["part", "block", *_KIND, "keys", "a", "b"])


_SHARES = "part int, block long, trained boolean, asked boolean, fails boolean, keys binary, a binary, b binary"


def _summed(shares: pa.Table) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """For the blocks' shares of one range of keys: where each ends; for each of their keys the sums of
    both numbers over all blocks, and a mark: 1 at one of the blocks that trained on it, and 2 more if
    several blocks hold it and one of them needs the weight of its failure arc."""
    keys = [np.cumsum(unpacked(x)) for x in shares.column("keys").to_pylist()]
    sizes = [len(k) for k in keys]
    flat = np.concatenate(keys)
    order = np.argsort(flat)
    flat = flat[order]
    starts = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    repeats = np.diff(starts, append=len(flat))
    sums = []
    for c in "ab":
        values = np.concatenate([unpacked(x) for x in shares.column(c).to_pylist()])
        out = np.empty(len(flat), "int64")
        out[order] = np.repeat(np.add.reduceat(values[order], starts), repeats)
        sums.append(out)
    trained, fails = (np.repeat(shares.column(c).to_numpy(), sizes)[order] for c in ("trained", "fails"))
    marked = np.maximum.reduceat(np.where(trained, order, -1), starts)
    mark = np.empty(len(flat), "int64")
    mark[order] = np.repeat(2 * (np.logical_or.reduceat(fails, starts) & (repeats > 1)), repeats)
    mark[marked[marked >= 0]] += 1
    return np.cumsum(sizes).tolist(), *sums, mark


def _answers(shares: pa.Table, ends: list[int], a: np.ndarray, b: np.ndarray, **more: list) -> pa.Table:
    cut = list(pairwise([0, *ends]))
    return pa.table({"block": shares.column("block"), "part": shares.column("part"), "asked": shares.column("asked"),
                     **{c: pa.array([packed(v[x:y]) for x, y in cut], pa.binary()) for c, v in (("a", a), ("b", b))},
                     **more})


class Counts(NamedTuple):
    """Texts in blocks, and how often each block's n-grams stand in the training texts: ``a`` is the
    count and ``b`` the mark of :func:`_summed`. The keys are cut into ``parts`` ranges."""

    blocks: DataFrame
    found: DataFrame
    parts: int


def _count(texts: DataFrame) -> Counts:
    blocks = stored(_blocks(texts), "text_blocks")
    parts = (blocks.agg(F.sum("size")).first()[0] or 0) // _PART_WORDS + 1

    def counted(turn: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        low, high = (_border_key(i * parts // _TURNS, parts) if i < _TURNS else None for i in (turn, turn + 1))

        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    block = batch.slice(i, 1).to_pylist()[0]
                    ids = _ids(block)
                    keys, words = (x[(x >= low) & (high is None or x < high)] for x in (_keys(ids), _words(block)))
                    key, n = np.unique(keys, return_counts=True)
                    word = np.zeros(len(key), "int64")
                    word[np.searchsorted(key, np.sort(words[words != ids[-1]]))] = 1  # the border is no word
                    yield _shares(block, key, n * block["trained"], word * block["trained"], parts)

        return count

    def total(shares: pa.Table) -> pa.Table:
        ends, n, word, mark = _summed(shares)
        new = [n[x:y][((mark & 1 > 0) & (word > 0))[x:y]] for x, y in pairwise([0, *ends])]
        return _answers(shares, ends, n, mark, words=[len(x) for x in new],
                        ones=[int((x == 1).sum()) for x in new], twos=[int((x == 2).sum()) for x in new])

    found = [stored(blocks.select("block", *_KIND, "words", "place").mapInArrow(counted(turn), _SHARES)
                    .groupBy("part").applyInArrow(total, "block long, part int, asked boolean, a binary, b binary, "
                                                         "words long, ones long, twos long"), "ngram_counts")
             for turn in range(_TURNS)]
    return Counts(blocks, reduce(DataFrame.unionByName, found), parts)


def count_ngrams(train: DataFrame) -> Counts:
    """Every n-gram up to 3 words of the texts."""
    return _count(train.select(F.lit(None).cast("long").alias("doc_id"), "text",
                               *(F.lit(True).alias(c) for c in _KIND)))


def _joined_answers(answers: pa.Table) -> list[np.ndarray]:
    """Numbers for all of a block's keys, from the ranges that they were cut into."""
    answers = answers.sort_by("part")
    return [np.concatenate([unpacked(x) for x in answers.column(c).to_pylist()]) for c in "ab"]


class Weights(NamedTuple):
    """The different n-grams of a block: the key, the count, whether this is the n-gram's marked block,
    and what its failure arc depends on: how many words ``follow`` it, and how often (``shorter``) these
    follow its suffix, all in all. ``word``, ``pair`` and ``triple`` are the rows of each word of the
    block and of the 2-gram and the 3-gram that end with it; -1 for no 3-gram."""

    key: np.ndarray
    n: np.ndarray
    mark: np.ndarray
    follow: np.ndarray
    shorter: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    triple: np.ndarray


def _own_weights(block: dict, found: pa.Table) -> tuple[Weights, np.ndarray]:
    """What a block knows from the counts ``found`` for it, and for which contexts what follows them is
    to be added up over several blocks."""
    n, mark = _joined_answers(found)
    ids = _ids(block)
    inside = np.roll(ids, 1) != ids[-1]
    key, row = ranked(_keys(ids))
    word, pair, rest = np.split(row, [len(ids), 2 * len(ids)])
    triple = np.full(len(ids), -1)
    triple[inside] = rest
    context, suffix = np.full(len(key), -1), np.zeros(len(key), "int64")
    context[pair], suffix[pair] = np.roll(word, 1), word
    context[rest], suffix[rest] = np.roll(pair, 1)[inside], pair[inside]
    own = (context >= 0) & (mark & 1 > 0)
    follow = np.bincount(context[own], minlength=len(key))
    shorter = np.bincount(context[own], n[suffix[own]], len(key)).astype("int64")
    # Only words and 2-grams are contexts.
    more = np.zeros(len(key), bool)
    more[word] = more[pair] = True
    more &= (n > 0) & (mark > 1)
    if not block["fails"]:
        more &= follow > 0
    return Weights(key, n, mark & 1 > 0, follow, shorter, word, pair, triple), more


def _weighted(counts: Counts, use: Callable[[dict, Weights], pa.Table], schema: str) -> DataFrame:
    """``use`` for each block that is asked for, with the weights of its n-grams. Unless the block
    ``fails``, what follows a context is that block's own part only."""
    blocks, parts = counts.blocks.drop("size"), counts.parts

    def followed(blocks: pa.Table, found: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        own, more = _own_weights(block, found)
        return pa.Table.from_batches([_shares(block, own.key[more], own.follow[more], own.shorter[more], parts)])

    def total(shares: pa.Table) -> pa.Table:
        ends, follow, shorter, _ = _summed(shares)
        return _answers(shares, ends, follow, shorter).filter(shares.column("fails"))

    def finish(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        weights, more = _own_weights(block, answers.filter(pc.field("counts")))
        if block["fails"] and more.any():
            weights.follow[more], weights.shorter[more] = _joined_answers(answers.filter(~pc.field("counts")))
        return use(block, weights)

    found = counts.found.select("block", "part", "asked", "a", "b")
    after = stored(blocks.drop("doc_ids", "sizes").groupBy("block").cogroup(found.groupBy("block"))
                   .applyInArrow(followed, _SHARES).groupBy("part").applyInArrow(total, found.schema), "ngram_contexts")
    answers = found.filter("asked").withColumn("counts", F.lit(True)).unionByName(
        after.withColumn("counts", F.lit(False)))
    return blocks.filter("asked").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)


def context_weights(counts: Counts) -> DataFrame:
    """The model as a table: ``key`` and ``n`` of every n-gram and what its failure arc depends on:
    how many words ``follow`` it, and how often (``shorter``) these follow its suffix, all in all."""

    def rows(block: dict, weights: Weights) -> pa.Table:
        return pa.table({c: getattr(weights, c)[weights.mark] for c in ("key", "n", "follow", "shorter")})

    return _weighted(counts, rows, "key long, n long, follow long, shorter long")


def log_chances(ids: np.ndarray, key: np.ndarray, n: np.ndarray, follow: np.ndarray, shorter: np.ndarray,
                total: int, distinct: int, discount: float) -> tuple[np.ndarray, np.ndarray]:
    """The log10 probability of each word after those before it, and the words' counts.

    ``key`` and the arrays after it are rows of :func:`context_weights`, at least those of the
    texts' own n-grams; ``total`` and ``distinct`` count the training words."""
    order = np.argsort(key)
    key, n, follow, shorter = (x[order] for x in (key, n, follow, shorter))

    def row(keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(key, keys)
        return np.where(np.append(key, 0)[at] == keys, at, -1) if len(key) else np.full(len(keys), -1)

    pairs, triples, inside = ngram_hashes(ids)
    return arc_chances(Weights(key, n, n > 0, follow, shorter, row(ids), row(pairs),
                               np.where(inside, row(triples), -1)), total, distinct, discount)


def arc_chances(weights: Weights, total: int, distinct: int, discount: float) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`log_chances`, for a block whose n-grams' rows are known."""
    # The last row, of zeros, stands for n-grams that are missing.
    n, follow, shorter = (np.append(x, 0) for x in (weights.n, weights.follow, weights.shorter))
    word, pair, triple = weights.word, weights.pair, weights.triple
    known, known_pair, known_triple = n[word], n[pair], n[triple]
    # What is known of the word and of the 2-gram before each word; a text's first word has no such 2-gram.
    last_n, last_follow, last_shorter = (np.roll(x, 1) for x in (known, follow[word], shorter[word]))
    inside = np.roll(word, 1) != word[-1]
    context_n, context_follow, context_shorter = (
        np.roll(x, 1) * inside for x in (known_pair, follow[pair], shorter[pair]))
    with np.errstate(divide="ignore", invalid="ignore"):
        one = np.where(known > 0, known - discount, discount * distinct) / max(1, total)
        left = 1 - (last_shorter - discount * last_follow) / max(1, total)
        failure = np.where(last_n > 0, DISCOUNT * last_follow / last_n / left, 1.0)
        two = np.where(known_pair > 0, (known_pair - DISCOUNT) / last_n, failure * one)
        left = 1 - (context_shorter - DISCOUNT * context_follow) / last_n
        failure = np.where(context_n > 0, DISCOUNT * context_follow / context_n / left, 1.0)
        three = np.where(known_triple > 0, (known_triple - DISCOUNT) / context_n, failure * two)
    return np.log10(three) if total else np.zeros(len(word)), known


def score_language(docs: DataFrame, train: DataFrame | Column) -> DataFrame:
    """Score every text of ``docs`` with a model of the texts of ``train``, or of those of ``docs``
    for which the condition ``train`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (unigrams with 0.5 added to each count) and
    ``score``, both log10 probabilities. All unseen words count as one unknown word. NULL and
    empty texts consist of their end. Repeated rows are scored each for itself. Without any
    training text every token is unknown.
    """
    among = isinstance(train, Column)
    trained = F.coalesce(train, F.lit(False)) if among else F.lit(False)
    texts = docs.select("doc_id", "text", trained.alias("trained"), F.lit(True).alias("asked"),
                        (~trained).alias("fails"))
    if not among:
        texts = texts.unionByName(train.select(
            F.lit(None).cast("long").alias("doc_id"), "text", F.lit(True).alias("trained"),
            F.lit(False).alias("asked"), F.lit(False).alias("fails")))
    counts = _count(texts)
    total = counts.blocks.filter("trained").agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    seen = counts.found.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("words", "ones", "twos"))).first()
    distinct = seen[0] + (total > 0)  # with the border
    discount = min(0.9, max(0.1, seen[1] / max(1, seen[1] + 2 * seen[2])))
    scale = total + 0.5 * (distinct + 1)

    def score(block: dict, weights: Weights) -> pa.Table:
        sizes = unpacked(block["sizes"])
        chances, known = arc_chances(weights, total, distinct, discount)
        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x, starts) for x in (
            (known > 0).astype("int64"), np.log10((known + 0.5) / scale), chances)]
        return pa.table([pa.array(block["doc_ids"], pa.int64()), pa.array(sizes), *map(pa.array, sums)],
                        ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = _weighted(counts, score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         "base_score", "score")
