"""Quality rules by distribution divergence.

A text in a language uses its characters and its commonest words in about the language's
own proportions. Menus, symbol noise, shouted text and repeated filler do not. Each
document's histograms of character classes and of common words are compared with those of
its language by Jensen-Shannon distance (0: equal, 1: nothing in common).

Everything here is DataFrame functions; a document's words never leave its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.text import let, words
from lakeshore.llm.storage import stored

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]+"
#: Letters without case or in lower case, which are most of any text.
_PLAIN_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
#: The other character classes: capitals, digits, punctuation. What is in none is the last.
_CLASSES = (r"[\p{Lu}\p{Lt}]+", r"\p{N}+", r"""[.,;:?'"()\-]+""")


def _length_without(text: str, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def _window_hashes(tokens: str) -> Column:
    """A hash for each 3-word window of an array; no window gives an empty array."""
    at = F.col(tokens)
    return F.transform(F.slice(at, 3, F.greatest(F.size(at), F.lit(1))),
                       lambda w, i: F.xxhash64(F.get(at, i), F.get(at, i + 1), w))


def _covered_by_repeats(hashes: str) -> Column:
    """How many words stand in a window whose hash the array holds twice or more."""
    by_hash = F.sort_array(F.transform(
        hashes, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    starts = let(by_hash, lambda s: F.filter(F.transform(s, lambda p, k: F.when(
        (p.h == F.get(s, k - 1).h) | (p.h == F.get(s, k + 1).h), p.i)),
        lambda i: i.isNotNull()))
    return F.aggregate(
        F.sort_array(starts),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc.n + F.least(F.lit(3), i - acc["last"])).alias("n"),
                                i.alias("last")),
        lambda acc: acc.n)


def text_counts(docs: DataFrame) -> DataFrame:
    """Adds to rows with ``text`` (not NULL) and its words ``w``: the counts that the rules
    use, and ``classes``, the numbers of plain letters, capitals, digits, punctuation and
    other characters."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    named = [F.length("rest") - _length_without("rest", c) for c in _CLASSES]
    return (
        docs.withColumns({"solid": F.regexp_replace("text", _SPACE, ""),
                          "lines": lines, "windows": _window_hashes("w")})
        .withColumn("rest", F.regexp_replace("solid", _PLAIN_LETTERS, ""))
        .withColumns({
            "n_words": F.size("w").cast("long"),
            "word_chars": F.length("solid").cast("long"),
            "n_symbols": (F.length("rest") - _length_without("rest", _SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                _covered_by_repeats("windows")).otherwise(0).cast("long"),
            "classes": F.array(F.length("solid") - F.length("rest"), *named,
                               F.length("rest") - sum(named[1:], named[0])).cast("array<long>"),
        }).drop("solid", "lines", "windows", "rest"))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms given as arrays of equal length; NULL if
    one of them is empty."""

    def total(xs: Column) -> Column:
        return F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    def shares(xs: Column) -> Column:
        return let(total(xs), lambda t: F.when(t > 0, F.transform(xs, lambda x: x / t)))

    return F.sqrt(F.greatest(F.lit(0.0), total(
        F.zip_with(shares(p), shares(q), lambda a, b: (part(a, b) + part(b, a)) / 2))))


#: What a document weighs in a reference, shared among its words or characters in whole units, so
#: that sums do not depend on their order.
_WEIGHT = 2**26
#: Words are weighed in so many groups, by their hash, before any are added up one by one.
_WORD_GROUPS = 2**14


def _leaning(own: Column, overall: Column, every: Column, documents: int) -> Column:
    """An own weight with ``documents`` average ones added."""
    return own + documents * _WEIGHT * (overall / every)


def _with_all(weights: DataFrame, key: str) -> DataFrame:
    """``weight`` by ``lang`` and ``key``, and with ``all`` = 1 that of all languages together."""
    return (weights.groupingSets([["lang", key], [key]], "lang", key)
            .agg(F.grouping("lang").alias("all"), F.sum("weight").alias("weight")))


def _heaviest(weights: DataFrame, n: int) -> DataFrame:
    """The ``n`` heaviest rows of each language and of all together, from those of :func:`_with_all`."""
    place = F.row_number().over(Window.partitionBy("all", "lang").orderBy(F.desc("weight")))
    return weights.withColumn("place", place).filter(F.col("place") <= n).drop("place")


def common_word_weights(found: DataFrame, groups: DataFrame, n_common: int) -> DataFrame:
    """``weight`` by ``lang`` and ``word`` for the ``n_common`` heaviest words of each language and of
    all languages, and for some others. A word that is in the result is there with all its languages.

    ``found`` has a row for each word of each text, ``groups`` the weights of the words' groups. A word
    weighs no more than its group, and most words are rare. So only the words of the heaviest groups
    are added up one by one, then those of any other group that might hold one of the heaviest words."""

    def by_word(chosen: DataFrame) -> DataFrame:
        return stored(found.join(F.broadcast(chosen), "group", "left_semi")
                      .groupBy("lang", "word").agg(F.sum("weight").alias("weight")), "word_weights")

    bounds = stored(_with_all(groups, "group"), "group_bounds")
    # Stored, because groups of equal weight may be taken either way when this is worked out again.
    first = stored(_heaviest(bounds, 2 * n_common).select("group").distinct(), "heavy_groups")
    weights = by_word(first)
    top = _heaviest(_with_all(weights, "word"), n_common)
    # Of equal weights, groups come before words: one of their words may be first by its letters.
    heavier_words = F.sum("is_word").over(
        Window.partitionBy("all", "lang").orderBy(F.desc("weight"), "is_word"))
    others = (bounds.join(first, "group", "left_anti").withColumn("is_word", F.lit(0))
              .unionByName(top.withColumn("is_word", F.lit(1)), allowMissingColumns=True)
              .withColumn("heavier_words", heavier_words)
              .filter((F.col("is_word") == 0) & (F.col("heavier_words") < n_common))
              .select("group").distinct())
    return weights if others.isEmpty() else weights.unionByName(by_word(others))


def word_references(docs: DataFrame, min_words: int, n_common: int, prior: int) -> DataFrame:
    """``ref_lang``, ``ref_words`` and ``ref_counts`` for each language of rows with ``lang`` and
    ``min_words`` words ``w`` or more: its commonest words, and their weights with that of all other
    words last.

    Candidates are the ``n_common`` heaviest words of the language and of all languages. Documents
    without a language form a group of their own."""
    share = F.floor(F.try_divide(F.lit(_WEIGHT), F.size("w")))
    # Short texts are left out where words are taken: a filter would split every text once more.
    found = (docs.select("lang", "w", F.greatest(F.lit(1), share).alias("weight"))
             .select("lang", F.explode(F.when(F.size("w") >= min_words, F.col("w"))).alias("word"), "weight")
             .withColumn("group", F.pmod(F.hash("word"), F.lit(_WORD_GROUPS))))
    groups = stored(found.groupBy("lang", "group").agg(F.sum("weight").alias("weight")), "word_groups")
    totals = groups.groupBy("lang").agg(F.sum("weight").alias("own_total"))
    every = groups.agg(F.sum("weight").alias("every"))
    weights = common_word_weights(found, groups, n_common).withColumnRenamed("weight", "own")
    overall = stored(weights.groupBy("word").agg(F.sum("own").alias("overall")), "overall_weights")

    by_weight = Window.partitionBy("lang").orderBy(F.desc("own"), "word")
    heavy = (weights.withColumn("rank", F.row_number().over(by_weight)).filter(F.col("rank") <= n_common)
             .select("lang", "word", "own"))
    heavy_overall = overall.orderBy(F.desc("overall"), "word").limit(n_common)
    # Weights of zero give every language a row for each overall word.
    candidates = (heavy.unionByName(weights.join(F.broadcast(heavy_overall), "word").select("lang", "word", "own"))
                  .unionByName(totals.select("lang", F.lit(0).cast("long").alias("own"))
                               .join(F.broadcast(heavy_overall.select("word"))))
                  .groupBy("lang", "word").agg(F.max("own").alias("own")))
    leaning = (candidates.join(overall, "word").join(F.broadcast(every))
               .withColumn("weight", _leaning(F.col("own"), F.col("overall"), F.col("every"), prior)))
    top = (leaning.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(
        F.struct((-F.col("weight")).alias("order"), "word", "weight"))), 1, n_common).alias("top")))
    others = F.col("own_total") + prior * _WEIGHT - F.aggregate("top.weight", F.lit(0.0), lambda a, x: a + x)
    return (top.join(totals.withColumnRenamed("lang", "ref_lang"), F.col("lang").eqNullSafe(F.col("ref_lang")))
            .select("ref_lang", F.col("top.word").alias("ref_words"),
                    F.concat("top.weight", F.array(F.greatest(F.lit(0.0), others))).alias("ref_counts")))


def class_references(counted: DataFrame, prior: int) -> DataFrame:
    """``class_lang`` and ``ref_classes``, the weights of the character classes, for each language."""
    n = F.aggregate("classes", F.lit(0).cast("long"), lambda a, x: a + x)
    sums = counted.groupBy("lang").agg(*[
        F.sum(F.floor(F.col("classes")[i] * _WEIGHT / n)).alias(f"c{i}") for i in range(5)])
    overall = sums.agg(*[F.sum(f"c{i}").alias(f"all{i}") for i in range(5)])
    every = sum((F.col(f"all{i}") for i in range(1, 5)), F.col("all0"))
    return sums.join(F.broadcast(overall)).select(F.col("lang").alias("class_lang"), F.array(*[
        _leaning(F.col(f"c{i}"), F.col(f"all{i}"), every, prior) for i in range(5)]).alias("ref_classes"))


def divergence_quality(docs: DataFrame, class_bound: float = 0.2, word_bound: float = 0.25,
                       short_text_allowance: float = 1.0, min_words: int = 50,
                       n_common: int = 12, prior: int = 10) -> DataFrame:
    """Judge every document; returns ``doc_id``, its counts, distances and verdict.

    ``base_failed`` is true for fewer than ``min_words`` words (too short for a histogram
    to mean much) or when more than half of the words stand in repeated 3-word windows.
    The others are kept if both distances from their language's reference are within
    bounds. Small samples stray further from any distribution, so both bounds widen by
    ``short_text_allowance / sqrt(n_words)``.

    Every document of ``min_words`` words or more weighs the same in its language's reference,
    however long it is. Each reference has ``prior`` average documents of all languages added: a
    common language hardly notices, a rare one or a mistyped code leans on them.

    NULL and empty texts have no words, so they fail. Repeated rows are judged each for
    itself; other columns are ignored. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")).withColumn("w", words("text"))
    references = stored(word_references(docs, min_words, n_common, prior), "common_words")
    hits = F.filter("w", lambda x: F.array_contains("ref_words", x))
    each = F.transform("ref_words", lambda c: F.size("hits") - F.size(F.array_remove("hits", c)))
    # Only the counts are stored: the reference for character classes is a sum over them.
    counted = stored(
        text_counts(docs).join(references, F.col("lang").eqNullSafe(F.col("ref_lang")), "left")
        .withColumn("hits", hits)
        .withColumn("word_counts", F.concat(each, F.array(F.size("w") - F.size("hits"))))
        .drop("text", "w", "hits", "ref_lang", "ref_words"), "text_counts")
    classes = stored(class_references(counted.filter(F.col("n_words") >= min_words), prior), "class_weights")
    allowance = F.lit(short_text_allowance) / F.sqrt(F.greatest("n_words", F.lit(1)))

    def near(distance: str, bound: float) -> Column:
        return F.coalesce(F.col(distance) <= bound + allowance, F.lit(True))

    return (
        counted.join(classes, F.col("lang").eqNullSafe(F.col("class_lang")), "left")
        .withColumns({
            "base_failed": (F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
            "class_distance": js_distance(F.col("classes"), F.col("ref_classes")),
            "word_distance": js_distance(F.col("word_counts"), F.col("ref_counts"))})
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                "n_repeat_words", "base_failed",
                (~F.col("base_failed") & near("class_distance", class_bound)
                 & near("word_distance", word_bound)).alias("kept"),
                "class_distance", "word_distance"))
