"""Small made-up tables with odd rows, each operator against a plain Python version."""

import math
import os
import random
import time
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeshore.llm import html_text, language_model, mixing, near_dedup, nearest, packing, quality
from lakeshore.llm import revisits, tokenizing, toxicity, training_order
from lakeshore.llm.storage import stored
from lakeshore.llm.text import py_words
from lakeshore.llm.text import words as text_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, row string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["the", "of", "and", *("w%d" % i for i in range(400))]
    weights = [60, 30, 20, *([1] * 400)]
    plain = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(60, 300))) + "." for _ in range(60)]
    near = [plain[0] + " more", plain[0] + " other", plain[1]]
    odd = [None, "", " \n\t", "word", "a b a b a b a b", "### $$$ " * 80, "x y z " * 30_000]
    return plain + near + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators use themselves, NULL ids and a repeated row."""
    rows = [(i, t, "en" if i % 9 else None, f"s{i % 3}" if i % 8 else None, 1, "?", "?")
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_counts_and_verdict(docs, no_docs, texts):
    rows = {r.doc_id: r for r in quality.divergence_quality(docs).collect()}
    for i, text in enumerate(texts):
        words = py_words(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(words), len(repeated))
        assert rows[i].word_chars == sum(map(len, words))
        solid = "".join(words)
        assert rows[i].n_symbols == sum(c in "#*$%&|<>" for c in solid)
        filled = [line for line in (text or "").split("\n") if py_words(line)]
        assert rows[i].n_dup_lines == len(filled) - len(set(filled))
    # The long text of filler weighs no more than others.
    assert {i for i, r in rows.items() if r.kept} == set(range(63))
    assert quality.divergence_quality(no_docs).count() == 0


def test_one_long_text_changes_no_other_verdict(docs, spark):
    # Made-up words, more of them than in all other texts.
    long_text = " ".join(f"made{i}up" for i in range(60_000))
    more = docs.select("doc_id", "lang", "text").union(spark.createDataFrame(
        [(9999, "en", long_text)], "doc_id long, lang string, text string"))
    assert {r.doc_id for r in quality.divergence_quality(more).filter("kept").collect()} == set(range(63))


def test_quality_judges_documents_of_rare_languages(docs, texts, spark):
    # Made up: a mistyped language code with one text of symbols and one like all others.
    common = [(i, t, "en") for i, t in enumerate(texts[:60] * 40)]
    noise = " ".join("#%d$ *&|" % i for i in range(100))
    table = spark.createDataFrame([*common, (5000, noise, "e n"), (5001, texts[3], "e n")],
                                  "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in quality.divergence_quality(table).filter("doc_id >= 5000").collect()}
    assert not rows[5000].base_failed and not rows[5000].kept and rows[5001].kept


def test_common_words_equal_brute_force(docs, spark, monkeypatch):
    """Also where all words of a language weigh the same, so that no few groups hold its heaviest."""
    flat = " ".join(f"even{i}" for i in range(90))
    table = (docs.select("lang", "text").union(spark.createDataFrame(
        [("flat", flat), ("flat", flat), ("flat", None), ("flat", "too short")], "lang string, text string")))
    summed = []
    monkeypatch.setattr(quality, "stored", lambda df, name: summed.append(name) or stored(df, name))
    found = {r.ref_lang: r for r in quality.word_references(
        table.withColumn("w", text_words("text")), 50, 3, 10).collect()}
    assert summed.count("word_weights") == 2

    own = {}
    for lang, text in table.collect():
        words = py_words(text)
        for word in words if len(words) >= 50 else []:
            own.setdefault(lang, Counter())[word] += 2**26 // len(words)
    overall = sum(own.values(), Counter())
    every = overall.total()
    assert found.keys() == own.keys()

    def heaviest(weights):
        return sorted(weights, key=lambda word: (-weights[word], word))[:3]

    for lang, weights in own.items():
        leaning = {word: weights[word] + 10 * 2**26 * (overall[word] / every)
                   for word in {*heaviest(weights), *heaviest(overall)}}
        assert found[lang].ref_words == heaviest(leaning)
        top = [leaning[word] for word in heaviest(leaning)]
        assert found[lang].ref_counts == pytest.approx([*top, weights.total() + 10 * 2**26 - sum(top)])


def test_rare_words_are_not_summed_one_by_one(spark, monkeypatch):
    # Made up: twenty common words, and many that come once each.
    common = " ".join(f"common{i}" for i in range(20))
    table = spark.createDataFrame(
        [(i, "en", " ".join([common, *(f"made{i}x{k}" for k in range(400))])) for i in range(60)],
        "doc_id long, lang string, text string")
    rows = Counter()

    def counted(df, name):
        table = stored(df, name)
        rows[name] += table.count()
        return table

    monkeypatch.setattr(quality, "stored", counted)
    assert quality.divergence_quality(table).count() == 60
    assert 20 <= rows["word_weights"] < 1000


def test_mix_meets_its_targets(docs, no_docs):
    rows = mixing.mix_sources(docs).select("doc.source", "size", "source_size", "target", "taken").collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
    for r in rows:
        assert abs(taken[r.source] - r.target) <= 1 and r.target <= 3 * r.source_size
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(no_docs).count() == 0


@pytest.mark.parametrize("length, options", [(5, {}), (2, {"shingle_words": 2})])
def test_near_duplicates_equal_brute_force(docs, no_docs, texts, length, options):
    sets = {}
    for i, t in enumerate(texts):
        w = py_words(t, lower=True)
        sets[i] = {tuple(w[k:k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = near_dedup.near_duplicates(docs, **options).collect()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == root
    assert len(rows) == docs.count() and all(r.n_shingles == len(sets.get(r.doc_id, "1")) for r in rows)
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_documents_just_outside_a_large_group_are_not_compared_with_all_of_it(spark, monkeypatch):
    # Made up: copies of one text with few words changed, and copies with nearly too many changed.
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for changes in [2] * 150 + [7, 8, 9, 10] * 15:
        text = list(base)
        for k in rng.sample(range(150), changes):
            text[k] = f"x{rng.randrange(500)}"
        texts.append(text)
    sets = [set(zip(t, t[1:])) for t in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    compared = []
    confirmed = near_dedup._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = near_dedup.near_duplicates(table, shingle_words=2).collect()
    assert [r.component_id for r in sorted(rows, key=lambda r: r.doc_id)] == root
    assert 1 < len(set(root)) and sum(compared) < 10 * len(texts)


def test_pipeline_stages_tell_rows_without_or_with_equal_ids_apart(spark, texts):
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[2]), (None, texts[3]), (None, texts[0]), (7, texts[2])]
    table = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    judged = corpus_pipeline.drop_low_quality(spark, table, "")
    assert judged.columns == table.columns and judged.count() == 6
    left = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(1, texts[0]), (7, texts[2]), (0, texts[3])])


def test_packing_is_gapless_and_holds_every_token(docs, no_docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.pack_documents(docs, folder, 256).toPandas().sort_values(["sequence_id", "offset"])
    ahead = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (ahead == rows["offset"]).all() and (rows["offset"] + rows["length"]).max() <= 256
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = np.array([*tokenizer.encode(texts[66], add_special_tokens=False).ids, 0], "<u4")
    assert rows[rows.doc_id == 66].ids_crc32.tolist() == [crc32(ids.tobytes())]
    assert packing.pack_documents(no_docs, folder).count() == 0


def test_packing_fills_a_sequence_with_thousands_of_short_pieces():
    counts = {1: 3000, 2: 1500, 2000: 3}
    placed = Counter()
    patterns = packing.pack_lengths(counts, 2048)
    for pattern, times in patterns:
        assert sum(pattern) <= 2048
        placed.update({n: k * times for n, k in Counter(pattern).items()})
    assert placed == counts and sum(times for _, times in patterns) == 6


def test_training_order_is_a_permutation_and_reads_back(spark, docs, no_docs):
    assert sorted(training_order.permuted(np.arange(1000), 1000, 5)) == list(range(1000))
    folder = os.environ["TOKENIZER_DIR"]
    placed, where = training_order.write_training_order(docs, folder, length=64, shard_rows=1000)
    rows = placed.collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    records = list(training_order.read_shard(where, 0, 64))
    assert [len(r) for r in records] == [r.n_tokens for r in sorted(rows, key=lambda r: r.slot)[:1000]]
    assert list(training_order.read_shard(where, 0, 64, first=7)) == records[7:]
    assert training_order.write_training_order(no_docs, folder)[0].count() == 0


def test_ids_equal_those_of_the_full_tokenizer():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    full, fast = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), tokenizing.TextTokenizer(folder)
    for text in ("a b<|endoftext|> c", "x" + " " * 1_000_000 + "y", "\n" * 99_999 + " z", "It's 12\u00a0\u20ac.  \n ", ""):
        assert fast.ids(text).tolist() == full.encode(text, add_special_tokens=False).ids
    assert fast.ids(None).tolist() == []


def test_language_scores_sum_to_one_after_any_context(spark, docs, no_docs, texts):
    rows = {r.doc_id: r for r in language_model.score_language(docs, docs).collect()}
    counts = Counter(w for t in [*texts, texts[5], "no id"] for w in [*py_words(t, lower=True), "\n"])
    total, distinct = counts.total(), len(counts)
    for i in (0, 60, 63, 66):
        expected = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1)))
                       for w in [*py_words(texts[i], lower=True), "\n"])
        assert math.isclose(rows[i].base_score, expected, rel_tol=1e-9)
        assert rows[i].n_known == rows[i].n_tokens and rows[i].train_tokens == total
    assert len(rows) == len(texts) + 1

    train = spark.createDataFrame([("a b a c",), ("b a b",), ("a b c c",), ("",)], "text string")
    # A text's chance is its words' times its end's, so a context's words are compared by the
    # texts that begin with it and go on with each word, without what comes after.
    grams = language_model.context_weights(language_model.count_ngrams(train)).toPandas()
    columns = [grams[c].to_numpy() for c in ("key", "n", "follow", "shorter")]
    hashes = {w: spark.range(1).select(F.xxhash64(F.lit(w))).first()[0] for w in ("a", "b", "c", "new", " ")}
    for context in ("", "a", "b", "c", "new", "ab", "ba", "cc", "ca", "bb"):
        before = [hashes[w] for w in ([context] if context == "new" else context)]
        chances = [language_model.log_chances(np.array([*before, h, hashes[" "]]), *columns, 15, 4, 0.5)
                   [0][len(before)] for h in hashes.values()]
        assert math.isclose(sum(10 ** c for c in chances), 1, rel_tol=1e-9)
    assert language_model.score_language(no_docs, no_docs).count() == 0
    untrained = language_model.score_language(docs, no_docs).collect()
    assert len(untrained) == docs.count() and not any(r.n_known for r in untrained)


def test_language_model_holds_ngrams_of_rare_words(spark):
    # Each of 7,000 words stands in one pair only, so after its first word the second is likely.
    pairs = [f"left{i} right{i}" for i in range(7000)]
    train = spark.createDataFrame([(i, p) for i, p in enumerate(pairs * 3)], "doc_id long, text string")
    asked = spark.createDataFrame([(0, pairs[6999]), (1, "left6999 right6998")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_language(asked, train).collect()}
    assert score[0] > score[1] + 3


def test_language_model_stores_few_bytes_a_word(spark):
    rng = random.Random(5)
    train = spark.createDataFrame([(i, " ".join(f"w{int(rng.paretovariate(0.6)) % 20_000}" for _ in range(1000)))
                                   for i in range(200)], "doc_id long, text string").repartition(1)
    folder = spark.conf.get("spark.checkpoint.dir")

    def size():
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)

    before = size()
    assert language_model.score_language(train, train).count() == 200
    assert size() - before < 12 * 200_000


def test_language_model_sends_failure_weights_only_to_texts_outside_training(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, " ".join(f"w{int(rng.paretovariate(0.8)) % 5000}" for _ in range(500)))
                                  for i in range(200)], "doc_id long, text string").repartition(8, "doc_id")
    folder = spark.conf.get("spark.checkpoint.dir")

    def sent(outside):
        """Bytes of what was added up for the contexts, if some documents are not trained on."""
        before = set(os.listdir(folder))
        assert language_model.score_language(docs, F.col("doc_id") >= outside).count() == 200
        return sum(os.path.getsize(os.path.join(folder, d, f)) for d in set(os.listdir(folder)) - before
                   if d.startswith("ngram_contexts") for f in os.listdir(os.path.join(folder, d)))

    assert sent(0) < 2000 < 20_000 < sent(100)


def test_hashes_are_ranked_as_by_unique():
    near = np.arange(5000) % 70  # equal in all the bits that are sorted first
    for hashes in (near[:0], near, near[::-1] - 35, np.array([2**63 - 1, -2**63, 7, -1, 7]), near * 2**55):
        for found, expected in zip(language_model.ranked(hashes), np.unique(hashes, return_inverse=True), strict=True):
            assert found.tolist() == expected.tolist()


def test_language_model_takes_training_texts_by_condition(spark, docs):
    some = F.col("doc_id") % 3 == 0
    one, other = (sorted(map(tuple, language_model.score_language(docs, train).collect()), key=str)
                  for train in (some, docs.filter(some)))
    assert one == other


def test_shuffle_files_go_when_a_result_is_stored(spark):
    def files():
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {f for folder in folders for _, _, names in os.walk(folder) for f in names if f.endswith(".data")}

    before = files()
    assert stored(spark.range(100_000).repartition(4, "id"), "numbers").count() == 100_000
    until = time.time() + 20
    while len(files() - before) > 4 and time.time() < until:
        time.sleep(0.2)
    # The count has a shuffle of its own, of a few bytes for each file read.
    assert len(files() - before) <= 4


def test_signatures_of_many_sets_take_little_memory():
    sets = [np.arange(i, i + 20_000) * 7919 for i in range(100)]
    near_dedup.signatures(sets[:1])
    tracemalloc.start()
    found = near_dedup.signatures(sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8_000_000
    assert (found[7] == near_dedup.signatures([sets[7]])[0]).all()


def test_toxic_stems_are_found_with_their_offsets(docs):
    rng = random.Random(1)
    clean = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=80)) for _ in range(200)]
    toxic = [t + " zumptar" + rng.choice(["en", "ix", "ol"]) + " end" for t in clean[:60]]
    field = toxicity.fit_field(toxic + clean[60:], [1] * 60 + [0] * 140)
    unseen = "w1 w2 zumptarum w3"
    chance = field.token_chances([unseen, "w1 w2", ""])
    assert field.spans(unseen, chance[0])[0][:2] == (6, 15)
    assert field.document_score(chance[0]) > 0.5 > field.document_score(chance[1])
    assert toxicity.score_toxicity(docs, field).filter("toxic_score >= 0.5").count() == 0


def test_exact_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    v = rng.normal(size=(700, 8)).round(2)
    v[200:260] = v[0]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(700, None), (750, [None] * 8), (800, [math.nan] * 8)]
    out = nearest.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=200)
    got = {}
    for r in sorted(out.collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    q = np.floor(v * 256)
    for i in range(0, 700, 50):
        s = q @ q[i]
        best = [(int(j), int(s[j])) for j in np.lexsort((np.arange(700), -s)) if j != i][:5]
        assert got[i] == best
    assert len(got) == 14


def test_main_text_of_a_made_up_page():
    page = """<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use cookies on this site, all of them.</div>
      <article><h1>Head &amp; line</h1><p>First
      paragraph with some <b>bold</b> text in it.<p>Short.</p></article>
      <section id="comments"><p>I disagree with all of this, at length.</p></section><footer>f</footer>"""
    assert html_text.main_text(page) == "Head & line\n\nFirst paragraph with some bold text in it.\n\nShort."
    assert html_text.main_text(None) == html_text.main_text("<nav>x</nav>") == ""


def test_main_text_inside_wrappers_with_names_of_other_things():
    # Made-up pages.
    text = "A paragraph that is long enough to be what the page is about."
    rest = '<div class="nav"><a href=x>Home</a></div>%s<div id="comments"><article class="comment">No!</article></div>'
    for inner in (f"<article><p>{text}</p></article>", f"<main><p>{text}</p></main>", f"<div><p>{text}</p></div>"):
        for wrapper in ('<form id="aspnetForm">%s</form>', '<div class="content has-sidebar">%s</div>',
                        '<form><div class="page header-fixed">%s</div></form>'):
            assert html_text.main_text("<body>" + wrapper % (rest % inner) + "</body>") == text
    assert html_text.main_text(f"<article>{text}</article><form><p>{text * 3}</p></form>") == text


def test_names_in_an_article_are_its_own():
    # Made-up pages. Headings give their words to ids, which then look like those of menus.
    body = "A sentence of the article that is long enough to count."
    page = (f'<article><h2 id="related-work">Related work</h2><section id="notices-of-motion"><p>{body}</p></section>'
            f'<p id="share-of-votes">{body}</p><div class="share-buttons">Tell all your friends</div></article>')
    assert html_text.main_text(page) == f"Related work\n\n{body}\n\n{body}"


def test_deep_pages_take_linear_time():
    for start in ("<div>", '<div class="menu">', "<b>", "<article>"):
        begun = time.process_time()
        html_text.main_text(start * 50_000 + "text" + "</i></b>" * 50_000)
        assert time.process_time() - begun < 10


def test_revisits_take_the_latest_earlier_response(spark):
    day = "2024-01-0%d 10:00:00"
    rows = [(1, "http://www.A.com/p?utm_source=x#top", day % 1, "response", {"ETag": '"a"', "Content-Type": "t"}),
            (2, "https://a.com/p/", day % 3, "response", {"ETag": '"b"', "Age": "1"}),
            (3, "https://a.com/p", day % 2, "revisit", {"etag": 'W/"a"', "Content-Type": "u", "Age": "9"}),
            (4, "https://a.com/p", day % 3, "revisit", {"etag": '"a"'}),
            (5, "https://a.com/p", day % 4, "revisit", {"etag": '"c"'}),
            (6, None, None, "revisit", None)] * 2
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at string, kind string, "
                                     "headers map<string,string>").withColumn("captured_at", F.to_timestamp("captured_at"))
    found = revisits.resolve_revisits(captures).collect()
    out = {r.record_id: r for r in found}
    assert len(found) == len(out) and revisits.resolve_revisits(captures.limit(0)).count() == 0
    assert {k: (r.response_id, r.status) for k, r in out.items()} == {
        3: (1, "resolved"), 4: (1, "resolved"), 5: (2, "changed"), 6: (None, "orphan")}
    assert out[3].headers == {"etag": 'W/"a"', "content-type": "t", "age": "9"}


def test_toxic_spans_lie_in_the_text_as_it_is():
    # Invented words stand for toxic ones. In lower case, the first word has more characters.
    field = toxicity.fit_field(["so zumpt it is %d" % i for i in range(30)] + ["so it is %d" % i for i in range(90)],
                               [1] * 30 + [0] * 90)
    text = "\u0130\u0130\u0130 a zumpt b"
    assert [text[a:b] for a, b, _ in field.spans(text, field.token_chances([text])[0])] == ["zumpt"]


def test_unrelated_documents_are_no_copies():
    docs = [["a", "b", *(f"{k}{i}" for i in range(9))] for k in "xyz"]
    kept, labels = toxicity._without_copies([*docs, docs[0] + ["more"], []], [0, 0, 0, 0, 1])
    assert kept == [*docs, []] and labels.tolist() == [False, False, False, True]
