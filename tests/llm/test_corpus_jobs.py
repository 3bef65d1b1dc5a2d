"""Each corpus job against a plain restatement of what it promises, on small invented texts."""

import hashlib
import itertools
import json
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from visitlake.llm import boilerplate, contamination, language, mixing, perplexity, repeats, rules, sharding, similarity, tokens
from visitlake.llm.scratch import Scratch
from visitlake.llm.words import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def invented_texts():
    """Made-up texts: random words, near and exact copies, shared passages, and odd ones."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abcdeiou") for _ in range(draw.randint(1, 8))) for _ in range(400)]
    text = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    base, passage = text(120), text(90)
    out = [text(draw.randint(1, 150)) for _ in range(60)]
    for _ in range(40):
        copy = base.split()
        for _ in range(draw.randint(0, 5)):
            copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
        out.append(" ".join(copy))
    out += [f"{text(20)}\n{passage}\n{text(20)}" for _ in range(6)] + [base, base.upper(), "x" * 1000, "one two three", "One  two\tthree"]
    return [*out, None, "", " \n\t ", "123 !!", "été Ünder naïve 日本語 " * 30]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(invented_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else "fr", [None, "a", "b"][i % 3], len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_equal_all_pairs(spark, docs, texts, empty):
    sets = {}
    for i, t in texts.items():
        w = words(t)
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity.link_components(docs, Scratch(spark, "test")).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert similarity.link_components(empty, Scratch(spark, "test")).count() == 0


def test_repeated_strings_equal_a_search_of_every_position(spark, docs, texts, empty):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[x : x + 400] for d in data.values() for x in range(len(d) - 399))
    want = {}
    for i, d in data.items():
        gone = {y for x in range(len(d) - 399) if seen[d[x : x + 400]] > 1 for y in range(x, x + 400)}
        want[i] = (len(gone), sum(y - 1 not in gone for y in gone), hashlib.sha256(bytes(b for y, b in enumerate(d) if y not in gone)).hexdigest())
    got = repeats.drop_repeats(docs, Scratch(spark, "test")).collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in got} == want
    assert repeats.drop_repeats(empty, Scratch(spark, "test")).count() == 0


def test_busy_anchors_give_the_same_repeats(spark, docs, monkeypatch):
    usual = sorted(map(tuple, repeats.drop_repeats(docs, Scratch(spark, "test")).collect()))
    monkeypatch.setattr(repeats, "BUSY", 1)
    assert sorted(map(tuple, repeats.drop_repeats(docs, Scratch(spark, "test")).collect())) == usual


def test_passages_of_busy_anchors_are_reported_in_parts():
    draw = random.Random(3)
    letters = lambda n: bytes(draw.choices(range(97, 123), k=n))
    passage = letters(500)
    # Each text has a byte of its own on both sides of the passage, so that nothing longer repeats.
    texts = [letters(450) + bytes([128 + k]) + passage + bytes([128 + k]) + letters(450) for k in range(40)]
    wanted = []
    for text in texts:
        runs = zip(*(x.tolist() for r in repeats.runs_of(np.frombuffer(text, np.uint8)) for x in r), strict=True)
        wanted.append([{"start": s, "n": n, "anchor": a % 2**62, "content": c % 2**62, "known": False, "busy": True} for s, n, a, c in runs])
    rows = pa.Table.from_batches(repeats.fetch_runs([pa.record_batch([pa.array(texts), pa.array(wanted)], ["text", "wanted"])])).sort_by("key")
    found = pa.Table.from_batches(repeats.compare_runs(iter(rows.to_batches(max_chunksize=100))))
    assert sum(found["after"].to_numpy() - found["first"].to_numpy()) == 40 * 101
    assert len(found) < 40 * 101 / 5


def test_token_counter_remembers_a_bounded_number_of_texts(monkeypatch):
    spec = tokens.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices("aeinrst", k=5)) + draw.choice(["", ",", "\n"]) for _ in range(20)) for _ in range(100)]
    usual = [tokens.counter(spec).steps(t) for t in texts]
    monkeypatch.setattr(tokens, "MEMORY", 300)
    small = tokens.PrefixCounter(json.loads(spec))
    for text, steps in zip(texts, usual, strict=True):
        assert small.steps(text) == steps
        assert len(small.known) + len(small.known_after_space) + len(small.parts_known) <= 300
        assert sum(map(len, small.followers.values())) <= 2 * 300


def test_token_counts_of_every_prefix():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = tokenizers.Tokenizer.from_file(path), tokens.counter(tokens.load(path))
    draw = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "'s", "'re", "é", "12", "!", "<|endoftext|>", "<|endof", "日本", " ", "aaa", "😀"]
    for _ in range(300):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 10)))
        want = [len(library.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))]
        assert own.prefixes(text) == want
        steps = own.steps(text)
        assert [tokens.count_within(steps, i) for i in range(len(text) + 1)] == [0, *want]
        assert tokens.longest_within(steps, 3) == max((i + 1 for i, n in enumerate(want) if n <= 3), default=0)


def test_stored_counts_answer_for_any_cut_and_budget(spark, docs, texts, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    stored = Scratch(spark, "test").save(tokens.store_prefixes(docs, tokens.load(path)), "prefixes")
    cut = stored.select("doc_id", tokens.tokens_within("steps", F.lit(50)).alias("n"), tokens.chars_within("steps", F.lit(7)).alias("chars"))
    for r in cut.collect():
        text = texts[r["doc_id"]] or ""
        assert r["n"] == count(text[:50]) and count(text[: r["chars"]]) <= 7
        assert r["chars"] == len(text) or count(text[: r["chars"] + 1]) > 7
    for r in tokens.count_tokens(stored, 100).collect():
        text = texts[r["doc_id"]] or ""
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), count(text), count(text) > 100)
    assert tokens.count_tokens(tokens.store_prefixes(empty, tokens.load(path))).count() == 0


def test_language_of_held_out_texts(spark, empty):
    draw = random.Random(2)
    speak = lambda lang: " ".join(draw.choice({"fr": ["leau", "été", "que", "dans"], "de": ["und", "schön", "nicht", "zur"]}[lang]) for _ in range(12))
    rows = [(i, speak(lang), lang, None, 0) for i in range(200) for lang in ("fr", "de")]
    model = language.train(spark.createDataFrame(rows, SCHEMA))
    assert all(model.predict(speak(lang))[0] == lang for lang in ("fr", "de") for _ in range(50))
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)
    assert language.train(empty).predict("text") == ("und", 0.0)


def test_word_scores_equal_their_formula(spark, docs, texts, empty):
    part = {i: [*words(t), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in part.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    work = Scratch(spark, "test")
    model, others = perplexity.learn(docs.where(~language.held_out(10)).select("text"), work)
    for r in perplexity.score_texts(docs, model, others, work).collect():
        ws = part[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws))
        assert r["score"] <= 0
    model, others = perplexity.learn(empty.select("text"), work)
    assert perplexity.score_texts(docs, model, others, work).count() == len(texts)


def test_words_are_found_at_their_places():
    rng = np.random.default_rng(1)
    spread = rng.integers(-(2**63), 2**63 - 1, 3000)
    for words in (spread[:0], spread[:1], spread, np.array([-(2**63), -1, 0, 1, 2, 3, 2**63 - 1])):
        words = np.unique(words)
        tokens = np.concatenate([words, words[:-1] + 1, spread, [-(2**63), 0, 5, 2**63 - 1]])
        place = {w: i for i, w in enumerate(words.tolist())}
        assert perplexity.finder(words)(tokens).tolist() == [place.get(t, -1) for t in tokens.tolist()]


def test_rare_words_have_classes_of_their_own(spark, monkeypatch):
    """Made-up words of two kinds take turns; their endings do not tell the kinds apart."""
    draw = random.Random(3)
    kinds = [[f"{kind}{i}xx" for i in range(600)] for kind in "pq"]
    speak = lambda order: " ".join(draw.choice(kinds[k]) for k in order)
    train = spark.createDataFrame([(speak([0, 1] * 10),) for _ in range(600)], "text string")
    rows = [(i, speak([0, 1] * 10 if i % 2 else [0] * 10 + [1] * 10)) for i in range(40)]
    tests = spark.createDataFrame(rows, "doc_id bigint, text string")

    def gain():
        work = Scratch(spark, "test")
        return {r["doc_id"]: r["score"] - r["base_score"] for r in perplexity.score_texts(tests, *perplexity.learn(train, work), work).collect()}

    monkeypatch.setattr(perplexity, "FIRST", 20)
    carried = gain()
    assert min(carried[i] for i in carried if i % 2) > max(carried[i] for i in carried if not i % 2) + 5
    monkeypatch.setattr(perplexity, "FREQUENT", 100)
    assert gain() == pytest.approx(carried)


def test_last_class_table_counts_each_pair_of_tokens_once(spark, monkeypatch):
    """Made-up words, of which most are not carried; some follow themselves."""
    draw = random.Random(5)
    texts = [None, "", "x1 x1 x1", "x1 x2 x2 x3", *(" ".join(f"w{min(draw.randrange(40), draw.randrange(40))}" for _ in range(draw.randrange(9))) for _ in range(200))]
    sequence = np.concatenate([[perplexity.END], *(perplexity.block_tokens(data, bounds)[0] for _, _, data, bounds in text_blocks(pa.array(texts)))])
    count, seen = perplexity.count_between, []

    def compare(stream, words, classes, beside, placed):
        table = count(stream, words, classes, beside, placed)
        of = {r["word"]: r["class"] for r in placed.collect()}
        expected = np.zeros_like(table)
        for pair in itertools.pairwise(sequence.tolist()):
            expected[of[pair[0]], of[pair[1]]] += 1
        seen.append((len(of) - len(words), np.array_equal(table, expected)))
        return table

    for name, value in (("count_between", compare), ("FREQUENT", 12), ("FIRST", 5), ("PASSES", 1)):
        monkeypatch.setattr(perplexity, name, value)
    perplexity.learn(spark.createDataFrame([(t,) for t in texts], "text string"), Scratch(spark, "test"))
    [(rare, same)] = seen
    assert rare > 20 and same


def test_exchange_ends_where_no_single_move_helps():
    steps = np.random.default_rng(4).integers(0, 9, (30, 30)).astype(float)
    likelihood = lambda of: perplexity.likelihood(np.eye(4)[of].T @ steps @ np.eye(4)[of])
    of = perplexity.exchange(steps, classes=4, passes=100)
    for u, b in itertools.product(range(29), range(1, 4)):
        assert likelihood(np.where(np.arange(30) == u, b, of)) <= likelihood(of) + 1e-6


def test_rules_measure_what_they_say(docs, texts, empty):
    ledger = rules.keep_ledger(docs)
    for r in ledger.collect():
        text = texts[r["doc_id"]] or ""
        w = WORD.findall(text)
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered))
        assert (r["n_lines"], r["n_dup_lines"]) == (len(lines), len(lines) - len(set(lines)))
    few = rules.ablation(ledger, "web-1").where("rule = 'too_few_words'").first()
    assert few["n_failed"] == sum(len(WORD.findall(t or "")) < 10 for t in texts.values()) >= few["n_only"]
    assert rules.keep_ledger(empty).count() == 0


def test_mix_meets_targets_without_repeating_too_often(spark, docs, texts, empty):
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    mixed, report = mixing.mix(sized, F.array("source"), F.col("size"), Scratch(spark, "test"))
    rows, targets = mixed.collect(), {r["source"]: r["target"] for r in report.collect()}
    assert len(rows) == len(texts) and max(len(r["taken_for"]) for r in rows) <= 3
    for source, target in targets.items():
        taken = sum(r["size"] * len(r["taken_for"]) for r in rows if r["source"] == source)
        assert abs(taken - target) <= 0.05 * target
    mixed, _ = mixing.mix(empty.withColumn("size", F.lit(0)), F.array("source"), F.col("size"), Scratch(spark, "test"))
    assert mixed.count() == 0


def test_flow_prefers_fresh_text():
    flow = mixing.route({"a": 100, "ab": 100}, {"a": ["a"], "ab": ["a", "b"]}, {"a": 100.0, "b": 100.0})
    assert flow["a", "a"] == pytest.approx(100) and flow["ab", "b"] == pytest.approx(100) and flow["ab", "a"] == pytest.approx(0)


def test_shards_are_even_and_stable():
    before, after = (sharding.fill_slots([f"s{i}" for i in range(n)], 10007) for n in (20, 21))
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    assert sum(a != b for a, b in zip(before, after, strict=True)) < 0.15 * 10007


def test_shards_with_clashing_columns(docs, texts):
    placed = sharding.place(docs.withColumns({"slot": F.lit(1), "shard": F.lit("old"), "doc_id": F.when(F.col("doc_id") > 5, F.col("doc_id"))}))
    assert placed.count() == len(texts) and placed.where("doc_id is null").select("shard").distinct().count() == 1


def test_benchmark_items_are_found_inside_texts(spark, docs, texts, empty):
    items = [(1, " ".join(texts[100].split()[25:45])), (2, "too short here"), (3, None), (None, texts[100]), (4, "words that no text of this table has in a row")]
    items = spark.createDataFrame(items, "item_id bigint, text string")
    shingles = lambda t: {tuple(w[i : i + 5]) for w in [words(t)] for i in range(len(w) - 4)}
    own = shingles(items.first()["text"])
    want = {i for i, t in texts.items() if 100 * len(own & shingles(t)) >= 80 * len(own)}
    for block in (1, 20_000):
        found = contamination.find_items(docs, items, block_items=block).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, 1) for i in want} and want
    assert contamination.find_items(docs, items.limit(0)).count() == contamination.find_items(empty, items).count() == 0


def test_items_of_all_sizes_are_found_and_only_their_rows_dropped(spark):
    draw = random.Random(6)
    text = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    passages = {n: text(n) for n in (5, 6, 9, 14, 40, 300)}
    worn = {n: " ".join("changed" if n > 30 and k == n // 2 else w for k, w in enumerate(p.split())) for n, p in passages.items()}
    rows = [(n, f"{text(50)} {p} {text(2000)}") for n, p in worn.items()] + [(5, text(30)), (None, passages[9]), (None, text(9)), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("row", F.lit(1))
    items = spark.createDataFrame(list(passages.items()), "item_id bigint, text string")
    found = contamination.find_items(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(n, n) for n in passages} | {(None, 9)}
    kept = contamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {tuple(r)[:2] for r in kept.collect()} == set(rows[-4:]) - {rows[-3]}


def test_site_lines_are_dropped_only_within_the_site(spark):
    page = lambda i, host: (i, f"https://{host}/{i}", f"<html><script>var a</script><nav>Menu</nav><p>Text <b>{i}</b></p></html>")
    pages = [page(i, "a.example") for i in range(6)] + [page(9, "b.example"), (10, None, "<p>Menu</p>"), (11, "https://a.example/x", None)]
    pages += [page(i, "small.example") for i in (12, 13)]
    pages = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r["page_id"]: r["text"] for r in boilerplate.drop_boilerplate(pages, Scratch(spark, "test")).collect()}
    assert got[0] == "Text 0" and got[9] == "Menu\nText 9" and got[10] == "Menu" and got[11] == ""
    assert (got[12], got[13]) == ("Text 12", "Text 13")
