"""The corpus operators against brute force on small documents, odd ones included.

All texts, credentials and personal data here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridlens.llm import decontaminate, exact, jaccard, language, lm, packing, pii, repeats, secrets, toxicity
from gridlens.llm.tables import sample

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
BLANK = r"[^\x20\x09-\x0D]+"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random prose with near copies, copies that differ in blanks, a shared passage, one very long text, and texts without words."""
    random.seed(3)
    words = ["".join(random.choices("abcdeéñ", k=random.randint(2, 7))) for _ in range(400)]
    made = {i: " ".join(random.choices(words, k=random.randint(30, 120))) for i in range(40)}
    passage = " ".join(random.choices(words, k=50))
    for i in range(40, 60):
        near = made[i % 4].split(" ")
        near[random.randrange(len(near))] = "changed"
        made[i] = " ".join(near)
    for i in range(60, 70):
        made[i] = f"{made[i - 50]}\n{passage}\t{made[i - 55]}"
    made |= {70: made[5].replace(" ", "  "), 71: made[5].upper(), 72: None, 73: "", 74: " \n", 75: "one two", 76: "One  two", 77: "x" * 5000, 78: " ".join(random.choices(words, k=9000)), 79: made[6], -3: made[6]}
    return made


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(key, text, "aa" if key % 2 else None, f"s{key % 3}", "a column whose name clashes") for key, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_keep_the_longest_then_the_smallest_id(documents, texts, nothing):
    content = {k: re.sub(r"[\x20\x09-\x0D]", "", t or "") for k, t in texts.items()}
    size = Counter(content.values())
    first = {c: min((-len(texts[k] or ""), k) for k in texts if content[k] == c)[1] for c in size}
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact.mark_copies(documents).collect()}
    assert found == {k: (first[c], size[c], first[c] == k, sha(c)) for k, c in content.items()}
    assert exact.drop_copies(documents).columns == documents.columns
    assert exact.mark_copies(nothing).count() == 0


def test_a_copy_with_a_null_id_comes_last(spark):
    rows = spark.createDataFrame([(None, "a b"), (7, "a b"), (None, "c")], "doc_id long, text string")
    assert sorted((r.keep_id or -1, r.kept) for r in exact.mark_copies(rows).collect()) == [(-1, True), (7, False), (7, True)]


def test_repeated_rows_leave_one(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "ab"), (None, "c"), (None, "c"), (2, "d"), (None, None), (None, "")], "doc_id long, text string")
    left = [(r.doc_id, r.text or "") for r in exact.drop_copies(rows).collect()]
    assert sorted(left, key=str) == [(1, "a b"), (2, "d"), (None, ""), (None, "c")]


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (2, 50)])
def test_near_copies_find_every_link(documents, texts, width, percent):
    def runs(text):
        words = re.findall(BLANK, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = {k: runs(t) for k, t in texts.items()}
    near = {a: {b for b in sets if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])} | {a} for a in sets}
    component = {}
    for start in sorted(sets):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in component:
                component[node] = start
                waiting += near[node]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_copies(documents, width, percent).collect()}
    assert found == {k: (len(sets[k]), component[k]) for k in sets}


def test_near_copies_of_nothing(nothing):
    assert jaccard.near_copies(nothing).count() == 0


def test_repeated_passages_go(documents, texts, nothing):
    words = {k: re.findall(BLANK, t or "") for k, t in texts.items()}
    times = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    wanted = {}
    for key, own in words.items():
        hit = {j for i in range(len(own) - 34) if times[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        wanted[key] = (len(own), len(hit), " ".join(w for i, w in enumerate(own) if i not in hit))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(documents).collect()} == wanted
    assert repeats.remove_repeats(nothing).count() == 0


def test_benchmark_passages_are_cut_out(spark, nothing):
    item = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (None, "¿?"), (4, item)], "item_id long, text string")
    rows = [(1, f"Clean words before it all. {item.upper()}! And clean words after, many more of them in fact."), (2, item), (3, None), (4, "a SHORT, item b c d e"), (5, "short other item")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for characters in (50_000_000, 60):  # in one block and in several
        found = {r.doc_id: (list(r._hits or b""), r._items) for r in decontaminate.find_passages(documents, benchmark, block_characters=characters).collect()}
        assert found[1] == ([0] * 5 + [1] * 11 + [0] * 10, ["1", "4"])
        assert found[3] == ([], []) and found[4] == ([0, 1, 1, 0, 0, 0, 0], ["2"]) and found[5] == ([0, 0, 0], [])
    left = {r.doc_id: r.text for r in decontaminate.remove_passages(documents, benchmark).collect()}
    assert left == {1: "Clean words before it all. ! And clean words after, many more of them in fact.", 3: None, 4: "a  b c d e", 5: "short other item"}
    assert decontaminate.remove_passages(nothing, benchmark).count() == 0


def test_packing_is_a_round_trip(documents, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents, path, capacity=256, bins_per_task=20).collect()
    length = {k: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for k, t in texts.items()}
    assert Counter({r.doc_id: 0 for r in rows}) + Counter({k: 0 for k in length}) == Counter() and {r.doc_id for r in rows} == set(length)
    sequences = {}
    for row in rows:
        assert row.start == 256 * row.piece and row.length == min(256, length[row.doc_id] - row.start)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(p[1] for p in places[:i]) for i in range(len(places))] and sum(p[1] for p in places) <= 256
    assert len(sequences) <= 1.05 * sum(length.values()) / 256 + 1
    assert packing.pack_documents(nothing, path).count() == 0


def test_secrets_are_judged_by_their_owners(spark, nothing):
    # Invented credentials.
    example, live = "EXAMPLEKEY12345", "Zq81xkPwl2Vb7mRt90aa"
    rows = [(i, f'é Token = "{example}" end', f"s{i}") for i in range(5)] + [(9, f"see {live} and password: abc123x, secret=token:abcdefgh", "s9"), (10, None, None)]
    found = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [(s.kind, s.start, s.end, s.live, s.owners) for s in found[0].spans] == [("assign", 2, 26, False, 5)]
    assert [(s.kind, s.value, s.live) for s in found[9].spans] == [("bare", live, True), ("assign", "abc123x", True)]
    assert found[10].spans == [] and len(found) == 7 and secrets.find_secrets(nothing).count() == 0


def test_a_key_copied_widely_by_one_owner_is_an_example(spark):
    # Invented credentials.
    copied, live = "Hq72mzLWp0Xc4nKd81bb", "Zq81xkPwl2Vb7mRt90aa"
    rows = [(i, f"use {copied} here" + (f" but {live}" if i < 2 else ""), "one") for i in range(6)] + [(9, f'token="{copied}"', "two")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), example_repositories=6).collect()
    spans = {r.doc_id: [(s.value, s.live, s.owners, s.repositories) for s in r.spans] for r in found}
    assert spans == {**{i: [(live, True, 1, 2)] for i in range(2)}, **{i: [] for i in range(2, 6)}, 9: [(copied, False, 2, 7)]}


def test_secrets_match_plain_search(spark):
    import re

    random.seed(11)
    pieces = ["token", "API_key", "passwd", '"', "'", " ", "=", ":", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "é", "😀", "\n", "x_", "/+", "secret"]
    texts = ["".join(random.choices(pieces, k=random.randint(1, 60))) for _ in range(400)]
    found = {r.doc_id: r.base for r in secrets.find_secrets(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")).collect()}
    for key, text in enumerate(texts):
        wanted = [(m.start(), rank, m.end()) for rank, (_, pattern, group, least) in enumerate(secrets.PATTERNS) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        assert [(s.start, s.rank, s.end) for s in found[key]] == sorted(wanted)


def test_personal_data(spark, nothing):
    # Invented addresses and numbers; 4111 1111 1111 1111 is the usual test card.
    text = "Mail a.b@c.example.com@x.de or call +49 (30) 123-4567 from 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111."
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1" * 3000 + "@")], "doc_id long, text string")
    found = {r.doc_id: r.found for r in pii.find_personal_data(rows, pii.fit_labelers(rows)).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[1] if s.kind != "number"] == [("email", "a.b@c.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567")]
    assert found[2] == found[3] == found[4] == []
    assert pii.find_personal_data(nothing, pii.fit_labelers(nothing)).count() == 0


def test_languages_of_held_out_texts(spark, nothing):
    random.seed(5)
    sounds = {"aa": ["the", "and", "ing", "ous"], "bb": ["sch", "ung", "ein", "ück"], "cc": ["ção", "não", "que", "lho"]}
    rows = [(i, " ".join("".join(random.choices(sounds[lang], k=2)) for _ in range(random.randint(5, 60))), lang) for i, lang in enumerate(list(sounds) * 40)]
    learned = spark.createDataFrame([r if r[0] % 4 else (r[0], r[1], None) for r in rows] + [(900, None, "aa")], "doc_id long, text string, lang string")
    odd = [(901, None, None), (902, "12 34 !", None), (903, "ж", None)]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows + odd, learned.schema), language.fit_languages(learned), reject_below=0).collect()}
    assert all(found[key].lang_pred == lang and 0 <= found[key].score <= 1 for key, _, lang in rows)
    assert [found[k].lang_pred == "und" for k in (901, 902, 903)] == [True, True, False]
    assert language.identify(learned, language.fit_languages(nothing)).where("lang_pred <> 'und'").count() == 0


def test_vectors_of_many_short_texts_stay_small(spark):
    """Ten thousand short texts are no more than a slice by their bytes, but their vectors would take hundreds of megabytes."""
    import tracemalloc

    import numpy as np
    import pyarrow as pa

    batch = pa.record_batch({"text": ["a few short words"] * 10_000})
    tracemalloc.start()
    counted = list(language._document_counts(iter([batch])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted[0]["documents"][0].as_py() == 10_000 and most < 40_000_000 and np.max(counted[0]["documents"].to_numpy()[1:]) >= 10_000


def test_languages_without_labels_are_rejected(spark):
    """Made-up languages over one alphabet, with some sounds in common."""
    random.seed(11)
    shared = ["an", "er", "in", "re"]
    sounds = {"aa": ["the", "and", "ing", "ous", *shared], "bb": ["sch", "ung", "ein", "eit", *shared], "cc": ["cao", "nos", "que", "lho", *shared]}
    rows = [(i, " ".join("".join(random.choices(sounds[lang], k=3)) for _ in range(random.randint(40, 200))), lang) for i, lang in enumerate(list(sounds) * 200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(texts.where("lang <> 'cc' and doc_id % 4 > 0"))
    found = Counter((r.lang, r.lang_pred) for r in language.identify(texts, model).collect())
    assert found["cc", "und"] >= 198 and found["aa", "aa"] >= 198 and found["bb", "bb"] >= 198


def test_toxicity_of_held_out_texts(spark, nothing):
    random.seed(6)
    words = [f"word{i}" for i in range(300)]
    rows = [(i, " ".join(random.choices(words, k=80) + (["vileword", "slurword"] * 2 if i % 3 == 0 else []))) for i in range(300)] + [(900, None), (901, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300) if i % 5] + [(None, 1), (1, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels)).collect()}
    held_out = [i for i in range(0, 300, 5)]
    assert sum((found[i].score >= 0.5) == (i % 3 == 0) for i in held_out) >= 0.95 * len(held_out)
    assert found[900].score == found[901].score < 0.5 and found[901].passages == []
    assert toxicity.score_toxicity(nothing, toxicity.fit_toxicity(nothing, labels)).count() == 0


def test_best_segments_match_all_pairs():
    import numpy as np

    random.seed(8)
    for _ in range(50):
        scores = np.array([random.choice([-2.0, -1.0, -0.5, 1.0, 1.5]) for _ in range(30)])
        best = max(scores[a:b].sum() for a in range(30) for b in range(a + 1, 31))
        found = toxicity.best_segments(scores)
        assert not found or max(s[0] for s in found) == pytest.approx(best)
        assert all(scores[a:b].sum() == pytest.approx(total) for total, a, b in found)


def test_segments_are_the_maximal_ones_and_take_linear_time():
    import time

    import numpy as np

    def split(scores: list[int], begin: int) -> list[tuple[int, int, int]]:
        """The best segment, then those to its left and right."""
        spans = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not spans or max(spans)[0] <= 0:
            return []
        total, _, a, b = max(spans, key=lambda s: (s[0], s[1]))
        return split(scores[:a], begin) + [(total, begin + a, begin + b)] + split(scores[b:], begin + b)

    random.seed(9)
    for _ in range(200):
        # Powers of two differ in every sum, so there are no ties.
        scores = [random.choice([-1, 1]) * 2**n for n in random.sample(range(14), 14)]
        assert toxicity.best_segments(np.array(scores, float)) == split(scores, 0)
    # Each score begins lower than all before: nothing can be joined, and every search would look at all segments.
    falling = np.tile([1.0, -2.0], 200_000)
    began = time.process_time()
    assert len(toxicity.best_segments(falling)) == 200_000 and time.process_time() - began < 20


def test_model_gradients_match_finite_differences():
    import numpy as np

    random_ = np.random.default_rng(1)
    model = lm.Recurrent()
    model.weights = {name: random_.normal(0, 0.3, w.shape) for name, w in model.weights.items()}
    inputs, targets = random_.integers(0, lm.END, (6, 3)), random_.integers(0, lm.END, (6, 3))
    state = np.zeros((lm.HIDDEN, 3))
    slopes, _, _ = model.gradients(inputs, targets, state)
    for name, place in (("state", (3, 5)), ("inputs", (int(inputs[1, 1]), 2 * lm.HIDDEN + 3)), ("classes", (4, 7)), ("words", (int(targets[0, 0]) % lm.WORD_CLASSES, 2, 3))):
        changed = []
        for step in (1e-3, -1e-3):
            model.weights[name][place] += step
            changed.append(model.gradients(inputs, targets, state)[2])
            model.weights[name][place] -= step
        assert slopes[name][place] == pytest.approx((changed[0] - changed[1]) / 2e-3, rel=0.05, abs=1e-4)


def test_likelihoods_beat_word_counts(spark, documents, nothing):
    rows = [(i, " ".join(["red green blue", "eins zwei drei"][i % 2] for _ in range(20))) for i in range(200)] + [(900, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in lm.score_documents(texts, texts.where("doc_id % 10 <> 0")).collect()}
    assert all(found[i].score > found[i].base_score for i in range(0, 200, 10)) and found[900].n_tokens == 1
    assert lm.score_documents(nothing, nothing).count() == 0 and lm.score_documents(texts, nothing).count() == 201


def test_word_counts_match_plain_counting(spark, documents, texts):
    from math import log10

    words = {k: re.findall(BLANK, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for k, t in texts.items()}
    times = Counter(w for k, own in words.items() if k % 10 for w in own)
    total, distinct = sum(times.values()), len(times)
    found = {r.doc_id: r for r in lm.score_documents(documents, documents.where("doc_id % 10 <> 0")).collect()}
    assert found.keys() == words.keys()
    for key, own in words.items():
        row = found[key]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(times[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(log10((times[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own))


def test_word_order_is_learned_from_all_documents(spark):
    """The first few documents have none of the rarer texts, whose word order is still learned."""
    random.seed(12)
    common, rare = (lambda: random.choice(["red green blue", "one two three"])), (lambda: random.choice(["eins zwei drei vier", "rot blau grau gelb"]))
    rows = spark.range(3000).orderBy(F.xxhash64("id")).toPandas()["id"].tolist()
    texts = spark.createDataFrame([(key, " ".join((rare if place > 10 and place % 10 == 0 else common)() for _ in range(60))) for place, key in enumerate(rows)], "doc_id long, text string")
    found = lm.score_documents(texts, texts, sample=8).join(texts, "doc_id").where("text rlike 'eins|rot'").agg(F.avg("score"), F.avg("base_score")).first()
    assert found[0] > 0.6 * found[1]


def test_samples_take_the_lowest_hashes(spark):
    rows = spark.range(5000).selectExpr("id", "case when id % 10 = 0 then 'few' when id % 7 > 0 then 'many' end as label").unionByName(spark.createDataFrame([(1, "many")] * 3, "id long, label string"))
    hashes = [tuple(row) for row in rows.where("label is not null").select("label", F.xxhash64("id"), "id").collect()]
    for size in (1, 300, 501):
        wanted = [sorted(h for h in hashes if h[0] == label)[:size] for label in ("few", "many")]
        assert sorted(tuple(row) for row in sample(rows, "label", size).select("label", F.xxhash64("id"), "id").collect()) == wanted[0] + wanted[1]
    assert sample(rows.limit(0), "label", 5).count() == 0
