"""Operators on small made-up corpora against brute force, exact round trips and held-out text."""

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmood.llm import chat, identifiers, interpolation, lookup, minhash, mixture, outliers, pieces, shards, suffixes, topk

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, key string"
ODD = [None, "", " \n\t", "one", "two words", "é ü 中文\n\n x", "a" * 3000, "ab " * 400]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(20, 120))) + "." for _ in range(60)]
    near = [t.replace(t.split()[5], "changed", 1) for t in base[:15]]
    passage = " ".join(words[:30])
    return [*ODD, *base, *near, *base[:5], *[f"{t}\n{passage}\n{t[::-1]}" for t in base[20:30]]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns named like those that operators make for themselves."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "web", i, 1, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_formatted_chat_reads_back_and_records_attachments(spark):
    # Made-up chat turns with control strings and text parts that would form one together.
    parts = [("text", "<", None, None), ("text", "|end|>", None, None), ("image", None, "a.png", 2), ("text", r"<\|end|> </s>", None, None)]
    rows = [(1, 1, "assistant", parts), (1, 0, None, []), (2, None, "user", None)]
    out = chat.format_conversations(spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, parts {chat.PART_TYPE}"))
    got = {r["conv_id"]: r for r in out.withColumn("read", chat.read_turns(out["formatted"])).collect()}
    assert [tuple(t) for t in got[1]["read"]] == [("", ""), ("assistant", r"<|end|><|image|><\|end|> </s>")]
    assert [tuple(a) for a in got[1]["attachments"]] == [(1, "image", "a.png", 512)] and got[1]["attachment_tokens"] == 512
    assert [tuple(t) for t in got[2]["read"]] == [("user", "")]


def test_interpolated_model_beats_single_words_on_held_out_text(spark):
    rng = random.Random(1)
    follow = {w: rng.sample("abcdefghij", 2) for w in "abcdefghij"}

    def text():
        w = ["a"]
        for _ in range(60):
            w.append(rng.choice(follow[w[-1]]))
        return " ".join(w)

    rows = [(i, text(), i % 3) for i in range(90)] + [(900, None, 0)]
    got = _by_id(interpolation.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, role int")))
    held = [got[i] for i, _, role in rows[:90] if role == 0]
    assert sum(r["score"] for r in held) > 0.6 * sum(r["base_score"] for r in held)
    assert got[900]["n_tokens"] == 1


def test_removed_passages_match_brute_force(docs, texts):
    seen, want = {}, {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - suffixes.PASSAGE + 1):
            if seen.setdefault(data[p : p + suffixes.PASSAGE], i) < i:
                gone[p : p + suffixes.PASSAGE] = True
        want[i] = (int(gone.sum()), bytes(np.frombuffer(data, dtype=np.uint8)[~gone]))
    got = _by_id(suffixes.remove_repeats(docs))
    assert {i: (r["n_removed"], bytes(r["kept"])) for i, r in got.items()} == want


def test_shards_hold_near_equal_bytes(docs, texts):
    rows = shards.shard_by_size(docs, 4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert shards.shard_by_size(docs.limit(0), 4).count() == 0


def test_contexts_of_known_identifiers_reveal_others(spark):
    # Made-up numbers: the last one fails the card checksum, but stands where cards do.
    def checked(number):
        total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(number)))
        return number + str(-total % 10)

    cards = [checked(str(453957876362000 + 7919 * i)) for i in range(20)]
    broken = cards[0][:-1] + str((int(cards[0][-1]) + 1) % 10)
    rows = [(i, f"text: card no {c} end") for i, c in enumerate([*cards, broken])] + [(50, None), (51, "plain words")]
    got = _by_id(identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [s["kind"] for s in got[20]["spans"]] == ["card"] and not got[20]["base"]
    assert not got[50]["spans"] and not got[51]["spans"]


def test_contexts_reveal_values_of_every_kind_that_miss_the_format(spark):
    # Made-up contact data: addresses and numbers of ranges that are reserved for examples.
    seeds = [t for i in range(40) for t in (f"please call +1 555 010 {1000 + i} today", f"send mail user{i}@example.com soon", f"the host 192.0.2.{i} answers")]
    unseen = {
        "please call (555) 010-1234 today": ("phone", "(555) 010-1234"),
        "please call 555-010-1234 now": ("phone", "555-010-1234"),
        "send mail jo at example.com soon": ("email", "jo at example.com"),
        "the host 2001:db8::7 answers": ("ip", "2001:db8::7"),
        "the host 192.0.2.x answers": ("ip", "192.0.2.x"),
    }
    other = ["we met jo at example.com yesterday", "part 555-010-9999 is sold out"]
    texts = [*unseen, *other, *seeds]
    got = _by_id(identifiers.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    found = [[(s["kind"], s["value"]) for s in got[i]["spans"]] for i in range(len(unseen) + len(other))]
    assert found == [[v] for v in unseen.values()] + [[], []]


def test_a_long_neighbouring_word_counts_whole_and_columns_keep_their_names(spark):
    # Made-up numbers after words that differ only in their first letters, far from the number.
    long = "verbindungsinformationsnummernverzeichnis"
    rows = [(i, f"a{long}{' ' * 30}+1 555 010 {1000 + i}") for i in range(20)] + [(50, f"a{long}{' ' * 30}555-010-9999"), (51, f"b{long}{' ' * 30}555-010-9998")]
    docs = spark.createDataFrame([(*r, "x", 7, "s", None) for r in rows], "doc_id bigint, text string, email string, more int, spans string, copies int")
    assert [len(_by_id(identifiers.find_identifiers(docs.select("doc_id", "text")))[i]["spans"]) for i in (50, 51)] == [1, 0]
    masked = identifiers.mask_identifiers(docs)
    assert masked.columns == docs.columns
    got = _by_id(masked)
    assert tuple(got[50]) == (50, f"a{long}{' ' * 30}<PHONE>", "x", 7, "s", None) and got[51]["text"] == rows[-1][1]
    placed = docs.selectExpr("*", "'en' AS lang", "'web' AS source").fillna(0)
    assert sorted(map(tuple, mixture.mix(placed, 1.0, 1).collect())) == sorted(map(tuple, placed.collect()))


def test_texts_passed_over_hold_no_identifiers(spark):
    # Made-up strings of the characters and words that identifiers consist of.
    rng = random.Random(9)
    bits = [*"0123456789" * 2, *".-:/[]()@+ xXaF_", " at ", "(AT)", " dot ", "[.]", "192.0.2.7", "4539 5787 ", "jo", ". ", " "]
    texts = spark.createDataFrame([("".join(rng.choices(bits, k=rng.randint(1, 25))),) for _ in range(20_000)], "text string")
    needed, loose = identifiers.NEEDED, identifiers.LOOSE
    searched = {
        identifiers.FORMATS["ip"]: needed["ip"],
        identifiers.CANDIDATE: needed["candidate"],
        loose["email"]: f"@|{needed['spelled_email']}",
        loose["ip"]: f"{needed['loose_ip']}|{needed['ip_v6']}",
        loose["number"]: needed["number"],
    }
    text = texts["text"]
    counts = [F.count_if(text.rlike(p) & with_part) for p, part in searched.items() for with_part in (text.rlike(part), ~text.rlike(part))]
    got = texts.select(*[c.alias(str(i)) for i, c in enumerate(counts)]).first()
    assert all(got[::2]) and not any(got[1::2])
    cards = F.filter(identifiers._matches(text, identifiers.FORMATS["card"]), lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", "")) >= 14)
    long = texts.where(F.size(cards) > 0)
    assert not long.isEmpty() and long.where(~text.rlike(needed["card"])).isEmpty()


def test_texts_are_searched_once_for_candidates(spark):
    found = spark.createDataFrame([(1, "x", [])], f"doc_id bigint, text string, base {identifiers.NAMED}")
    plan = identifiers._in_context(found)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(f"{identifiers.CANDIDATE}, 0)") == 1


def test_repeated_ids_share_discovered_identifiers_and_empty_texts_have_none(spark):
    # Made-up numbers of a range that is reserved for examples.
    rows = [(i, f"please call +1 555 010 {1000 + i} today") for i in range(20)]
    rows += [(50, "please call 555-010-1234 today"), (50, "please call 555-010-1234 today"), (50, None), (51, ""), (None, "please call 555-010-1234 today")]
    out = identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id bigint, text string")).where("doc_id is null or doc_id >= 50")
    got = sorted((r["doc_id"] or 0, r["text"] or "", [s["value"] for s in r["spans"]]) for r in out.collect())
    number, text = ["555-010-1234"], rows[20][1]
    assert got == [(0, text, []), (50, "", number), (50, text, number), (50, text, number), (51, "", [])]


def test_outliers_are_rejected_and_the_rest_kept(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 8)))
    rows = [(i, "A " + " ".join(word() for _ in range(80)), "en", "web") for i in range(150)]
    rows += [(500, " ".join(word() + "###" for _ in range(80)), "en", "web"), (501, None, None, None), (502, "again and again it " * 30, "en", "web")]
    got = _by_id(outliers.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")))
    assert {i for i, r in got.items() if not r["kept"]} == {500, 501, 502}
    assert not got[500]["base_failed"]


def test_small_groups_are_judged_by_their_language_or_the_corpus(spark):
    rng = random.Random(6)
    text = lambda mark: "A " + " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) + mark for _ in range(80))
    rows = [(i, text(""), "en", "web") for i in range(150)]
    rows += [(500, text("###"), "en", "rare"), (501, text(""), "en", "rare"), (502, text("###"), None, None), (503, text(""), None, None)]
    got = _by_id(outliers.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")))
    assert {i for i, r in got.items() if not r["kept"]} == {500, 502}


def test_pieces_match_the_models_own_encoder(docs, texts):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = SentencePieceProcessor(model_file=model)
    got = _by_id(pieces.encode_documents(docs, model))
    assert {i: r["pieces"] for i, r in got.items()} == {i: own.encode(t or "") for i, t in enumerate(texts)}
    assert all(r["restored"] for r in got.values())


def test_top_k_is_exact_with_ties(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 8)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6)]) for i in range(300)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in topk.top_k(vectors, vectors.where("vec_id < 20"), 5).collect()}
    for q in range(20):
        best = sorted((-int(np.dot(v, rows[q][1])), i) for i, v in rows if i != q)[:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in best]
    assert topk.top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_each_block_meets_its_queries_together(monkeypatch):
    rng = np.random.default_rng(4)
    group = np.repeat(np.arange(20), 30)
    rows = np.eye(20)[group] * 50 + rng.integers(0, 3, (600, 20))
    rows[::50] = 0
    ids = np.arange(600) // 2  # each id comes twice, with different vectors
    asked = rng.permutation(600)[:200]
    monkeypatch.setattr(topk, "BLOCK", 10)
    calls, keep = [], topk._keep_best
    monkeypatch.setattr(topk, "_keep_best", lambda *given: calls.append(1) or keep(*given))
    query_ids, near, scores = next(topk.search_slab(ids, rows, ids[asked], rows[asked], 4))
    want = []
    for q in asked:
        best = sorted((-float(s), int(i)) for s, i in zip(rows @ rows[q], ids, strict=True) if i != ids[q])[:4]
        want += [(int(ids[q]), i, -s) for s, i in best]
    assert list(zip(query_ids.tolist(), near.tolist(), scores.tolist(), strict=True)) == want
    assert len(calls) <= 2 * 60


@pytest.mark.parametrize("block", [minhash.BLOCK, 60])
def test_near_duplicate_groups_match_brute_force(docs, texts, block, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", block)

    def shingles(text):
        w = WORD.findall((text or "").lower())
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    got = _by_id(minhash.near_duplicates(docs, size=4))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_documents_that_share_only_one_band_are_linked():
    keys = lookup.pack_keys(np.arange(10, dtype=np.uint64))
    rows = pa.table({"band": [b"k", b"k"], "block": [0, 0], "asking": [0, 0], "doc_id": [1, 2], "component": [1, 2], "asks": [False, True]})
    sets = pa.table({"id": [1, 2], "n": [10, 10], "keys": [keys, keys]})
    assert [{r["a"], r["b"]} for r in minhash._link_blocks(80)(rows, sets).to_pylist()] == [{1, 2}]


def test_a_link_stays_though_its_sketches_look_too_different(spark):
    common = " ".join(f"8554w{k}" for k in range(8))  # words whose sketches agree far less often than the sets do
    rows = [(1, f"{common} 8554a"), (2, f"{common} 8554b")]
    got = _by_id(minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), size=1))
    assert got[2]["component_id"] == 1


def test_a_large_band_meets_in_blocks_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 100)
    part = [0] * 40 + list(range(40, 80))
    rows = [(b"k", i, p, 10) for i, p in enumerate(part)]
    met = minhash._meetings(spark.createDataFrame(rows, "band binary, doc_id bigint, component bigint, n int"), True).collect()
    blocks = {}
    for r in met:
        blocks.setdefault((r["block"], r["asking"]), []).append((r["doc_id"], r["asks"]))
    assert max(map(len, blocks.values())) < 40
    assert all(len({i for i, _ in b}) == len(b) for b in blocks.values())
    pairs = {frozenset((i, j)) for b in blocks.values() for i, asks in b if asks for j, _ in b if i != j}
    assert pairs >= {frozenset(p) for p in itertools.combinations(range(80), 2) if part[p[0]] != part[p[1]]}


def test_small_bands_meet_once_and_beside_those_of_the_same_documents(spark):
    rows = [(band, i, i, 10) for band in (b"j", b"k", b"l") for i in (1, 2, 3)]
    placed = spark.createDataFrame(rows, "band binary, doc_id bigint, component bigint, n int")
    first = minhash._meetings(placed, False).collect()
    assert sorted((r["band"], r["doc_id"]) for r in first) == [(band, i) for band, i, _, _ in rows]
    assert len({r["near"] for r in first}) == 1 and first[0]["near"] in (1, 2, 3)
    assert minhash._meetings(placed, True).isEmpty()


def test_shortage_goes_to_siblings_before_ancestors(spark):
    leaves = [("d", "en", "small", 10), ("d", "en", "large", 1000), ("d", "fr", "only", 1000)]
    got = mixture.budgets(spark.createDataFrame(leaves, "domain string, lang string, source string, tokens bigint"), 400.0, 1)
    assert {r["source"]: round(r["budget"]) for r in got.collect()} == {"small": 10, "large": 190, "only": 200}


def test_mixture_fills_its_budget(docs):
    plan = mixture.plan_mixture(docs, 2000.0, 3).collect()
    assert len(plan) == docs.count()
    assert 1000 < sum(r["tokens"] * r["copies"] for r in plan) <= 2000


def test_mixture_meets_unequal_target_weights(spark):
    # Each language has 300 notes and 300 articles; fr has too few articles for its share, so en and de get what is left.
    size = {"note": 40, "article": 1200}
    rows = [(lang, kind) for lang in ("en", "de", "fr") for kind in size for _ in range(10 if (lang, kind) == ("fr", "article") else 300)]
    docs = spark.createDataFrame([(i, "x" * size[kind], lang, "web") for i, (lang, kind) in enumerate(rows)], "doc_id bigint, text string, lang string, source string")
    total, got = 80_000, {}
    for r in mixture.plan_mixture(docs, total, 1, {"article": 19.0, "en": 2.0}).collect():
        got[r["domain"], r["lang"]] = got.get((r["domain"], r["lang"]), 0) + r["tokens"] * r["copies"]
    want = {("article", "fr"): 10 * 301}
    want |= {("article", "en"): (total * 0.95 - 3010) * 2 / 3, ("article", "de"): (total * 0.95 - 3010) / 3}
    want |= {("note", "en"): total * 0.05 / 2, ("note", "de"): total * 0.05 / 4, ("note", "fr"): total * 0.05 / 4}
    assert all(want[leaf] - 301 <= got[leaf] <= want[leaf] + 1 for leaf in want)
