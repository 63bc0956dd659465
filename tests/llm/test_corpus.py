"""The corpus operators against brute force, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm.components import connected_components
from strata.llm.fingerprints import as_text, likeness, signature
from strata.llm.language_id import UNDETERMINED, identify_language, train_from
from strata.llm.line_dedup import remove_boilerplate
from strata.llm.main_text import main_text
from strata.llm.mixing import count_words, mix_sources, mixed_documents
from strata.llm.ngram_join import divide_skip, link_near_duplicates
from strata.llm.packing import pack_best_fit, tokenize_documents
from strata.llm.quality_model import describe, fit, score
from strata.llm.quality_rules import keep_good_documents, quality_verdicts
from strata.llm import secrets
from strata.llm.secrets import RECALL, find_secrets, train, train_on, windows

WORD = re.compile("[^\x20\x09-\x0d]+")
ENGLISH = "the of and to in is that for it was river stone market light paper garden window morning".split()
GERMAN = "der die und das nicht ist mit für auf eine Straße Fenster Garten Morgen Licht Papier Wasser".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "river stone market light paper garden window morning summer winter letter bridge harbour".split()


def prose(rng, n, words=ENGLISH):
    return " ".join(rng.choice(words) + ("." if i % 9 == 8 else "") for i in range(n))


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts, copies, near copies, and odd rows."""
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(20, 120), PROSE + [f"w{i}" for i in range(60)]) for _ in range(60)]
    texts += texts[:5] + [t + " added" for t in texts[5:12]] + [texts[12].upper()]
    texts += [None, "", " \n\t", "one", "ONE", "one two three four", "é x \x0b y", "a " * 3000, texts[0] + "\n" + texts[0]]
    sources = ["a", "b", "c", None]
    return [(i, t, "en" if i % 7 else None, sources[i % 4], len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    # ``measures`` and ``component`` clash with names that operators use.
    return spark.createDataFrame(rows, SCHEMA).withColumn("MEASURES", F.lit(1)).withColumn("component", F.lit("x"))


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, n) for n in range(101, 120)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{n: 100 for n in range(100, 120)}}


def test_divide_skip_counts_like_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        lists = [sorted(rng.sample(range(30), rng.randint(0, 25))) for _ in range(rng.randint(1, 12))]
        needed = rng.randint(1, 12)
        counts = Counter(x for one in lists for x in one)
        assert dict(divide_skip(lists, needed)) == {x: n for x, n in counts.items() if n >= needed}


def test_similarity_join_finds_every_link(documents, rows):
    def grams(text):
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {r[0]: grams(r[1]) for r in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_near_duplicates(documents).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}
    assert link_near_duplicates(documents.limit(0)).count() == 0


def test_mix_takes_each_sources_target(documents, rows):
    sized = documents.withColumn("size", count_words(F.col("text")))
    found = mix_sources(sized, "size").select("doc_id", "source", "size", "mix.*").collect()
    sizes = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    assert {r["doc_id"]: r["size"] for r in found} == sizes
    taken, of_source, targets = Counter(), Counter(), {}
    for r in found:
        taken[r["doc_id"]] += r["taken"]
        of_source[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    assert all(taken[i] <= 3 * sizes[i] for i in sizes)
    assert all(abs(of_source[s] - t) <= 1 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    # Sources weigh 5, 2, 1, 5; shares beyond three times a source's size go to the others.
    level = targets["b"] / 2
    size_of = {s: sum(sizes[r[0]] for r in rows if r[3] == s) for s in targets}
    assert targets == pytest.approx({s: min(3 * size_of[s], level * w) for s, w in zip(["a", "b", "c", None], [5, 2, 1, 5])})


def test_mixed_texts_are_cut_between_words(documents, rows):
    texts = {r[0]: r[1] for r in rows}
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert all(texts[r["doc_id"]].strip().startswith(r["text"].strip()) for r in mixed.collect())
    assert mixed_documents(documents.limit(0)).count() == 0


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(2)
    notice = "All rights reserved by nobody."
    texts = ["\n".join([prose(rng, 12), prose(rng, 12), notice]) for _ in range(40)]
    copied = "\n".join(prose(rng, 12) for _ in range(3))
    rows = [(i, t, "en", f"s{i % 12}", 0) for i, t in enumerate(texts + [copied] * 40 + [None, "", notice])]
    found = {r["doc_id"]: r for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["text"] == t.removesuffix("\n" + notice) and found[i]["removed_lines"] == 1 for i, t in enumerate(texts))
    assert all(found[i]["text"] == copied for i in range(40, 80))
    assert (found[80]["text"], found[81]["text"], found[82]["text"]) == (None, "", "")


def test_each_group_of_copies_counts_once(spark):
    rng = random.Random(12)
    notice = "All rights reserved by nobody."
    unlike = ["\n".join([prose(rng, 12), prose(rng, 12), notice]) for _ in range(60)]
    copied = [prose(rng, 12) for _ in range(3)]
    first, last = prose(rng, 27), prose(rng, 12)
    edited = ["\n".join([first, prose(rng, 12), last]) for _ in range(27)]
    base = [prose(rng, 4 + 3 * i) for i in range(12)]
    scattered = ["\n".join(x + f" {i}" * (len(x) > 150 or rng.random() < 0.1) for x in base) for i in range(60)]
    texts = unlike + ["\n".join([*copied, notice])] * 1000 + edited + scattered
    rows = [(i, t, "en", f"s{i % 20}", 0) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r["text"] for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: t.removesuffix("\n" + notice) for i, t in enumerate(texts)}


def test_footer_of_two_line_documents_goes(spark):
    rng = random.Random(13)
    footer = "All rights reserved by nobody."
    texts = [prose(rng, 12) for _ in range(40)]
    rows = [(i, f"{t}\n{footer}", "en", f"s{i % 12}", 0) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r["text"] for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == dict(enumerate(texts))


def test_rule_counts_match_brute_force(documents, rows):
    found = {r["doc_id"]: r for r in quality_verdicts(documents).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({i + k for i, w in enumerate(windows) if w in twice for k in range(8)})
        m = found[doc_id]["measures"]
        assert (m["n_words"], m["word_chars"], m["n_dup_lines"], m["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated,
        )
        assert found[doc_id]["base_failed"] == (len(words) < 20 or 100 * repeated > 30 * len(words))


def test_rules_drop_junk_and_keep_prose(spark):
    rng = random.Random(3)
    good = [prose(rng, 80) for _ in range(40)]
    junk = [" ".join(w + "###" for w in prose(rng, 80).split()) for _ in range(6)]
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(good + junk)]
    kept = {r["doc_id"] for r in keep_good_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == set(range(40))


def test_junk_of_small_and_bad_sources_goes(spark):
    rng = random.Random(15)
    junk = lambda: " ".join(w + "###" for w in prose(rng, 80).split())
    good = [(i, prose(rng, 80), "en", f"s{i % 4}", 0) for i in range(200)]
    bad = [(200 + i, junk(), "en", f"alone{i}" if i < 5 else "spam", 0) for i in range(45)]
    kept = {r["doc_id"] for r in keep_good_documents(spark.createDataFrame(good + bad, SCHEMA)).collect()}
    assert kept == set(range(200))


def test_packing_round_trip(documents, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in rows}
    packed = pack_best_fit(tokenize_documents(documents)).toPandas()
    for r in packed.itertuples():
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(piece) == r.length and piece.tobytes() == r.ids
    assert packed.groupby("doc_id")["length"].sum().to_dict() == {i: len(x) for i, x in ids.items()}
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 1024


def test_packed_sequences_hold_their_texts(spark, documents, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = corpus_pipeline.pack_sequences(spark, documents, "").orderBy("doc_id", "piece").toPandas()
    texts = pieces.groupby("doc_id")["ids"].agg(lambda ids: tokenizer.decode(np.frombuffer(b"".join(ids), "<u4")[:-1].tolist()))
    assert texts.to_dict() == {i: t or "" for i, t, *_ in rows}


def test_main_text_of_odd_pages():
    body = "the river and the stone in the morning light of the market is what it was for us. " * 2
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><header><h1>Site</h1></header>"
        f"<nav><a href=/>Home</a></nav><article><h1>Title &amp; more</h1><p class=ad>Buy</p><p>{body}<p>Short  one.</article>"
        f"<div id=comments><p>{body}</div><form><p>{body}</form><footer>The end</footer>"
    )
    assert main_text(page) == f"Title & more\n\n{body.strip()}\n\nShort one."
    assert main_text(None) == main_text("") == main_text("<p") == ""
    assert main_text("just text") == "just text"
    assert main_text("<div><p>" + "<b>x" * 5000) == "x" * 5000


@pytest.mark.parametrize("name", ["class='content has-sidebar'", "id=page-with-comments", "class=no-menu", "class='widget'"])
def test_main_text_within_misleading_names(name):
    body = "the river and the stone in the morning light of the market is what it was for us. " * 4
    page = f"<body><nav>Home</nav><div {name}><p>{body}</p><div class=comments><p>{body[:83]}</p></div></div></body>"
    assert main_text(page) == body.strip()


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 30, (ENGLISH, GERMAN)[i % 2]), ("en", "de")[i % 2], "s", 0) for i in range(200)]
    known = spark.createDataFrame(rows[:120], SCHEMA)
    asked = spark.createDataFrame(rows[120:] + [(900, None, None, None, 0), (901, "12 34", "en", "s", 0)], SCHEMA)
    found = {r["doc_id"]: r for r in identify_language(asked, train_from(known)).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang, *_ in rows[120:]) >= 78
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == UNDETERMINED
    assert identify_language(asked, train_from(known.limit(0))).filter("lang_pred <> 'und'").count() == 0


def test_quality_scores_part_held_out_texts(spark):
    rng = random.Random(6)
    junk = lambda: " ".join(w.upper() + "!!" for w in prose(rng, 60).split())
    rows = [(i, junk() if i % 4 == 0 else prose(rng, 60), i % 4 > 0) for i in range(160)]
    described = describe(spark.createDataFrame(rows, "doc_id long, text string, good boolean").withColumn("good", F.col("good").cast("int")))
    classes = fit(described.filter("doc_id < 100"), "good")
    scored = described.filter("doc_id >= 100").select("good", score(F.col("statistics"), classes).alias("score")).collect()
    assert all((r["score"] >= 0.5) == (r["good"] == 1) for r in scored)
    assert fit(described.limit(0), "good") is None


def test_secrets_by_rules_and_network(spark):
    # All credentials here are made up for the test.
    rng = random.Random(7)
    key = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    rows = [(i, prose(rng, 20) + f' api_key = "{key(32, "0123456789abcdef")}" internationalization', "en", "s", 0) for i in range(60)]
    odd = [(100, None), (101, ""), (102, "é PASSWORD: 'hunter22' AKIA" + "A1" * 10), (103, "token=abc AKIA12")]
    documents = spark.createDataFrame(rows + [(i, t, "en", "s", 0) for i, t in odd], SCHEMA)
    found = {r["doc_id"]: r["secrets"] for r in find_secrets(documents, train_on(documents)).collect()}
    assert all((found[i]["n_assign"], found[i]["n_hex"]) == (1, 1) for i in range(60))
    assert found[100] == found[101] and found[100]["spans"] == ""
    assert found[102]["spans"].startswith("assign:2:21,access:23:47")
    assert (found[103]["n_assign"], found[103]["n_access"]) == (0, 0)


def test_rare_secrets_train_the_network(spark):
    # All credentials here are made up for the test.
    text = F.when(F.col("id") % 20_000 == 7, F.concat(F.lit("api_key = "), F.sha2(F.col("id").cast("string"), 256)))
    documents = spark.range(200_000).select(text.alias("text")).fillna("a plain text about internationalization")
    assert train_on(documents) is not None


def test_many_tasks_learn_from_all_windows(spark, monkeypatch):
    # All credentials here are made up for the test.
    rng = random.Random(15)
    key = lambda letters: "".join(rng.choice(letters) for _ in range(32))
    keys = [key("abcdef0123456789") for _ in range(300)]
    others = ["-".join(rng.choice(PROSE) for _ in range(8)) for _ in range(300)]
    texts = [f"api_key = {k} and {o}" for k, o in zip(keys, others)]
    documents = spark.createDataFrame([(t,) for t in texts], "text string")
    monkeypatch.setattr(secrets, "TASK_WINDOWS", 100)
    monkeypatch.setattr(secrets, "train", None)  # no fit of a part alone
    network = train_on(documents)
    passing = lambda start, end: (network.scores([windows(t, start, end or len(t))[0] for t in texts]) >= network.threshold).mean()
    assert passing(10, 42) >= 0.9 and passing(47, None) <= 0.1


def test_threshold_lets_the_required_share_pass():
    # All credentials here are made up for the test.
    rng = random.Random(14)
    keys = ["".join(rng.choice("abcdef0123456789") for _ in range(32)) for _ in range(400)]
    findings, others = ([w for k in part for w in windows(k, 0, 32)] for part in (keys[:200], keys[200:]))
    network = train(findings, others)
    assert (network.scores(findings[::5]) >= network.threshold).mean() >= RECALL


def test_fingerprints_follow_order(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    text = " ".join(rng.choice(words) for _ in range(400)).split()
    turned = text[200:] + text[:200]
    edited = text[:350] + ["new"] * 50
    rows = [(" ".join(text), " ".join(x)) for x in (text, edited, turned)] + [(None, ""), ("one", "two")]
    df = spark.createDataFrame(rows, "a string, b string").select(signature(F.col("a")).alias("a"), signature(F.col("b")).alias("b"))
    same, near, moved, empty, other = (r[0] for r in df.select(likeness(F.col("a"), F.col("b"))).collect())
    assert same == empty == 1.0 and other == 0.0
    assert near > moved
    assert df.select(as_text(F.col("a"))).first()[0]


def test_fingerprints_tell_repeats_apart(spark):
    """A passage said once more changes the fingerprint, although no new word pair appears."""
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(" ".join([passage] * n),) for n in (2, 3, 3)]
    two, three, again = (r[0] for r in spark.createDataFrame(rows, "text string").select(signature(F.col("text"))).collect())
    assert three == again and two != three
    assert len(set(two) & set(three)) >= 10


def test_pipeline_drops_copies_only(spark):
    """Ids say nothing about which rows are copies: they may be repeated or missing."""
    rng = random.Random(12)
    a, b, c = (prose(rng, 60, PROSE) for _ in range(3))
    rows = [(1, a), (5, a), (5, b), (5, b), (None, a), (None, c), (7, c + " added"), (8, ""), (8, ""), (9, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    texts = sorted((r["text"] or "").removesuffix(" added") for r in kept.collect())
    assert kept.columns == docs.columns and texts == sorted([a, b, c, "", ""])
