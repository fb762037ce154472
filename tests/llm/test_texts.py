"""Text operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from quoteflow.llm import byte_bpe, fingerprints, golay, mixing, page_text, reply_trees, sharding, simhash_dedup, toxicity, vectors
from quoteflow.llm.components import connected_components

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, size string"
WORDS = "river stone market window yellow garden letter winter bridge candle".split()


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(5, 60))) for _ in range(60)]
    texts += [None, "", " \t\n", "one", "É漢字 🙂 <|end|>", "long " * 20000, texts[0], texts[0]]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 0, "extra") for i, t in enumerate(texts)]
    rows += [rows[0], (None, "no id", "en", "s1", 0, None)]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_shards(documents, empty):
    tree = sharding.even_tree(8), sharding.even_tree(9)
    rows = sharding.place_in_shards(documents, *tree).collect()
    assert len(rows) == documents.count()
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} <= {8}
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.place_in_shards(empty, *tree).count() == 0


def test_mix(documents, empty):
    rows = mixing.mix(documents, ["doc_id"]).collect()
    assert len(rows) == documents.count()
    assert all(r["taken"] == r["copies"] * r["size"] and r["copies"] <= 3 for r in rows)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    mixed = mixing.mixed(documents)
    assert mixed.columns == documents.columns
    assert mixed.distinct().exceptAll(documents.distinct()).count() == 0
    assert mixed.exceptAll(mixing.mixed(documents)).count() == 0
    assert mixing.mix(empty, ["doc_id"]).count() == 0


def test_mix_leaves_out_no_document_that_fits(spark):
    sizes = [3000, 900, *range(20, 60)]
    rows = [(i, "word " * n, None, f"s{s}", 0, None) for s in range(12) for i, n in enumerate(sizes)]
    sources = {}
    for row in mixing.mix(spark.createDataFrame(rows, DOCUMENT), ["doc_id"]).collect():
        sources.setdefault(row["source"], []).append(row)
    for taken in sources.values():
        gap = taken[0]["target"] - sum(r["taken"] for r in taken)
        epochs = taken[0]["target"] // taken[0]["source_size"]
        assert all(r["size"] > gap for r in taken if r["copies"] == epochs)


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 10), (None, 5)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 116 - 3 - 30 - 15, "b": 3, "c": 30, None: 15})


def test_fingerprints_find_all_within_the_radius(spark, documents):
    rng = np.random.default_rng(0)
    base = rng.integers(-(2**62), 2**62, (40, 2))
    near = base ^ np.array([[1 << int(b), 0] for b in rng.integers(0, 62, 40)])
    rows = spark.createDataFrame([(v.tolist(),) for v in [*base, *near]], "bits array<long>")
    assert fingerprints.within_radius(rows, rows, 3).count() == 160
    bits = fingerprints.fingerprints(documents.where("doc_id is not null").dropDuplicates(["doc_id"]), ["doc_id"]).collect()
    found = {r["doc_id"]: r["bits"] for r in bits}
    assert found[0] == found[66] and found[60] == found[61] == [0, 0]


def test_short_words_count_in_fingerprints(spark):
    texts = ["Re.", "A.", "to be or not", "to be or so", "on the map 12", "on the map 97", "", " \t"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: tuple(r["bits"]) for r in fingerprints.fingerprints(rows, ["doc_id"]).collect()}
    assert len({found[i] for i in range(6)} | {(0, 0)}) == 7 and found[6] == found[7] == (0, 0)


def test_one_bit_apart_shares_a_codeword():
    words = np.random.default_rng(1).integers(0, 1 << golay.LENGTH, 5000)
    for bit in range(golay.LENGTH):
        around, other = golay.codeword_indices(words), golay.codeword_indices(words ^ (1 << bit))
        assert (around == other[:, :1]).any(axis=1).all()


def test_links_are_those_of_brute_force(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(300)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for v in values]
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    found = simhash_dedup.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {(r["a"], r["b"]) for r in found} == expected


def test_near_duplicates_leave_one_of_each_group(documents, empty):
    kept = simhash_dedup.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 66 not in ids and 0 in ids and 60 in ids and 61 not in ids
    assert simhash_dedup.drop_near_duplicates(empty).count() == 0


def test_unlike_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(WORDS), " ".join(WORDS[::-1]), "one more text"]
    rows = [(i, t, None, None, 0, None) for i in (None, 7) for t in (f"{i} {t}" for t in texts)]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows + rows, DOCUMENT)).collect()
    assert sorted(r["text"] for r in kept) == sorted(r[1] for r in rows)


def test_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(50, 40), (40, 50), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, 40: 40, 50: 40}


def test_bpe_equals_tiktoken_and_decodes(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load(path).ranks, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(documents, keep=["text"])).collect():
        assert row["ids"] == known.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def test_long_runs_and_overlapping_places_encode_as_in_tiktoken():
    rng = random.Random(8)
    bpe = byte_bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    texts = ["a" * n for n in (1, 2, 3, 17, 1_000_000)] + ["漢" * 50_000, "ha" * 999 + "h", ""]
    texts += ["".join(rng.choices("ae n", k=rng.randint(1, 60))) for _ in range(3000)]
    ids, counts = bpe.encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [known.encode_ordinary(t) for t in texts]


def test_ids_are_verified_where_they_are_made(documents, empty):
    rows = byte_bpe.encode(documents, verify=True).collect()
    assert len(rows) == documents.count() and all(r["decodes"] for r in rows)
    assert byte_bpe.encode(empty, verify=True).count() == 0


def test_toxicity_on_held_out_texts():
    rng = random.Random(2)
    made = [(" ".join([*rng.choices(WORDS, k=40), *(["blorgen"] if i % 4 == 0 else [])]), i % 4 == 0) for i in range(400)]
    model = toxicity.fit([t for t, _ in made[:300]], np.array([y for _, y in made[:300]]))
    scores = toxicity.Scorer(model).scores([t for t, _ in made[300:]] + [None, ""])
    assert [s >= toxicity.THRESHOLD for s in scores[:-2]] == [y for _, y in made[300:]]
    assert (scores[-2:] < toxicity.THRESHOLD).all()
    assert toxicity.fit([], np.array([])).bias < 0


def test_embeddings_link_as_in_brute_force(spark):
    rng = np.random.default_rng(4)
    made = rng.normal(size=(300, 16))
    made[200:] = made[:100] + rng.normal(size=(100, 16)) * 0.15
    made[299] = made[298]
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    rows = [(i, v) for i, v in enumerate([*made.tolist(), *odd])]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: r["n_links"] for r in found} == dict(enumerate([*links.tolist(), *[0] * len(odd)]))
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_reply_trees_choose_the_best_branch(spark):
    rows = [
        ("a", None, "user", "<|turn|> hi <||", 0.0), ("b", "a", "assistant", "poor", 1.0), ("c", "a", "assistant", "good", 2.0),
        ("d", "c", None, None, None), ("x", "gone", "user", "alone", 0.0),
    ]
    messages = spark.createDataFrame(rows, "id string, parent string, role string, text string, score double")
    formatted = reply_trees.format_branches(messages).select("leaf", reply_trees.read_turns(F.col("formatted")).alias("turns"))
    turns = {r["leaf"]: [tuple(t) for t in r["turns"]] for r in formatted.collect()}
    assert turns == {"d": [("user", "<|turn|> hi <||"), ("assistant", "good"), ("", "")], "x": [("user", "alone")]}
    with pytest.raises(ValueError):
        reply_trees.branch_messages(spark.createDataFrame([("a", "b"), ("b", "a")], "id string, parent string"))


def test_main_text_of_a_page():
    page = "<body><nav><a href=/>Home</a></nav><div class=content><p>A &amp; B<b>c</b>\n d<p>Second</div><footer>Legal</footer>"
    assert page_text.main_text(page, page_text.default_weights()) == "A & Bc d Second"
    assert page_text.main_text(None, page_text.default_weights()) == ""


@pytest.mark.parametrize("start", ["<body>", "", "<head><body>"])
def test_a_head_may_lack_its_end_tag(start):
    head = "<html><head><meta charset=utf-8><title>Name</title><noscript><img src=a></noscript><style>p {}</style>"
    page = f"{head}{start}<div class=content><p>The river runs past the old market.</div>"
    assert page_text.main_text(page, page_text.default_weights()) == "The river runs past the old market."
    assert "".join(text for _, text in page_text.PageTree(f"{head}Plain words").texts).split() == ["Plain", "words"]


SENTENCE = "The ferry left the harbour late because of strong winds, and the crew waited until the evening."


@pytest.mark.parametrize(
    "article",
    [f"<div><p>{SENTENCE}<p>{SENTENCE}</div>", f"<div>{SENTENCE} {SENTENCE}</div>", f"<div><div><h1>Late</h1><p>{SENTENCE}</p><p>{SENTENCE}</p></div></div>"],
)
def test_an_article_may_stand_in_unnamed_elements(article):
    page = f"<body><ul class=menu><li><a href=/>Home</a></ul>{article}<div><a href=/t>Terms</a></div><footer>Legal</footer>"
    text = page_text.main_text(page, page_text.default_weights())
    assert text.count(SENTENCE) == 2 and not {"Home", "Terms", "Legal"} & set(text.split())


def test_a_slash_closes_svg_but_not_scripts():
    page = f"<article><svg/><p>{SENTENCE}</p><svg><path d='M0'/><text>icon</text></svg><script/>hidden</script></article>"
    assert page_text.main_text(page, page_text.default_weights()) == SENTENCE


def test_messages_give_the_marginals_of_enumeration():
    blocks = page_text.PageTree("<div class=a><p>one</p><ul><li>two<li>three</ul></div><footer>x</footer>").blocks
    rng = random.Random(6)
    names = {feature for block in blocks for feature in block.features()}
    weights = page_text.Weights({name: rng.uniform(-2, 2) for name in sorted(names)}, {0: -0.7, 1: 1.1})
    own = [sum(weights.features[f] for f in block.features()) for block in blocks]
    total, main, both = 0.0, [0.0] * len(blocks), [0.0] * len(blocks)
    for states in range(1 << len(blocks)):
        on = [states >> i & 1 for i in range(len(blocks))]
        energy = sum(own[i] + (weights.pairs[on[b.parent]] if b.parent >= 0 else 0) for i, b in enumerate(blocks) if on[i])
        total += np.exp(energy)
        for i, block in enumerate(blocks):
            main[i] += np.exp(energy) * on[i]
            both[i] += np.exp(energy) * (on[i] and block.parent >= 0 and on[block.parent])
    found = page_text.marginals(blocks, weights)
    assert [x for x, _ in found] == pytest.approx([x / total for x in main])
    assert [x for _, x in found] == pytest.approx([x / total for x in both])
