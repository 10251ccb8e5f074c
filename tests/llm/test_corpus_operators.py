"""Corpus operators against brute force, library results and held-out labels.

All texts are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tidemark.llm import (
    neighbour_quality, phrase_index, piece_codec, repeated_passages,
    simhash_groups, subword_toxicity, token_counts, url_rules, vector_graph,
)

ODD_TEXTS = [
    None, "", " ", "\n\n", "don't 's  're\n x", "é日本 12½  😀", "a" * 5000, "<|endoftext|> a <|endoftext|>", "▁x  y", "<s> \t",
]


def documents(spark, texts):
    """Rows with repeated ids, a NULL id and columns whose names the operators use."""
    rows = [(i if i % 7 else None, t, 1.5, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[1:2], "doc_id long, text string, score double, fingerprint int")


def random_texts(count, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choice("ab cde'srt \n.é日1😀") for _ in range(rng.randint(0, 80))) for _ in range(count)]


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD_TEXTS + random_texts(300)
    rows = token_counts.token_counts(documents(spark, texts), path).collect()
    library = Tokenizer.from_file(path)
    wanted = [(len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for t in texts]
    assert sorted((r.n_bytes, r.n_tokens) for r in rows) == sorted(wanted + wanted[1:2])


def test_pieces_equal_the_library_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in piece_codec.encode_and_decode(documents(spark, ODD_TEXTS + random_texts(300)), path).collect():
        assert row.piece_ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_near_duplicates_are_linked_in_steps(spark):
    rng = np.random.default_rng(1)
    prints = rng.integers(-(1 << 63), 1 << 63, 40)
    chain = [int(prints[0])]
    for step in range(6):  # each differs from the one before in four bits
        chain.append(chain[-1] ^ (0b1111 << (4 * step)))
    rows = [(100 + i, int(p)) for i, p in enumerate(prints)] + [(50 - i, p) for i, p in enumerate(chain)]
    found = simhash_groups.with_components(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert {groups[50 - i] for i in range(7)} == {groups[100]} == {44}
    assert all(groups[100 + i] == 100 + i for i in range(1, 40))


def test_one_of_each_near_duplicate_group_stays(spark):
    kept = simhash_groups.one_of_each_group(documents(spark, ["one two three four five", "ONE two  three four five", "other words here", None, ""]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    shared = word(450)
    texts = [None, "", word(2000), word(30) + shared + word(60), shared + word(500), word(10) + shared[:410], "xyz " * 300, shared[:399]]
    length, counts = repeated_passages.LENGTH, {}
    coded = [(t or "").encode() for t in texts]
    for t in coded:
        for i in range(len(t) - length + 1):
            counts[t[i : i + length]] = counts.get(t[i : i + length], 0) + 1
    wanted = {}
    for number, t in enumerate(coded, 1):
        gone = {p for i in range(len(t) - length + 1) if counts[t[i : i + length]] > 1 for p in range(i, i + length)}
        wanted[number] = bytes(c for i, c in enumerate(t) if i not in gone)
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept) for r in repeated_passages.without_repeats(docs).collect()} == wanted


def test_contamination_equal_brute_force_and_in_parts(spark):
    item = "One two, three four five six seven eight nine ten eleven"
    texts = ["x " + item.lower() + " y", item[:-7], "one two three", "short ITEM!", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (None, "...")], "item_id long, text string")
    for part_windows in (1000, 5):
        found = phrase_index.contamination(docs, benchmark, part_windows=part_windows).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {
            0: (13, 11, ["7"]), 1: (10, 10, ["7"]), 2: (3, 0, []), 3: (2, 2, ["8"]), 4: (0, 0, []), 5: (0, 0, []),
        }
    assert {r.doc_id for r in phrase_index.without_contaminated(docs, benchmark).collect()} == {2, 4, 5}


@pytest.mark.parametrize("part_windows", [10_000, 60])
def test_contamination_equals_brute_force_with_repeated_ids(spark, part_windows):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice(["a", "B", "é", "É", "日1"]) + rng.choice([" ", "-", "\n"]) for _ in range(n))
    items = [(i, text(rng.randint(0, 14))) for i in range(25)] + [(3, "a b"), (30, "zz only here")]
    rows = [(rng.choice([None, 1, 2]), text(rng.randint(0, 300))) for _ in range(40)] + [(1, None), (2, "zz ONLY here " * 3)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = phrase_index.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), size=4, part_windows=part_windows)

    wanted = []
    for doc_id, own in rows:
        own, hit, names = phrase_index.words(own), set(), set()
        for item, phrase in items:
            phrase = phrase_index.words(phrase)
            for i in range(max(1, len(phrase) - 3) if phrase else 0):
                window = phrase[i : i + 4]
                at = [p for p in range(len(own) - len(window) + 1) if own[p : p + len(window)] == window]
                hit |= {p + j for p in at for j in range(len(window))}
                names |= {str(item)} if at else set()
        wanted.append((doc_id or 0, len(own), len(hit), sorted(names)))
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == sorted(wanted)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_url_verdicts(spark):
    urls = [
        "http://A.example.org/es/1?x", "http://example.org/en/12", "http://org/", "http://notorg.net/de/", "https://a.com/de/x",
        "https://a.com/en/x", "https://b.com/fr/", "https://b.com", "no host", None, "http://x.org",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    wanted = ["block", "block", "allow", "allow", "block", "block", "allow", "allow", "allow", "allow", "allow"]
    for most_bits in (1 << 20, 0):  # by filters, and by a join
        found = url_rules.judge_urls(pages, max_filter_bits=most_bits).orderBy("page_id").collect()
        assert [r.verdict for r in found] == wanted
    assert found[0].host == "a.example.org" and found[0].path == "/es/1" and found[7].rule is None


def test_filter_cascade_is_exact(spark):
    keys = spark.range(5000).selectExpr("cast(id as string) key", "id % 3 = 0 listed").checkpoint()
    cascade = url_rules.FilterCascade(keys)
    assert keys.where(cascade.lists(keys["key"]) != keys["listed"]).count() == 0


def test_nearest_vectors_reach_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(1500, 16))
    rows[200:400] = rows[200]  # many equal vectors
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = vector_graph.nearest(vectors, vectors.where("vec_id % 50 = 0"), shard=400).collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        cosines = np.round(unit @ unit[query], 12)
        cosines[query] = -2
        wanted = np.lexsort((np.arange(1500), -cosines))[:5]
        own = sorted((r["rank"], r.vec_id) for r in found if r.query_id == query)
        assert [r for r, _ in own] == [1, 2, 3, 4, 5]
        hits += len({v for _, v in own} & set(wanted.tolist()))
    assert hits >= 0.9 * 150


@pytest.mark.parametrize("query, label, least, recall", [
    (neighbour_quality.document_quality, "quality", 0.95, 0.95), (subword_toxicity.document_toxicity, "toxic", 0.9, 0.5),
])
def test_classifiers_rank_and_find_held_out_labels(spark, query, label, least, recall):
    labels = {r.doc_id: r[label] for r in spark.read.parquet(data_dir("sf0.1") + "/labels.parquet").collect()}
    scored = [r for r in query(spark, data_dir("sf0.1")).where("held_out").collect() if r.doc_id in labels]
    rows = [(r.score, labels[r.doc_id]) for r in scored]
    ones, zeros = ([s for s, y in rows if y == k] for k in (1, 0))
    assert np.mean([a > b for a in ones for b in zeros]) >= least
    marked = lambda label_of: np.mean([r.predicted for r in scored if labels[r.doc_id] == label_of])
    assert marked(1) >= recall and marked(0) <= 0.05
