"""Shards, filter interactions and whitening against brute force, on rows made up for the tests."""

import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import filter_audit, hash_shards, whitening


def shards_of(spark, keys, shards):
    rows = spark.createDataFrame([(k, "x", 1, 2) for k in keys], "doc_id long, slot string, part int, doc int")
    return hash_shards.assign_shards(rows, shards)


def test_shards_are_even_and_slots_gapless(spark):
    found = shards_of(spark, range(20_000), 7)
    assert sorted(found.columns) == ["doc", "doc_id", "grown_shard", "part", "shard", "slot"]
    rows = found.toPandas()
    assert sorted(rows["doc_id"]) == list(range(20_000))
    sizes = rows.groupby("shard").size()
    assert sorted(sizes.index) == list(range(7)) and sizes.between(2600, 3120).all()
    assert all(sorted(group["slot"]) == list(range(len(group))) for _, group in rows.groupby("shard"))


def test_added_shards_take_rows_only_into_themselves(spark):
    keys = [None, -1, 0, 2**63 - 1, *range(1000, 3000)]
    before = None
    for shards in (1, 2, 3, 24, 25, 26, 1000, 1001):
        rows = shards_of(spark, keys, shards).toPandas().sort_values("doc_id", ignore_index=True)
        moved = rows["grown_shard"] != rows["shard"]
        assert set(rows.loc[moved, "grown_shard"]) <= {shards} and rows["shard"].between(0, shards - 1).all()
        if before is not None and before[0] == shards - 1:
            assert (before[1] == rows["shard"]).all()
        before = shards, rows["grown_shard"]


def test_repeated_and_null_keys_share_a_shard_but_no_slot(spark):
    rows = shards_of(spark, [None] * 50 + [3] * 50, 5).toPandas()
    assert rows["shard"][rows["doc_id"].isna()].nunique() == rows["shard"][rows["doc_id"] == 3].nunique() == 1
    assert not rows.duplicated(["shard", "slot"]).any()
    assert shards_of(spark, [], 5).count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    docs = spark.createDataFrame([(i, "text") for i in range(100)], "doc_id long, text string")
    hash_shards.write_shards(docs, str(tmp_path / "out"), 4)
    assert {p.name for p in (tmp_path / "out").glob("shard=*")} <= {f"shard={i}" for i in range(4)}
    assert spark.read.parquet(str(tmp_path / "out")).select("doc_id").distinct().count() == 100


def audit_by_hand(docs, names):
    """Runs every order of filters over (part, failures, good, toxic) rows, one document at a time."""
    found = {}
    for part in {d[0] for d in docs}:
        own, shapley = [d for d in docs if d[0] == part], dict.fromkeys(names, 0)
        for order in map("".join, permutations(names)):
            alive = list(own)
            for step, name in enumerate(order, 1):
                removed = [d for d in alive if name in d[1]]
                alive = [d for d in alive if name not in d[1]]
                failing = [d for d in own if name in d[1]]
                shapley[name] += len(removed)
                found[part, order, step] = [
                    len(alive), len(removed), len(failing) - len(removed), sum(d[1] == {name} for d in own),
                    sum(d[2] for d in removed), sum(d[3] for d in removed),
                ]
        for key in found:
            if key[0] == part:
                found[key].append(shapley[key[1][key[2] - 1]])
    return found


def test_filter_audit_equals_running_every_order(spark):
    rng = random.Random(2)
    texts = ["", "copy", "copy", *["".join(rng.choices("abc", k=4)) for _ in range(60)]]
    rows = [(i, t, rng.choice("xy"), rng.random() < 0.4, rng.random() < 0.3) for i, t in enumerate(texts)]
    rows += [rows[5], (None, "copy", "x", True, False), (None, None, "y", False, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, good boolean, toxic boolean")
    failures = {"P": F.coalesce(F.contains("text", F.lit("a")), F.lit(False)), "Q": F.col("text").startswith("b") & F.col("text").isNotNull()}
    judged = filter_audit.judge(docs, failures).join(docs.select("doc_id", "good", "toxic").distinct(), "doc_id", "left").fillna(False)
    report = filter_audit.interactions(filter_audit.count_masks(judged, 4), "PQR").collect()

    seen, wanted = set(), []
    for doc_id, text, part, good, toxic in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        text = text or ""
        fails = {n for n, bad in (("P", "a" in text), ("Q", text.startswith("b")), ("R", text in seen)) if bad}
        seen.add(text)
        wanted.append((part, fails, good and doc_id is not None, toxic and doc_id is not None))
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in report} == audit_by_hand(wanted, "PQR")


def test_packed_counts_do_not_overflow_into_the_next(spark):
    rows = [("p", mask, False, False, 2**56) for mask in range(8)]
    counts = spark.createDataFrame(rows, "part string, mask int, good boolean, toxic boolean, count long")
    first = filter_audit.interactions(counts, "ABC").where("step = 1").select("removed", "kept").distinct().collect()
    assert [tuple(r) for r in first] == [(2**58, 2**58)]


@pytest.mark.parametrize("text,fails", [
    (None, "A"), ("", "A"), ("w " * 50, "B"), (" ".join(f"w{i}" for i in range(50)), ""), (" ".join(f"w{i}" for i in range(49)), "A"),
    (" ".join(f"W{i}" for i in range(50)) + " x" * 800, "B"), ("\n".join(f"WX{i}" for i in range(90)), "C"),
    (" ".join(f"w{i}" for i in range(50)) + " 5%", "D"), ("é é " * 3, "AB"), ("long" * 500_000 + " |", "AD"),
])
def test_text_filters(spark, text, fails):
    row = spark.createDataFrame([(text,)], "text string").select(
        *[failed.alias(name) for name, failed in filter_audit.text_failures(F.col("text")).items()]
    ).first()
    assert "".join(name for name in "ABCD" if row[name]) == fails


def whitened(spark, vectors, **more):
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n int")
    return whitening.whiten(rows, **more).toPandas().sort_values(["vec_id", "component"], ignore_index=True)


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 6)) @ np.diag([30, 8, 4, 1, 0.5, 0.1]) @ rng.normal(size=(6, 6)) + 5
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6]
    found = whitened(spark, odd + vectors.tolist() + vectors[:3].tolist(), components=4)
    x = np.floor(64 * np.concatenate([vectors, vectors[:3]])) + 1_000_000
    centred = x - x.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    wanted = centred @ directions[:, :1:-1] / np.sqrt(variances[:1:-1])
    values = found.pivot(index="vec_id", columns="component", values="whitened")
    assert values.index.tolist() == list(range(6, 6 + len(x)))
    signs = np.sign((values.to_numpy() * wanted).sum(0))
    assert np.abs(values.to_numpy() * signs - wanted).max() < 1e-8
    assert np.allclose(found["explained"][:4], variances[:1:-1] / variances.sum(), rtol=1e-9)
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {len(x)}
    exact = ((len(x) * x.astype(int) - x.astype(int).sum(0)) ** 2).sum(1)
    assert found["deviation"][found["component"] == 1].tolist() == exact.tolist()


def test_whitening_has_a_component_for_each_direction_with_spread(spark):
    rng = np.random.default_rng(5)
    one = rng.integers(-99, 99, (200, 2)).astype(float)
    vectors = np.concatenate([one, one[:, :1] + one[:, 1:], np.full((200, 2), 7.0)], 1)
    found = whitened(spark, vectors.tolist() + [[1.0, 2.0]])
    assert set(found["component"]) == {1, 2} and found["identity_error"].max() < 1e-9
    assert set(found["vec_id"]) == set(range(200))  # a lone vector of another length has no spread
    assert len(whitened(spark, [[3.0, 4.0]] * 5)) == len(whitened(spark, [])) == 0


def test_deviations_beyond_64_bits_are_null(spark):
    found = whitened(spark, [[1e15, 0.0], [-1e15, 1.0], [0.0, 2.0]])
    assert found["deviation"].isna().any() and np.isfinite(found["whitened"]).all()
