"""Archives, shards, mixes, chat views, vector search, packing and the pipeline."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fraudframe.llm import archives, inner_products, jobs, mixing, packing, perspectives, sharding, tokens
from fraudframe.llm.components import connected_components


@pytest.fixture(scope="module")
def odd_dir() -> str:
    """Small tables with nulls and repeated rows where there are some, else plain small ones."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return odd if os.path.isdir(odd) else os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_archives_round_trip(spark, tmp_path):
    # Made-up payloads that look like archive records themselves.
    tricky = "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\nx"
    rows = [(1, "u1", "same"), (2, None, "same"), (3, "a\r\nb", tricky), (4, "u4", None), (5, "u5", ""), (6, "u6", "é\n\r\n\r\n"), (7, "u7", "same")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "id long, url string, html string, key int").repartition(3)
    resolved = archives.resolve_revisits(pages, "id", "html")
    archive_id = archives.write_archives(resolved, "id", "url", "html", str(tmp_path / "warc"))
    found = archives.read_archives(spark, str(tmp_path / "warc"), archive_id)
    got = {r["key"]: r for r in found.collect()}
    assert {k: r["refers_to"] for k, r in got.items()} == {1: 7, 2: 7, 3: None, 4: 5, 5: None, 6: None, 7: None}
    for key, _, html in rows:
        payload = (html or "").encode()
        assert got[key]["payload_bytes"] == len(payload)
        assert got[key]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert got[3]["url"] == "a%0D%0Ab" and got[2]["url"] is None and got[1]["payload"] is None
    assert {r["key"]: r["payload"] for r in archives.with_payloads(found).collect()} == {k: h or "" for k, _, h in rows}


def test_small_payloads_can_stay_responses(spark):
    pages = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc")], "id long, html string")
    found = archives.resolve_revisits(pages, "id", "html", least_bytes=3).collect()
    assert {r["id"]: r["refers_to"] for r in found} == {1: None, 2: None, 3: 4, 4: None}


def test_new_shard_only_takes_rows(spark, odd_dir):
    found = jobs.shard_documents(spark, odd_dir).toPandas()
    moved = found[found.shard != found.grown_shard]
    assert len(moved) and (moved.grown_shard == 8).all() and set(found.shard) == set(range(8))
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard").slot)


def test_shards_follow_weights(spark):
    keys = spark.range(20_000).withColumn("id", F.expr("nullif(id, 0)"))
    counts = sharding.assign_shards(keys, "id", [1, 0, 3]).groupBy("shard").count().collect()
    assert {r["shard"] for r in counts} == {0, 2}
    assert abs(next(r["count"] for r in counts if r["shard"] == 2) / 20_000 - 0.75) < 0.02
    with pytest.raises(ValueError):
        sharding.assign_shards(keys, "id", [0, 0])


def _shares(budget: float, nodes: dict[str, tuple[float, float]]) -> dict[str, float]:
    """Budget by weight under capacities, redistributing shortages until none is left."""
    given, free = {}, dict(nodes)
    while free:
        level = budget / sum(w for _, w in free.values())
        full = {k: c for k, (c, w) in free.items() if c <= w * level}
        if not full:
            return given | {k: w * level for k, (_, w) in free.items()}
        given |= full
        budget -= sum(full.values())
        free = {k: v for k, v in free.items() if k not in full}
    return given


def test_budgets_go_to_siblings_before_ancestors(spark):
    rng = random.Random(8)
    sizes = {(a, b): rng.choice([10, 200, 3000]) for a in "xyz" for b in "pqrs"}
    weights = {"a": {"x": 5.0, "y": 2.0}, "b": {"p": 3.0, "q": 0.5}}
    leaves = spark.createDataFrame([(a, b, n) for (a, b), n in sizes.items()], "a string, b string, size long")
    for share in (0.1, 0.6, 1.5, 5.0):
        budget = share * sum(sizes.values())
        top = _shares(budget, {a: (2 * sum(n for (x, _), n in sizes.items() if x == a), weights["a"].get(a, 1.0)) for a in "xyz"})
        want = {(a, b): n for a in "xyz" for b, n in _shares(top[a], {b: (2 * sizes[a, b], weights["b"].get(b, 1.0)) for b in "pqrs"}).items()}
        found = mixing.leaf_budgets(leaves, ["a", "b"], weights, F.lit(budget), 2).collect()
        assert {(r["a"], r["b"]): r["budget"] for r in found} == pytest.approx(want)


def test_mix_takes_whole_epochs_and_a_prefix(spark):
    rows = [(i, "a" if i < 900 else None, 1 + i % 7) for i in range(1000)] + [(5000, "empty", None)]
    docs = spark.createDataFrame(rows, "id long, source string, tokens int")
    found = mixing.mix(docs, "id", ["source"], {"source": {"": 3.0}}, share=0.6, epochs=4).toPandas()
    budget = 0.6 * sum(n for _, _, n in rows if n)
    unnamed = 4 * sum(n for _, _, n in rows[900:1000])  # less than its three quarters of the budget
    taken = found.groupby("source").tokens.sum()
    assert taken[""] == unnamed and budget - unnamed <= taken["a"] < budget - unnamed + 7
    assert not found.duplicated(["id", "epoch"]).any() and 5000 not in set(found.id)


def test_mix_with_a_least_epoch_keeps_everything(spark):
    """Uneven leaves: nothing is lost, the total stays below two corpora and shares move towards the weights."""
    docs = spark.range(1000).selectExpr("id", "if(id < 900, 'a', if(id < 990, 'b', 'c')) source", "10 tokens", "'x' row", "1 draw", "2 times")
    weights = {"a": 1.0, "b": 1.0, "c": 1.0}
    found = mixing.mix(docs, "id", ["source"], {"source": weights}, share=1.0, epochs=4, least=1)
    assert found.columns == [*docs.columns, "epoch"]
    found = found.toPandas()
    assert set(found.id) == set(range(1000)) and len(found) < 2000 and not found.duplicated(["id", "epoch"]).any()
    before, after = {"a": 0.9, "b": 0.09, "c": 0.01}, found.source.value_counts(normalize=True).to_dict()
    assert all(abs(after[s] - 1 / 3) < abs(before[s] - 1 / 3) for s in weights)


def test_every_speaker_becomes_the_assistant(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "Be brief."), (1, 2, "bob", "Hi\nAnn"), (1, 1, "ann", "Hello"), (1, 1, "ann", "Hello"), (1, None, None, None), (2, 0, "system", "Alone")]
    found = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    got = {r["speaker"]: r for r in found}
    assert set(got) == {"ann", "bob", "unknown"} and {r["conv_id"] for r in found} == {1}
    assert got["bob"]["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user name=ann\nHello<|im_end|>\n"
        "<|im_start|>assistant\nHi\nAnn<|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>"
    )
    assert [got["bob"]["text"][m["start"] : m["stop"]] for m in got["bob"]["mask"]] == ["Hi\nAnn<|im_end|>"]


def test_long_dialogues_come_in_bounded_parts(spark):
    turns = spark.range(3000).selectExpr("7L conv_id", "if(id < 2000, id, 1L) turn", "concat('s', id % 3) role", "string(id) text")
    found = perspectives.rotate_perspectives(turns, max_turns=100).toPandas()
    assert found.n_turns.max() == 100 and found[found.speaker == "s0"].n_turns.sum() == 3000


def test_every_part_has_all_speakers_and_the_system_message(spark):
    # Made-up chat turns: "late" speaks only at the end, and turn 5 is claimed by 400 rows.
    turns = [(1, 0, "system", "Be brief.")] + [(1, i, "ann", f"n{i:03}") for i in range(1, 300)]
    turns += [(1, 5, "bob", f"b{i:03}") for i in range(400)] + [(1, 300, "late", "Hi"), (1, None, "ann", "Bye")]
    found = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 100).toPandas()
    said = [t for _, _, _, t in sorted(turns[1:], key=lambda t: (t[1] is None, t[1] or 0, t[2], t[3]))]
    assert set(found.speaker) == {"ann", "bob", "late"} and found.n_turns.max() == 101
    for _, views in found.sort_values("part").groupby("speaker"):
        bodies = [[t.split("\n")[1] for t in text.removesuffix("<|im_end|>").split("<|im_end|>\n")] for text in views.text]
        assert len(bodies) > 4 and all(b[0] == "Be brief." for b in bodies)
        assert [t for b in bodies for t in b[1:]] == said


def test_dialogues_are_cut_by_length_not_by_turn_numbers(spark):
    # Made-up chat turns with high numbers, two system messages and a second, empty-handed dialogue.
    turns = [(1, 250 + i, "ann" if i % 2 else "bob", f"n{i}") for i in range(10)]
    turns += [(2, i, "system" if i in (0, 3) else "cy", f"m{i}") for i in range(8)] + [(3, 0, "system", "alone")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = perspectives.rotate_perspectives(rows).collect()
    assert sorted((r["conv_id"], r["part"], r["speaker"], r["n_turns"]) for r in found) == [(1, 0, "ann", 10), (1, 0, "bob", 10), (2, 0, "cy", 8)]
    parts = {r["part"]: r for r in perspectives.rotate_perspectives(rows.filter("conv_id = 2"), max_turns=2).collect()}
    opening = {part: r["text"].split("\n")[1].removesuffix("<|im_end|>") for part, r in parts.items()}
    assert opening == {0: "m0", 1: "m0", 2: "m3", 3: "m3"} and [parts[p]["n_turns"] for p in range(4)] == [2, 3, 3, 3]
    assert perspectives.rotate_perspectives(rows.limit(0)).count() == 0


def test_segments_hold_every_value_once_by_size():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-300, 300, (50, 7)) * rng.integers(0, 2, (50, 7))
    index = inner_products.ImpactIndex(np.arange(50), vectors)
    rebuilt, sizes = np.zeros((7, 50)), []
    for segment, rest in index.segments:
        rebuilt.ravel()[index.postings[segment]] += index.values[segment]
        sizes.append(np.abs(index.values[segment]))
        assert np.allclose(rest, np.linalg.norm(vectors - rebuilt.T, axis=1))
    assert (rebuilt.T == vectors).all() and len(index.postings) == np.count_nonzero(vectors)
    assert all(earlier.min() > later.max() for earlier, later in zip(sizes, sizes[1:]))
    nothing = inner_products.ImpactIndex(np.arange(3), np.zeros((3, 2), dtype=int)).search(np.array([[1, 2]]), np.array([1]), 5)
    assert nothing[0][0].tolist() == [0, 2] and nothing[0][1].tolist() == [0, 0]


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, 90), (90, 100), (5, 5), (7, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 10 for i in range(11, 61)} | {100: 90}


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(1)
    data = np.round(rng.normal(size=(600, 8)), 1)
    data[100:300] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(600, None), (601, [float("nan")] * 8), (602, [1.0, None]), (650, [1.0, 2.0]), (651, [3.0, 4.0]), (700, [])]
    vectors = spark.createDataFrame(rows, "id long, embedding array<double>")
    found = inner_products.top_inner_products(vectors, F.col("id") % 50 == 0, 5, block_rows=150, query_rows=5).toPandas()
    whole = np.floor(256 * data).astype(int)
    for i in range(0, 600, 50):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(600), -scores)) if j != i][:5]
        part = found[found.query_id == i].sort_values("rank")
        assert part.id.tolist() == best and part.score.tolist() == scores[best].tolist()
    assert found[found.query_id == 650].id.tolist() == [651] and not set(found.id) & {600, 601, 602, 700}


def test_copies_of_queries_are_never_broadcast(spark):
    rows = [(i, [float(i % 7), float(i % 11)]) for i in range(400)]
    vectors = spark.createDataFrame(rows, "id long, embedding array<double>")
    found = inner_products.top_inner_products(vectors, F.col("id") % 50 == 0, 5, block_rows=20)
    assert len(found.collect()) == 40  # the plan is final only after its own run
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_repeated_queries_keep_all_ranks(spark):
    rows = [(0, [1.0, 0.0])] * 2 + [(0, [0.0, 1.0])] + [(i, [float(i), float(-i)]) for i in range(1, 6)]
    vectors = spark.createDataFrame(rows, "id long, embedding array<double>")
    found = inner_products.top_inner_products(vectors, F.col("id") == 0, 3, scale=1).collect()
    assert sorted((r["rank"], r["id"]) for r in found) == [(1, 1), (1, 5), (2, 2), (2, 4), (3, 3), (3, 3)]


def test_patterns_hold_every_piece():
    rng = random.Random(1)
    for _ in range(20):
        capacity = rng.choice([10, 100, 2048])
        counts = {rng.randint(1, capacity): rng.randint(1, rng.choice([1, 5, 1000])) for _ in range(rng.randint(1, 40))}
        plan, used = packing.sequence_patterns(counts, capacity), Counter()
        for pattern, repeats in plan:
            assert sum(pattern) <= capacity
            used.update({x: n * repeats for x, n in Counter(pattern).items()})
        assert used == counts
        assert sum(n for _, n in plan) <= sum(n for _, n in packing.best_fit(counts, capacity))


def test_search_beats_best_fit():
    counts = {6: 2, 5: 2, 4: 2, 3: 2, 2: 2}
    assert sum(n for _, n in packing.best_fit(counts, 20)) >= sum(n for _, n in packing.sequence_patterns(counts, 20)) == 2


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_packed_sequences_give_back_the_ids(spark, odd_dir, id_bytes):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").limit(120)
    docs = docs.union(spark.createDataFrame([(-1, None)], "doc_id long, text string")).checkpoint()
    pieces = tokens.token_pieces(docs, tokens.tokenizer_file(), 512, id_bytes=id_bytes).checkpoint()
    sequences = packing.packed_sequences(packing.pack(pieces, 512, ["doc_id", "piece"])).collect()
    whole = Tokenizer.from_file(tokens.tokenizer_file("byte_bpe_50k.json"))
    want = {r["doc_id"]: [*whole.encode(r["text"] or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    got = {k: [0] * len(v) for k, v in want.items()}
    for s in sequences:
        ids = np.frombuffer(s["ids"], dtype=f"<u{id_bytes}").tolist()
        assert len(ids) == sum(d["length"] for d in s["documents"]) <= 512
        for d in s["documents"]:
            got[d["doc_id"]][d["start"] : d["start"] + d["length"]] = ids[d["offset"] : d["offset"] + d["length"]]
    assert got == want
    assert len(sequences) <= 1.02 * sum(map(len, want.values())) / 512 + 1


def test_pipeline_stages(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == columns
        sizes.append(docs.count())
        if stage is corpus_pipeline.mix_sources:
            times = Counter(r["doc_id"] for r in docs.select("doc_id").collect())
            assert set(times) == before and max(times.values()) > 1
        before = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert all(a > b > 0 for a, b in zip(sizes[:-1], sizes[1:-1]))
    held = {d["doc_id"] for r in corpus_pipeline.pack_sequences(spark, docs, odd_dir).select("documents").collect() for d in r["documents"]}
    assert held == {r["doc_id"] for r in docs.select("doc_id").collect()}
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd_dir).count() == 0


def test_pipeline_judges_rows_not_ids(spark, odd_dir):
    # Made-up documents: repeated and missing ids, good and far too short texts.
    rng = random.Random(6)
    good = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(4)]
    rows = [(1, good[0]), (1, good[0]), (1, "short"), (2, good[1]), (None, good[2]), (None, "brief"), (None, good[3]), (3, good[3])]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    ruled = corpus_pipeline.apply_quality_rules(spark, docs, odd_dir).checkpoint()
    assert Counter(r["text"] for r in ruled.collect()) == Counter(t for _, t in rows if t in good)
    single = corpus_pipeline.drop_near_duplicates(spark, ruled, odd_dir).checkpoint()
    assert sorted(r["text"] for r in single.collect()) == sorted(good)
    assert {r["text"] for r in corpus_pipeline.mix_sources(spark, single, odd_dir).collect()} == set(good)
