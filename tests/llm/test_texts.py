"""Near duplicates, line quality, outlier rules and token counts against plain Python."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from fraudframe.llm import jobs, line_quality, outliers, piece_counts, tokens
from fraudframe.llm.near_duplicates import near_duplicates

DOCS = "doc_id long, text string, lang string, source string, size int, node string"


@pytest.fixture(scope="module")
def odd_dir() -> str:
    """Small tables with nulls and repeated rows where there are some, else plain small ones."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return odd if os.path.isdir(odd) else os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _texts() -> list[str | None]:
    """Made-up texts: unrelated ones, chains and large groups of edited copies, and odd ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    out: list[str | None] = [None, "", " \n\t ", "one two", "ONE  two", "one two three four five", "a\xa0b c"]
    for _ in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([30, 120, 400]))]
        for _ in range(rng.choice([1, 3, 40])):
            edited = list(text)
            for _ in range(rng.randint(0, max(1, len(text) // 40))):
                edited[rng.randrange(len(text))] = rng.choice(words)
            out.append(" ".join(edited))
            if rng.random() < 0.3:
                text = edited
    return out + out[5:20] + [" ".join(rng.choice(words) for _ in range(30_000))]


def _components(texts: list[str | None], percent: int) -> tuple[list[int], list[int]]:
    """By comparing all pairs of shingle sets of words."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    return [len(s) for s in sets], root


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(spark, percent):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, None, None, 1, "x") for i, t in enumerate(texts)], DOCS).repartition(5)
    found = near_duplicates(docs, percent=percent).orderBy("doc_id").collect()
    sizes, roots = _components(texts, percent)
    assert [r["n_shingles"] for r in found] == sizes
    assert [r["component_id"] for r in found] == roots
    assert [r["kept"] for r in found] == [i == r for i, r in enumerate(roots)]


def test_near_duplicates_without_rows_or_ids(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "a b c", None, None, 1, "x"), (4, "a b c", None, None, 1, "x"), (4, "a b c", None, None, 1, "x")]
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [(0, 0, True), (4, 4, True), (4, 4, True)]


def test_chain_probabilities_match_enumeration():
    rng = np.random.default_rng(0)
    lengths, moves = np.array([3, 1, 4]), rng.normal(size=(2, 2))
    scores, start, want = rng.normal(size=8), 0, []
    for n in lengths:
        weights = {}
        for y in itertools.product((0, 1), repeat=int(n)):
            steps = sum(moves[a, b] for a, b in zip(y, y[1:]))
            weights[y] = np.exp(np.dot(scores[start : start + n], y) + steps)
        want += [sum(w for y, w in weights.items() if y[i]) / sum(weights.values()) for i in range(n)]
        start += n
    assert np.allclose(line_quality.forward_backward(scores, lengths, moves)[0], want)


def test_line_scores_use_both_neighbours():
    rng = np.random.default_rng(3)
    weights = rng.normal(size=line_quality.WIDTH)
    texts = [None, "", "\n", "one", "A b.\n\nA b.\nlast\n", "l\n" * 9000]
    own = [np.concatenate([x for x, _ in line_quality.line_shapes(t)]) for t in texts]
    assert [len(x) for x in own] == [len((t or "").split("\n")) for t in texts]
    full = line_quality.with_neighbours(np.concatenate(own), np.array([len(x) for x in own]))
    assert np.allclose(full @ weights, np.concatenate([line_quality.line_scores(t, weights)[0] for t in texts]))
    assert np.allclose(full[6], np.concatenate([own[4][1], own[4][0], own[4][2]]))


def test_held_out_quality(spark, odd_dir):
    found = jobs.score_documents(spark, odd_dir).toPandas()
    assert len(found) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert found.score.between(0, 1).all()
    assert (found.held_out == [zlib.crc32(str(i).encode()) % 4 == 2 for i in found.doc_id]).all()
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet").dropna(subset=["quality"]).toPandas()
    judged = found[found.held_out].merge(labels, on="doc_id")
    assert len(judged) > 50 and (judged.predicted == judged.quality).mean() > 0.95


def test_quality_without_labels_is_even(spark):
    docs = spark.createDataFrame([(1, None), (2, "a line\nanother")], "doc_id long, text string")
    model = line_quality.train_line_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in line_quality.score_quality(docs, model).collect()] == [0.5, 0.5]


def _counts(text: str | None) -> tuple[int, ...]:
    words = "".join(" " if c in "\t\n\v\f\r" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
    again = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(repeated)


def test_statistics_match_plain_counting(spark):
    rng = random.Random(2)
    texts = [None, "", "a b", "x " * 40, "l1\nl1\n\nl1 \n", "a\xa0b\x1cc d", "é#*|\vü"]
    texts += ["".join(rng.choice(["ab", "c", " ", " ", "\n", "#"]) for _ in range(150)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = outliers.text_statistics(docs).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in outliers.COUNTS) for r in found] == [_counts(t) for t in texts]


def test_outliers_go_and_the_bulk_stays(spark):
    rng = random.Random(4)
    plain = [" ".join(rng.choice(["some", "words", "of", "prose", "longer"]) + str(rng.randrange(999)) for _ in range(rng.randint(30, 300))) for _ in range(200)]
    odd = [t.replace(" ", "### ") for t in plain[:20]]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(plain + odd)] + [(999, "too short", None, "s")], "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"]: r["kept"] for r in outliers.quality_rules(docs, ["lang", "source"]).collect()}
    assert len(kept) == 221 and all(kept[i] for i in range(200)) and not any(kept[i] for i in range(200, 220)) and not kept[999]
    assert outliers.quality_rules(docs.limit(0), ["lang", "source"]).count() == 0


def test_estimates_describe_the_bulk(spark):
    """A quarter of far-off rows moves plain moments, but not the estimate with the smallest determinant."""
    rng = np.random.default_rng(6)
    bulk = rng.normal(size=(1500, 5)) * [1, 2, 3, 1, 1] + 4
    x = np.concatenate([bulk, rng.normal(size=(400, 5)) * 0.7 + [20, -9, 4, 15, 4]])
    rows = spark.createDataFrame([(1, v.tolist()) for v in x] + [(2, [0.0] * 5)], "g long, x array<double>").repartition(4)
    found = {r["g"]: r for r in outliers.bulk_estimates(rows.checkpoint()).collect()}
    assert np.allclose(found[1]["center"], bulk.mean(axis=0), atol=0.25)
    near = bulk[np.argsort(((bulk - found[1]["center"]) @ np.reshape(found[1]["inverse"], (5, 5)) * (bulk - found[1]["center"])).sum(axis=1))[:1425]]
    assert np.linalg.slogdet(np.cov(near.T, bias=True))[1] == pytest.approx(found[1]["size"], abs=0.05)
    assert found[1]["size"] < np.linalg.slogdet(np.cov(x.T))[1] - 3 and found[2]["center"] == [0.0] * 5


ODD_TEXTS = ["a  b   c \n d\n \n e  ", "x <|endoftext|> y", " lead", "tab\t x", " ", "", "\x1c a \x1d b", "don't 's 's", "é 你 好  你"]


def test_ids_are_the_tokenizers():
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice([" ", " ", "\n", "\t", "a", "'s", "1", "!", "é", "\x1f", "\x85"]) for _ in range(30)) for _ in range(1500)]
    whole = Tokenizer.from_file(tokens.tokenizer_file("byte_bpe_50k.json"))
    want = [np.array(whole.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert list(map(tokens.TextEncoder(tokens.tokenizer_file()).encode, texts)) == want


def test_ids_of_very_long_white_space():
    text = "a" + " " * 2_000_000 + "b\n"
    whole = Tokenizer.from_file(tokens.tokenizer_file("byte_bpe_50k.json"))
    found = tokens.TextEncoder(tokens.tokenizer_file()).encode(text)
    assert np.array_equal(np.frombuffer(found, "<u4"), whole.encode(text, add_special_tokens=False).ids)


def test_merge_ranks_become_log_probabilities():
    scores = piece_counts.piece_scores(tokens.tokenizer_file("piece_bpe_32k.model"))
    assert list(scores.values()) == pytest.approx([-np.log(rank + 2) for rank in range(len(scores))])
    assert piece_counts.PieceCounter(scores).text("different")[1] == 1


def test_piece_counts_are_the_unigram_tokenizers(spark):
    scores = piece_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    even = {"▁": -2.0, "a": -2.0, "b": -2.0, "ab": -4.0, "ba": -4.0, "▁a": -4.0, "aba": -6.0}  # many ties
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("ab  \n▁你好é\tthe") for _ in range(25)) for _ in range(800)]
    for vocabulary in (scores, even):
        model = models.Unigram([*vocabulary.items(), ("\0unknown", min(vocabulary.values()))], unk_id=len(vocabulary), byte_fallback=False)
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
        counter = piece_counts.PieceCounter(vocabulary)
        assert [counter.text(t)[1] for t in texts] == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    assert [r["n_tokens"] for r in piece_counts.count_pieces(docs, even).orderBy("doc_id").collect()] == [0, 3]
