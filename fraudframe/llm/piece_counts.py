"""Token counts of a unigram tokenizer, without building the tokens.

For every distinct word, an Aho-Corasick automaton lists the vocabulary pieces
that end at each character, and a Viterbi pass keeps only the best score and the
number of pieces on the best path. Ties go to the earliest start, the longest
piece, and adjoining unknown characters are one piece, as in the tokenizers
whose counts these are.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from fraudframe.llm.arrow import map_batches

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
_CACHE_CHARS = 64 << 20


def piece_scores(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece model file with log-probabilities.

    A model's own scores are used, but those of a BPE model only say in which
    order to merge. Its pieces get a Zipf estimate, the negative logarithm of the
    rank, which is their place in the vocabulary.
    """
    import sentencepiece
    from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(len(model)) if not (model.IsControl(i) or model.IsUnknown(i) or model.IsByte(i) or model.IsUnused(i))]
    scores = {model.IdToPiece(i): model.GetScore(i) for i in ids}
    if ModelProto.FromString(model.serialized_model_proto()).trainer_spec.model_type == TrainerSpec.BPE:
        return {piece: -math.log(rank + 2) for rank, piece in enumerate(scores)}
    return scores


class PieceCounter:
    """Best score and piece count of words under a unigram vocabulary."""

    def __init__(self, scores: dict[str, float]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.known: dict[str, tuple[float, int]] = {}
        self.held = 0

    def word(self, text: str) -> tuple[float, int]:
        best, pieces, unknown = [0.0], [0], [False]
        top, count, single, at = -math.inf, 0, False, 0
        # Matches come by their last character, the longest first.
        for end, (length, score) in chain(self.automaton.iter(text), [(len(text), (0, 0.0))]):
            while at < end:
                odd = not single and best[at] + self.unknown > top
                if odd:
                    top, count = best[at] + self.unknown, pieces[at] + (not unknown[at])
                best.append(top)
                pieces.append(count)
                unknown.append(odd)
                top, count, single, at = -math.inf, 0, False, at + 1
            if length:
                start = end + 1 - length
                if best[start] + score > top:
                    top, count = best[start] + score, pieces[start] + 1
                single = length == 1
        return best[-1], pieces[-1]

    def text(self, text: str | None) -> tuple[float, int]:
        """Sums over the text's words, each with the space before it."""
        if not text:
            return 0.0, 0
        words = text.replace(" ", SPACE).removeprefix(SPACE).split(SPACE)
        if self.held > _CACHE_CHARS:
            self.known, self.held = {}, 0
        for word in set(words).difference(self.known):
            self.known[word] = self.word(SPACE + word)
            self.held += len(word) + 100
        scores, pieces = zip(*map(self.known.__getitem__, words))
        return math.fsum(scores), sum(pieces)


@lru_cache(maxsize=1)
def _counter(pieces: Broadcast) -> PieceCounter:
    """The counter of this Python worker; the words it knows serve all its tasks."""
    return PieceCounter(pieces.value)


def count_pieces(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """The other columns of ``docs`` and, in place of ``text``, ``n_tokens`` and ``log_score``.

    Null and empty texts have no tokens and a score of 0.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(scores)  # as large as the vocabulary

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = _counter(pieces)
        found = np.array([counter.text(t) for t in batch.column("text").to_pylist()], dtype=float).reshape(-1, 2)
        kept = [c for c in batch.schema.names if c != "text"]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(found[:, 1].astype(np.int64)), pa.array(found[:, 0])],
            names=[*kept, "n_tokens", "log_score"],
        )

    return map_batches(docs, count, docs.drop("text").schema.add("n_tokens", "long").add("log_score", "double"))
