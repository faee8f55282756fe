"""SentencePiece segmentation into the N best piece sequences, and back to text.

Every piece that matches somewhere in a text is an edge of a lattice. A
forward Viterbi pass gives the best score up to each position. These scores
are exact heuristics for an A* search from the end backwards, which yields
segmentations in the order of their scores.

Where no piece of the model crosses a boundary, as between words, the parts
on both sides are segmented one by one. A text's next-best segmentations
differ from its best only in the parts that lose least by it, so the search
runs for these. Frequent parts are segmented once per task.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterable
from itertools import accumulate, chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.workers import add_columns, kept
from eventlake.session import read_table

SPACE = "▁"
#: Segmentations of each text that are scored.
BEST = 4
#: Words whose segmentations a Python worker keeps.
KEPT_WORDS = 1 << 19
#: Longer words are rare, and not kept.
KEPT_LENGTH = 64
#: Decimals to which the scores of two segmentations of a word are compared.
DIGITS = 6
#: What a character without a piece costs more than the rarest piece.
UNKNOWN_PENALTY = 10.0

#: Ways to cut a text into parts, finest first; a model uses the first that cuts none of its pieces.
_PARTS = [
    re.compile(f"{SPACE}*[^\\W\\d_¹²³¼½¾]+|{SPACE}*(?:(?!{SPACE})[\\W\\d_¹²³¼½¾])+|{SPACE}+"),
    re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"),
    re.compile(".+", re.S),
]


_priority = itemgetter(0, 1)


class PieceModel(dict):
    """Pieces and scores of a model file; as a dict, it keeps the segmentations of words seen.

    Unigram models, for which the lattice search is made, score pieces by
    log-probability. Byte-pair models only rank them, so their pieces score as
    Zipf's law has it: minus the log of the rank. The best segmentation by
    these scores is not the one that merging pairs by rank gives.
    """

    def __init__(self, path: str, best: int = BEST):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.best, ids = best, range(model.vocab_size())
        #: What other segmentations of words seen lose against the best, and their ids.
        self.others: dict[str, list[tuple[float, tuple[int, ...]]]] = {}
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ranked = all(model.get_score(i).is_integer() for i in plain)
        self.scores = {self.pieces[i]: (-math.log(k + 2) if ranked else model.get_score(i), i) for k, i in enumerate(plain)}
        # Beginnings of pieces that are none themselves have no edge.
        self.edge: dict[str, tuple | None] = {p[:n]: None for p in self.scores for n in range(1, len(p))}
        self.edge |= {piece: (len(piece), score, (i,)) for piece, (score, i) in self.scores.items()}
        self.parts = next(cut.findall for cut in _PARTS if all(cut.fullmatch(p) for p in self.scores))
        self.worst = min(s for s, _ in self.scores.values()) - UNKNOWN_PENALTY
        raw = {i: bytes([b]) for b, i in self.bytes.items()}
        self.raw = [raw.get(i) or p.encode() for i, p in enumerate(self.pieces)]

    def lattice(self, word: str) -> tuple[list[list[tuple[int, float, tuple[int, ...]]]], list[float]]:
        """For each position, the pieces that end there (length, score and ids), and the best score from the start to it."""
        n, get = len(word), self.edge.get
        ending: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(n + 1)]
        ahead = [0.0] + [-math.inf] * n
        for i, letter in enumerate(word):
            so_far = ahead[i]
            piece, j = get(letter, False), i + 1
            if not piece:
                ids = tuple(self.bytes.get(b, self.unknown) for b in letter.encode("utf-8", "replace"))
                ending[j].append((1, self.worst, ids))
                ahead[j] = max(ahead[j], so_far + self.worst)
            while piece is not False:
                if piece:
                    ending[j].append(piece)
                    total = so_far + piece[1]
                    if total > ahead[j]:
                        ahead[j] = total
                if j == n:
                    break
                j += 1
                piece = get(word[i:j], False)
        return ending, ahead

    def search(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """Score and ids of the best segmentations of ``word``, best first.

        Every path in the queue stands for the segmentations that end in it,
        and its priority is the exact score of the best of them. So no more
        paths have to wait than segmentations are still wanted. Among equal
        priorities, the path that has come farthest goes on; scores are
        rounded for this, as their sums depend on the order of the pieces.
        """
        ending, ahead = self.lattice(word)
        found: list[tuple[float, tuple[int, ...]]] = []
        waiting: list[tuple] = [(-round(ahead[-1], DIGITS), len(word), 0.0, None)]
        while waiting and len(found) < self.best:
            _, j, behind, path = waiting.pop(0)
            if j == 0:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((behind, tuple(ids)))
                continue
            for n, score, piece in ending[j]:
                total = behind + score
                waiting.append((-round(total + ahead[j - n], DIGITS), j - n, total, (piece, path)))
            waiting.sort(key=_priority)
            del waiting[self.best - len(found) :]
        return found

    def __missing__(self, word: str) -> tuple[float, float, tuple[int, ...]]:
        """Score of the best segmentation of ``word``, what the second best loses, and the ids of the best."""
        ending, ahead = self.lattice(word)
        behind = [-math.inf] * len(word) + [0.0]
        chosen, second, at = [], -math.inf, len(word)
        for j in range(len(word), 0, -1):
            rest, on_path = behind[j], j == at
            for n, score, ids in ending[j]:
                i = j - n
                total = rest + score
                if total > behind[i]:
                    behind[i] = total
                total += ahead[i]
                if on_path and at == j and ahead[i] + score == ahead[j]:
                    chosen.append(ids)
                    at = i
                elif total > second:
                    second = total
        found = ahead[-1], ahead[-1] - second, tuple(chain.from_iterable(reversed(chosen)))
        if len(self) < KEPT_WORDS and len(word) <= KEPT_LENGTH:
            self[word] = found
        return found

    def choices(self, text: str) -> tuple[list[str], list[tuple[int, ...]], list[tuple[float, dict[int, tuple[int, ...]]]]]:
        """The parts of ``text``, the ids of each, and the best segmentations: score and the parts with other ids, best first."""
        if not text:
            return [], [], [(0.0, {})]
        words = self.parts(SPACE + text.replace(" ", SPACE))
        scores, losses, ids = zip(*map(self.__getitem__, words))
        total = sum(scores)
        combined: list[tuple[float, dict[int, tuple[int, ...]]]] = [(0.0, {})]
        for loss, k in heapq.nsmallest(self.best - 1, zip(losses, range(len(words)))):
            if loss < math.inf:
                others = self.others.get(words[k])
                if others is None:
                    others = [(max(0.0, scores[k] - s), c) for s, c in self.search(words[k]) if c != ids[k]][: self.best - 1]
                    if len(self.others) < KEPT_WORDS and len(words[k]) <= KEPT_LENGTH:
                        self.others[words[k]] = others
                more = [(lost + loses, taken | {k: c}) for lost, taken in combined for loses, c in others]
                combined = heapq.nsmallest(self.best, combined + more, key=lambda x: x[0])
        return words, ids, [(total - lost, taken) for lost, taken in combined]

    def encode(self, text: str) -> list[tuple[float, list[int]]]:
        """Score and ids of the best segmentations of ``text``, best first; an empty text has one, of no pieces."""
        _, ids, found = self.choices(text)
        return [(score, [i for k, own in enumerate(ids) for i in taken.get(k, own)]) for score, taken in found]

    def spell(self, ids: Iterable[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.raw.__getitem__, ids))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; bytes that form no character are replaced."""
        return self.spell(ids).decode("utf-8", "replace").replace(SPACE, " ")[1:]


def _model(name: str) -> PieceModel:
    return kept(__name__, name, lambda: PieceModel(SparkFiles.get(name)))


def encode(docs: DataFrame, model: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) of ``docs`` with ``pieces`` (ids of the best segmentation), ``best_scores``, ``alternatives`` and ``round_trip``.

    ``model`` is the path of a model file on the driver; Spark ships it to
    the executors. ``best_scores`` has the scores of up to ``BEST``
    segmentations, ``alternatives`` all but the best, in the same order, each
    as its changes to ``pieces``: from ``at`` on, ``length`` ids give way to
    ``ids`` (see :func:`segmentation`). ``round_trip`` tells whether all of
    them decode to the text; only those of texts that hold the space mark
    U+2581 do not. A null text has nulls. Time and memory grow with the length
    of a text, also of one without spaces. Columns that bear one of the new
    names are replaced.
    """
    name = os.path.basename(model)
    docs.sparkSession.sparkContext.addFile(model)

    def make(texts: pa.Array) -> list[pa.Array]:
        ids, scores, others, same, own = [], [], [], [], _model(name)
        for body in texts.to_pylist():
            if body is None:
                ids.append(None), scores.append(None), others.append(None), same.append(None)
                continue
            words, parts, found = own.choices(body)
            starts = list(accumulate(map(len, parts), initial=0)) if len(found) > 1 else []
            changes = [[(starts[k], len(parts[k]), new) for k, new in sorted(taken.items())] for _, taken in found[1:]]
            ids.append(np.fromiter(chain.from_iterable(parts), np.int32))
            scores.append([score for score, _ in found])
            others.append(changes)
            changed = {(k, new) for _, taken in found[1:] for k, new in taken.items()}
            same.append(own.decode(chain.from_iterable(parts)) == body and all(own.spell(new) == own.spell(parts[k]) for k, new in changed))
        kind = pa.list_(pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))
        return [pa.array(ids, pa.list_(pa.int32())), pa.array(scores, pa.list_(pa.float64())), pa.array(others, kind), pa.array(same, pa.bool_())]

    added = {
        "pieces": "array<int>", "best_scores": "array<double>",
        "alternatives": "array<array<struct<at:int,length:int,ids:array<int>>>>", "round_trip": "boolean",
    }
    return add_columns(docs, text, docs.columns if keep is None else keep, added, make)


def segmentation(n: int) -> Column:
    """The ids of the ``n``-th best segmentation (from 1) of encoded texts, null if there are fewer."""
    best, changes = F.col("pieces"), F.get("alternatives", F.lit(n - 2))
    if n == 1:
        return best
    # From the last change to the first, so that the places of the others still hold.
    return F.when(changes.isNotNull(), F.aggregate(F.reverse(changes), best, lambda ids, c: F.concat(
        F.slice(ids, F.lit(1), c["at"]), c["ids"], F.slice(ids, c["at"] + c["length"] + 1, F.size(ids))
    )))


def decode(encoded: DataFrame, model: str, pieces: str = "pieces") -> DataFrame:
    """``encoded`` with ``text``, decoded from ``pieces``; null pieces give null."""
    name = os.path.basename(model)
    encoded.sparkSession.sparkContext.addFile(model)

    def make(ids: pa.Array) -> list[pa.Array]:
        return [pa.array([None if i is None else _model(name).decode(i) for i in ids.to_pylist()], pa.string())]

    return add_columns(encoded, pieces, encoded.columns, {"text": "string"}, make)


def piece_model() -> str:
    """The default model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark, folder: str, model: str | None = None) -> DataFrame:
    """The piece ids of every document, with the scores of its best segmentations."""
    return encode(read_table(spark, folder, "documents").select("doc_id", "text"), model or piece_model(), keep=["doc_id"])
