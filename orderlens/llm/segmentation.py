"""The n best ways to cut texts into the pieces of a SentencePiece vocabulary, and back.

All ways to cut a word form a lattice.  A forward Viterbi pass gives the best
score from the start to every place in it; a backward A* search takes these
scores as its heuristic.  As they are exact, the search finishes cuts in order of
score and expands nothing that a better cut does not need.

No piece holds a space after another character, so words are cut independently, with
all spaces before them, as some pieces are runs of spaces.  The forward pass takes the new words
of many texts together, and also tells what the second-best cut of each costs.  The n best cuts of a
document differ from its best one only in the words where that cost is least, so only these are searched.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.columns import gather, running, text_blocks
from orderlens.llm.lattice import Lattice
from orderlens.llm.pieces import default_vocabulary

SPACE = "▁"
#: How much worse than the worst piece a character outside the vocabulary scores.
UNKNOWN = 10.0
#: Bytes of words that a worker remembers; beyond this it drops those not met again, which changes no result.
REMEMBERED = 8_000_000
#: Bytes of text whose words are looked up at once, and whose cuts are spelled out at once; a longer text is handled alone.
LOOKED_UP, SPELLED = 1_500_000, 300_000
#: Bytes of new words that are cut together, and how many words are too few for that; as many of the longest are always cut one by one.
TOGETHER, ALONE = 200_000, 20
#: Words whose n best cuts a worker keeps, and the length of the longest of them.
KEPT, SHORT = 20_000, 40


class Pieces:
    """The pieces of a model with their scores; characters without a piece are spelled in bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) for i in size]
        names = [model.id_to_piece(i) for i in size]
        self.bytes = {int(names[i][3:5], 16): i for i in size if model.is_byte(i)}
        self.pieces = {names[i]: (model.get_score(i), i) for i in size if not special[i] and not model.is_byte(i)}
        if any(SPACE in name.lstrip(SPACE) for name in self.pieces):
            raise ValueError(f"{path} has pieces of several words, so words can't be cut one by one")
        if len(self.bytes) < 256:
            raise ValueError(f"{path} has no byte pieces, so it can't spell every text")
        self.longest = max(map(len, self.pieces))
        after_letter = {b for piece in self.pieces for a, b in zip(piece, piece[1:]) if a.isalpha()}
        self.trailing = "".join(c for c in ".,;:!?" if c not in after_letter)
        self.unknown = min(score for score, _ in self.pieces.values()) - UNKNOWN
        self.lattice = Lattice(self.pieces, self.unknown, self.bytes)
        content = [b"" if special[i] else bytes([int(names[i][3:5], 16)]) if model.is_byte(i) else names[i].replace(SPACE, " ").encode() for i in size]
        self.spelling = content
        self.content, self.starts = np.frombuffer(b"".join(content), np.uint8), running(np.array(list(map(len, content))))
        self.kept: dict[tuple[str, int], list[tuple[float, np.ndarray, bool]]] = {}
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.ends, self.score, self.gap = np.empty(0, np.int32), np.zeros(1, np.int64), np.empty(0), np.empty(0)
        #: Which words came up again since words were last dropped.
        self.again = np.empty(0, bool)

    def drop_rare(self) -> None:
        """Forget the words that did not come up again; of the others, which do is watched anew."""
        kept = np.flatnonzero(self.again)
        self.ids, self.ends = gather(self.ids, self.ends, kept)
        self.known, self.score, self.gap = self.known.take(pa.array(kept)), self.score[kept], self.gap[kept]
        self.again = np.zeros(len(kept), bool)

    def cuts(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """Scores and piece ids of the ``n`` best cuts of ``word``, best first."""
        size, pieces, longest = len(word), self.pieces, self.longest
        best = [0.0] + [-np.inf] * size
        into: list[list[tuple[float, int, int]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            here = best[start]
            for end in range(start + 1, min(size, start + longest) + 1):
                piece = pieces.get(word[start:end])
                if piece is None:
                    if end > start + 1:
                        continue
                    piece = (self.unknown, -1)
                into[end].append((piece[0], start, piece[1]))
                if here + piece[0] > best[end]:
                    best[end] = here + piece[0]
        found, order = [], 0
        queue = [(-best[size], 0, size, 0.0, None)]
        while queue and len(found) < n:
            _, _, at, after, path = heapq.heappop(queue)
            if not at:
                ids = []
                while path:
                    start, piece, path = path
                    ids += [piece] if piece >= 0 else [self.bytes[b] for b in word[start].encode()]
                found.append((after, ids))
                continue
            for score, start, piece in into[at]:
                order += 1
                heapq.heappush(queue, (-(best[start] + score + after), order, start, after + score, (start, piece, path)))
        return found

    def changes(self, word: str, n: int) -> list[tuple[float, np.ndarray, bool]]:
        """The ``n`` best cuts of ``word``: how far each scores below the best, its ids, and whether they spell the same as the best."""
        found = self.kept.get((word, n))
        if found is None:
            cuts = self.cuts(word, n)
            spelled = [b"".join([self.spelling[i] for i in ids]) for _, ids in cuts]
            found = [(score - cuts[0][0], np.array(ids, np.int32), x == spelled[0]) for (score, ids), x in zip(cuts, spelled)]
            if len(word) <= SHORT and len(self.kept) < KEPT:
                self.kept[word, n] = found
        return found

    def parts(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Each word with its leading space, apart from trailing punctuation that no piece joins to a letter."""
        words = pc.binary_join_element_wise(SPACE, words, "")
        if self.trailing:
            words = pc.replace_substring_regex(words, rf"(\pL)([{self.trailing}]+)$", r"\1 \2")
        split = pc.split_pattern(words, " ")
        return split.flatten(), np.asarray(split.offsets, dtype=np.int64)

    def rows(self, words: pa.Array) -> np.ndarray:
        """Rows of distinct parts of words in the table of best cuts, after adding the new ones."""
        at = pc.index_in(words, value_set=self.known)
        new = words.filter(pc.is_null(at))
        self.again[np.asarray(at.drop_null())] = True
        if len(new) and self.known.nbytes + new.nbytes > REMEMBERED:
            self.drop_rare()
            if self.known.nbytes + new.nbytes > REMEMBERED:
                self.forget()
            at = pc.index_in(words, value_set=self.known)
        rows = np.array(pc.fill_null(at, -1), dtype=np.int64)
        added = np.flatnonzero(rows < 0)
        if len(added):
            added = added[np.asarray(pc.array_sort_indices(pc.utf8_length(words.take(pa.array(added))), order="descending"))]
            rows[added] = len(self.known) + np.arange(len(added))
            self.add(words.take(pa.array(added)))
        return rows

    def add(self, words: pa.Array) -> None:
        """Add the best cuts of new words, longest first, to the table."""
        found = []
        for block in text_blocks([pa.record_batch({"text": x}) for x in (words[:ALONE], words[ALONE:])], size=TOGETHER):
            some = block["text"].to_pylist()
            found += [self.lattice.cuts(some)] if len(some) > ALONE else map(self.first_cut, some)
        ids, lengths, scores, gaps = map(np.concatenate, zip(*found))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        self.score, self.gap = np.concatenate([self.score, scores]), np.concatenate([self.gap, gaps])
        self.again = np.concatenate([self.again, np.zeros(len(words), bool)])
        self.known = pa.concat_arrays([self.known, words])

    def first_cut(self, word: str) -> tuple[np.ndarray, list[int], list[float], list[float]]:
        """What ``Lattice.cuts`` gives, for one word."""
        (score, ids), *others = self.cuts(word, 2)
        return np.array(ids, np.int32), [len(ids)], [score], [score - others[0][0] if others else np.inf]

    def decode(self, ids: np.ndarray) -> str:
        """The text that piece ids spell."""
        return gather(self.content, self.starts, ids)[0].tobytes().decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def pieces_of(path: str) -> Pieces:
    """This worker's table for one model file."""
    return Pieces(path)


def segment(docs: DataFrame, model: str | None = None, n: int = 3) -> DataFrame:
    """Encode every document in its ``n`` best cuts, score them, and decode them again.

    One row for each input row: doc_id, ids (of the best cut), scores and sizes
    (score and number of pieces of the n best cuts of the whole text, best first;
    fewer if it has fewer), restored (decoding each of the cuts gives the text back)
    and others (the ids of the second, third, ... best cut).
    A piece's score is the one in the model file, and a cut's score their sum.
    Missing and empty texts have no pieces and
    one cut.  A text that holds the vocabulary's own mark for a space is not
    restored, as the mark comes back as a space.  Rows may repeat and ids may be missing.
    """
    path = model or default_vocabulary("piece_bpe_32k.model")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(path)
        for block in text_blocks(batches, size=LOOKED_UP):
            texts = block["text"]
            split = pc.split_pattern(join_spaces(texts), " ")
            some = np.repeat(np.asarray(pc.binary_length(texts)) > 0, np.asarray(pc.list_value_length(split)))
            words = split.flatten().filter(pa.array(some)).dictionary_encode()
            starts = running(some)[np.asarray(split.offsets) - split.offsets[0].as_py()]
            parts, part_starts = pieces.parts(words.dictionary)
            parts = parts.dictionary_encode()
            rows, ends = gather(pieces.rows(parts.dictionary)[np.asarray(parts.indices)], part_starts, np.asarray(words.indices))
            starts = ends[starts]
            first = 0
            for part in text_blocks([block], size=SPELLED):
                yield spell(pieces, part, rows, starts[first:first + part.num_rows + 1])
                first += part.num_rows

    def spell(pieces: Pieces, block: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        rows, starts = rows[starts[0]:starts[-1]], starts - starts[0]
        ids, ends = gather(pieces.ids, pieces.ends, rows)
        at = ends[starts]
        spelled, letters = gather(pieces.content, pieces.starts, ids)
        totals, gaps = sum_between_floats(pieces.score[rows], starts), pieces.gap[rows]
        scores, sizes, restored, others = [], [], [], []
        for i, text in enumerate(block["text"].cast(pa.binary()).to_pylist()):
            a, b = starts[i], starts[i + 1]
            near = a + (np.argpartition(gaps[a:b], n - 1)[:n - 1] if b - a >= n else np.arange(b - a))
            # Score and size, each against the best cut, and the words that are cut otherwise.
            cuts = [(0.0, 0, ())]
            for word in np.sort(near).tolist():
                (_, best, _), *changes = pieces.changes(pieces.known[int(rows[word])].as_py(), n)
                cuts = heapq.nlargest(n, cuts + [(score + less, size + len(new) - len(best), (*changed, (word, new, spells)))
                                                 for score, size, changed in cuts for less, new, spells in changes],
                                      key=lambda cut: (cut[0], not cut[2], cut[1]))
            scores.append([totals[i] + score for score, _, _ in cuts])
            sizes.append([int(at[i + 1] - at[i]) + size for _, size, _ in cuts])
            others.append([_with_changes(ids, ends, a, b, changed) for _, _, changed in cuts[1:]])
            same = all(spells for _, _, changed in cuts for _, _, spells in changed)
            restored.append(same and spelled[letters[at[i]]:letters[at[i + 1]]].tobytes()[1:] == text)
        return pa.record_batch({"doc_id": block["doc_id"], "ids": _lists(pa.array(ids, pa.int32()), at),
                               "scores": pa.array(scores, pa.list_(pa.float64())), "sizes": pa.array(sizes, pa.list_(pa.int64())), "restored": restored,
                               "others": _lists(_lists(pa.array(np.concatenate([np.empty(0, np.int32), *(x for cuts in others for x in cuts)])),
                                                       running([len(x) for cuts in others for x in cuts])), running([len(cuts) for cuts in others]))})

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, ids array<int>, scores array<double>, sizes array<long>, restored boolean, others array<array<int>>")


def _with_changes(ids: np.ndarray, ends: np.ndarray, start: int, stop: int, changed: tuple[tuple[int, np.ndarray, bool], ...]) -> np.ndarray:
    """The ids of the words from ``start`` to ``stop``, with other ids for the words in ``changed``."""
    found, at = [], start
    for word, new, _ in changed:
        found += [ids[ends[at]:ends[word]], new]
        at = word + 1
    return np.concatenate([*found, ids[ends[at]:ends[stop]]])


def _lists(values: pa.Array, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)


def join_spaces(texts: pa.Array) -> pa.Array:
    """The same texts with the vocabulary's mark for every space but the first of a run; a text itself follows a space."""
    texts = pc.replace_substring(pc.replace_substring(texts, "  ", f" {SPACE}"), f"{SPACE} ", SPACE * 2)
    return pc.replace_substring_regex(texts, r"\A ", SPACE)


def sum_between_floats(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of real ``values`` in each stretch between consecutive ``starts``."""
    return np.where(np.diff(starts) > 0, np.add.reduceat(np.append(values, 0.0), starts[:-1]), 0.0)


def segmented_documents(spark: SparkSession, source: str) -> DataFrame:
    """The three best cuts of every text in the ``documents`` table in ``source``, with their scores."""
    return segment(spark.read.parquet(f"{source}/documents.parquet"))
