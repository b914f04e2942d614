"""Best and second-best cuts of many words at once.

The pieces form a trie in flat arrays, so that one array operation takes a step in the
lattices of all words.  The first places of all words are numbered first, then their second
places, and so on: a place's best cuts are complete before any piece that starts there is used.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from orderlens.llm.columns import gather, running

#: The trie's first row; row 0 belongs to pieces that no other continues.
ROOT = 1


class Lattice:
    """Cuts into ``pieces`` (score and id of each); any other character scores ``unknown`` and is spelled in ``byte_ids``."""

    def __init__(self, pieces: dict[str, tuple[float, int]], unknown: float, byte_ids: dict[int, int]):
        self.unknown, self.byte_ids = unknown, byte_ids
        codes = {c: code for code, c in enumerate(dict.fromkeys("".join(pieces)), 1)}
        self.codes = np.zeros(0x110000, np.int32)
        self.codes[[ord(c) for c in codes]] = list(codes.values())
        longer = defaultdict(list)
        for prefix in dict.fromkeys(piece[:size] for piece in pieces for size in range(1, len(piece) + 1)):
            longer[prefix[:-1]].append(prefix)
        # A row has a place for every character; rows overlap where their used places do not.
        rows, places, taken, row = {}, {}, set(), ROOT
        for prefix, found in longer.items():
            own = [codes[x[-1]] for x in found]
            while any(row + code in taken for code in own):
                row += 1
            rows[prefix] = row
            places.update((x, row + code) for x, code in zip(found, own))
            taken.update(row + code for code in own)
            row += 1
        self.row, self.next = np.zeros((2, row + len(codes) + 1), np.int32)
        self.score, self.piece = np.zeros(len(self.row)), np.full(len(self.row), -1, np.int32)
        for prefix, place in places.items():
            self.row[place], self.next[place] = rows[prefix[:-1]], rows.get(prefix, 0)
            self.score[place], self.piece[place] = pieces.get(prefix, (0.0, -1))

    def cuts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of the best cut of each word, how many each has, its score, and by how much it beats the second best.

        Of equal cuts the one with fewer pieces counts as better, then the one with the longer last piece.
        """
        letters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        place = np.arange(len(letters)) - np.repeat(ends - sizes, sizes + 1)
        order = np.argsort(place.astype(np.uint16) if sizes.max() < 2**16 else place, kind="stable")
        number = np.empty_like(order)
        number[order] = np.arange(len(order))
        after, ends = number[np.minimum(order + 1, len(order) - 1)], number[ends]
        letters, codes, firsts = letters[order], self.codes[letters[order]], running(np.bincount(place))
        codes[ends] = 0

        pieces = self._found(codes, after, np.delete(np.arange(len(order)), ends), firsts)
        best, second = np.full((2, len(order)), -np.inf)
        count, start, piece = np.zeros((3, len(order)), np.int32)
        best[:len(words)] = 0.0
        for at in range(1, len(firsts) - 1):
            # Longer pieces come first, so that they win a draw.
            for size in range(min(at, len(pieces)), 0, -1):
                begins, stops, scores, ids, bounds = pieces[size - 1]
                a, b = bounds[at - size], bounds[at - size + 1]
                if a == b:
                    continue
                begin, stop, score = begins[a:b], stops[a:b], scores[a:b]
                new, old, pieces_new = best[begin] + score, best[stop], count[begin] + 1
                second[stop] = np.maximum(np.maximum(np.minimum(new, old), second[stop]), second[begin] + score)
                better = np.flatnonzero((new > old) | ((new == old) & (pieces_new < count[stop])))
                changed = stop[better]
                best[changed], count[changed], start[changed], piece[changed] = new[better], pieces_new[better], begin[better], ids[a:b][better]

        stops = running(count[ends])
        path, begin = np.empty((2, stops[-1]), np.int32)
        at, slot = ends, stops[1:] - 1
        while len(at := at[live := at >= len(words)]):
            slot = slot[live]
            path[slot], begin[slot] = piece[at], start[at]
            at, slot = start[at], slot - 1
        ids, spelled = self._spelled(path, letters[begin])
        return ids, np.diff(spelled[stops]), best[ends], best[ends] - second[ends]

    def _found(self, codes: np.ndarray, after: np.ndarray, begin: np.ndarray, firsts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """For each length, the pieces of that length: where each begins and stops, its score and id, and how many begin before each place."""
        found, stop, row = [], begin, np.full(len(begin), ROOT, np.int32)
        while len(begin):
            at = row + codes[stop]
            stop, fits = after[stop], self.row[at] == row
            score, piece = self.score[at], self.piece[at]
            whole = fits & (piece >= 0)
            if not found:
                score, piece = np.where(whole, score, self.unknown), np.where(whole, piece, -1)
                whole = np.ones(len(whole), bool)
            whole = np.flatnonzero(whole)
            found.append((begin[whole], stop[whole], score[whole], piece[whole], np.searchsorted(begin[whole], firsts)))
            on = np.flatnonzero(fits & (self.next[at] > 0))
            begin, stop, row = begin[on], stop[on], self.next[at[on]]
        return found

    def _spelled(self, path: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids with those of its bytes for each character without a piece, and where each entry of ``path`` starts in them."""
        unknown = path < 0
        if not unknown.any():
            return path, np.arange(len(path) + 1)
        chars, which = np.unique(letters[unknown], return_inverse=True)
        spelled = [[self.byte_ids[b] for b in chr(c).encode()] for c in chars]
        known = path[~unknown]
        rows = np.empty(len(path), np.int64)
        rows[~unknown], rows[unknown] = np.arange(len(known)), len(known) + which
        return gather(np.concatenate([known, *spelled]).astype(np.int32), running([1] * len(known) + [len(x) for x in spelled]), rows)
