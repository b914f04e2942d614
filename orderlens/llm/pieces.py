"""Token ids of words, worked out once for each distinct pre-token.

A corpus repeats its words far more often than it brings new ones.  For
vocabularies that drop white space, a text's token ids are its words' ids laid
end to end, so each Python worker keeps the ids of the pre-tokens that it has
met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.columns import gather, split_words

#: Pre-tokens that a worker remembers; beyond this it starts afresh, which changes no result.
REMEMBERED = 1_500_000
#: Words of plain letters with trailing punctuation (no apostrophe): the letters
#: and the punctuation are always separate pre-tokens.
PLAIN_WORD = r"^([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)$"


def default_vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceTable:
    """Token ids by distinct pre-token, filled as words come in."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if ids("one two") != ids("one") + ids("two") or ids("one\n two") != ids("one two"):
            raise ValueError(f"{path} keeps white space, so its words can't be counted one by one")
        self.folds_case = ids("One, É.") == ids("one") + ids(",") + ids("é") + ids(".")
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _pretokens(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split plain words into lower-case letters and punctuation; leave others to the tokenizer."""
        if self.folds_case:
            apart = pc.replace_substring_regex(pc.utf8_lower(words), PLAIN_WORD, r"\1 \2")
            words = pc.if_else(pc.match_substring_regex(words, PLAIN_WORD), apart, words)
        return split_words(words)

    def _rows(self, pretokens: pa.Array) -> np.ndarray:
        """Row of each distinct pre-token in the table, after adding the new ones."""
        at = pc.index_in(pretokens, value_set=self.known)
        new = pretokens.filter(pc.is_null(at))
        if len(new):
            if len(self.known) + len(new) > REMEMBERED and len(self.known):
                self._forget()
                new = pretokens
            found, lengths = [self.ids], [np.diff(self.starts)]
            for start in range(0, len(new), 20_000):
                encoded = [x.ids for x in self.tokenizer.encode_batch_fast(new.slice(start, 20_000).to_pylist(), add_special_tokens=False)]
                lengths.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
                found.append(np.fromiter((i for ids in encoded for i in ids), np.uint32, lengths[-1].sum()))
            self.ids = np.concatenate(found)
            self.starts = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
            self.known = pa.concat_arrays([self.known, new])
            at = pc.index_in(pretokens, value_set=self.known)
        return np.asarray(at, dtype=np.int64)

    def _word_pretokens(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pretokens, starts = self._pretokens(words)
        coded = pretokens.dictionary_encode()
        return self._rows(coded.dictionary)[np.asarray(coded.indices)], starts

    def counts(self, words: pa.Array) -> np.ndarray:
        """Number of tokens of each distinct word."""
        rows, starts = self._word_pretokens(words)
        return np.diff(np.concatenate([[0], np.cumsum(np.diff(self.starts)[rows])])[starts])

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the distinct words, end to end, and where each word's ids start."""
        rows, starts = self._word_pretokens(words)
        ids, ends = gather(self.ids, self.starts, rows)
        return ids, ends[starts]


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    """This worker's table for one vocabulary file."""
    return PieceTable(path)
