"""Token counts of whole texts under a public tokenizer.

A corpus repeats its words far more often than it invents new ones. So each
distinct pre-token is split into pieces once per worker, its number of pieces is
joined to the pre-token frequencies of every document, and the products are
summed. Token ids are never kept.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from quotemart.llm.documents import id_and_text, slices
from quotemart.llm.text import utf8

_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, n_distinct long"


# Longer pre-tokens, in bytes, hardly come again: in scripts without blanks they are whole sentences.
_LONGEST_KNOWN = 64
# ASCII marks that may follow a word; a tokenizer that drops white space splits them off.
_MARKS = b".,;:!?)]}\"|$%&*#"


class PieceCounts:
    """Number of pieces of each pre-token, worked out when first asked for.

    At most about ``most`` pre-tokens are remembered; when there are more, the
    count starts afresh. Long ones are forgotten at the next call.
    """

    def __init__(self, tokenizer_json: str, most: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._most, self._known, self._long = most, {}, []

    def count(self, words: list[bytes]) -> list[int]:
        texts = [w.decode("utf-8", "replace") for w in words]
        return [len(e) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, frequencies: list[Counter]) -> dict[bytes, int]:
        """Pieces of all pre-tokens in ``frequencies``, among others."""
        for word in self._long:
            del self._known[word]
        if len(self._known) > self._most:
            self._known = {}
        known = self._known
        marked, new = [], set()
        for word in set().union(*frequencies) - known.keys():
            bare = word.rstrip(_MARKS)
            if len(bare) < len(word) and bare.isalpha():  # a plain word and marks: the parts are better known
                marked.append((word, bare, word[len(bare) :]))
                new.update(marked[-1][1:])
            else:
                new.add(word)
        rest = list(new - known.keys())
        for i in range(0, len(rest), 10_000):
            part = rest[i : i + 10_000]
            known.update(zip(part, self.count(part), strict=True))
        known.update((word, known[bare] + known[marks]) for word, bare, marks in marked)
        self._long = [word for word in {*rest, *(m[0] for m in marked)} if len(word) > _LONGEST_KNOWN]
        return known


@lru_cache(maxsize=1)
def _piece_counts(tokenizer_json: str) -> PieceCounts:
    """One table for all tasks that a Python worker runs."""
    return PieceCounts(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens) and n_distinct pre-tokens.

    ``tokenizer_file`` is a tokenizer of the ``tokenizers`` library that drops
    white space, as no token then crosses it and the runs between it are the
    pre-tokens; any other is refused with ValueError. Only the driver reads
    the file. Special strings inside texts count as the tokenizer has them by
    default. A null text counts as empty: 0 bytes, 0 tokens. Repeated rows are
    counted one by one; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    if PieceCounts(tokenizer_json).count([b" ", b"a", b"a \n a", b"a."]) != [0, 1, 2, 2]:
        raise ValueError(f"{tokenizer_file} keeps white space: its counts can't be summed over pre-tokens")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches):
        pieces = _piece_counts(shared.value)
        for batch in slices(batches):
            texts = utf8(batch.column(1))
            frequencies = [Counter(t.split()) for t in texts]
            known = pieces.learn(frequencies)
            tokens = [sum(n * known[w] for w, n in f.items()) for f in frequencies]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                    pa.array([len(f) for f in frequencies], pa.int64()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit", "n_distinct"],
            )

    return id_and_text(docs).mapInArrow(count, _SCHEMA)
