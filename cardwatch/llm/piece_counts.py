"""Token counts under a sentencepiece BPE model, without keeping token ids.

No piece of such a model holds a space after another character, so merges never
cross the start of a run of spaces.  Texts are cut there into pre-tokens.  The
pieces of each distinct pre-token are counted once; a document's count is the sum
of these over its pre-token frequencies.
"""

from __future__ import annotations

import re
from collections import Counter
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from .batches import with_text_columns

PRE_TOKEN = re.compile(" +[^ ]*")
#: Counted pre-tokens that a task keeps; beyond it, it starts anew.
KEPT_WORDS = 1_000_000


class PieceCounter:
    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        if any("▁" in self.model.id_to_piece(i).lstrip("▁") for i in range(self.model.get_piece_size())):
            raise ValueError("the model has pieces that cross words; its texts can't be cut at spaces")
        self.pieces: dict[str, int] = {}

    def count(self, texts: pa.Array) -> list[int]:
        # The model puts a space before each text that isn't empty, and writes spaces as U+2581.
        found = [Counter(PRE_TOKEN.findall(" " + t.replace("▁", " ")) if t else ()) for t in texts.to_pylist()]
        if len(self.pieces) > KEPT_WORDS:
            self.pieces = {}
        new = [*set().union(*found).difference(self.pieces)]
        # The first space of a pre-token is the one that the model adds; a lone space is one piece.
        self.pieces.update(zip(new, map(len, self.model.encode([w[1:] for w in new], num_threads=1))))
        self.pieces[" "] = 1
        return [sum(map(mul, map(self.pieces.__getitem__, f), f.values())) for f in found]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each whole text without begin and end tokens; 0 for null or empty."""
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        counter = PieceCounter(model.value)
        return lambda texts: [counter.count(texts)]

    return with_text_columns(docs, StructType([StructField("n_tokens", LongType())]), start)
