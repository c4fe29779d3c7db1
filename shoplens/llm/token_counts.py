"""Token counts of whole texts without making their ids.

A text splits into pre-tokens that the tokenizer never merges across: each
runs from the start of its leading spaces to the next space. A task counts the
pieces of each distinct pre-token once, joins these counts to the frequencies
of pre-tokens in each of its documents, and sums. Only the counts are kept.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import Memo

MODEL_FILE = "piece_bpe_32k.model"
#: No piece of the vocabulary has a space mark after another character.
PRE_TOKEN = re.compile(" *[^ ]+| +")
SPACE_MARK = "▁"


class PieceCounter:
    """Counts the pieces of pre-tokens with a sentencepiece model.

    The tokenizer puts a space before the text. A pre-token without leading
    space is therefore counted as it is where it starts the text; all others
    lose one space, which the tokenizer gives back.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
            raise ValueError("the vocabulary merges across spaces; texts cannot be split at them")
        self.known = Memo(lambda part: len(self.model.encode(part)))

    def count(self, text: str) -> int:
        """Pieces in ``text``, summed over its distinct pre-tokens."""
        if not text:
            return 0
        # A mark in the text itself reads as a space to the tokenizer.
        parts = Counter(PRE_TOKEN.findall(" " + text.replace(SPACE_MARK, " ")))
        return sum(n * self.known[part[1:]] if len(part) > 1 else n for part, n in parts.items())


def count_tokens(
    docs: DataFrame, model: str | None = None, *, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens) for every row.

    ``model`` is a sentencepiece file (by default the 32k piece vocabulary in
    the folder ``TOKENIZER_DIR``). Null and empty texts have no tokens.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(content)
        for batch in batches:
            counts = pa.array([counter.count(t.as_py() or "") for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    text = F.col(text_col)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), size.alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
