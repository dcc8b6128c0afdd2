"""Count the tokens of every text exactly as a SentencePiece model encodes it.

Long texts are encoded in overlapping chunks, whose tokens carry their offsets.  Two
neighbouring chunks are spliced at an offset where both have a token boundary and
where the model can't join across: no piece of the vocabulary has a space after
another character, so the end of a word always ends a token, and what follows doesn't
depend on what came before.  If an overlap holds no such offset, it is doubled, at
most until the chunk starts at the last splice, where the encoding is right by itself.

The same proof lets words be counted one by one, so each task encodes a word once
and remembers its number of tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.text import id_text, read_table

#: Characters of a chunk, and of its first overlap with the chunk before.
CHUNK = 1 << 15
OVERLAP = 1 << 8
#: Words that a task remembers for good; it meets the frequent ones first.
REMEMBERED = 1 << 19
SPACE = "▁"


class PieceCounter:
    """Counts the tokens of texts under one model, without begin, end or other added tokens."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        probe = "　Ａ ½"
        #: Whether words are encoded independently: no piece crosses into the next word, and spaces are kept as they are.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces) and self.model.decode(self.model.encode(probe)) == probe \
            and self.model.encode("a   b", out_type=str) == self.model.encode("a  ", out_type=str) + self.model.encode("b", out_type=str)
        self.known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.by_word and len(text) > self.chunk:
            return self.count_long(text)
        if not self.by_word or SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
            return len(self.model.encode(text))
        found = text.split(" ")
        new = list({w for w in found if w not in self.known})
        if new:
            self.known.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        total = sum(map(self.known.__getitem__, found))
        if len(self.known) > REMEMBERED:
            for w in new:
                del self.known[w]
        return total

    def begins(self, text: str, start: int, stop: int) -> np.ndarray:
        """Offsets in the whole text at which the tokens of one chunk begin."""
        if start and text[start] in (" ", SPACE):
            start += 1  # the model puts a space of its own before what it encodes
        chunk = text[start:stop]
        # the model's offsets count bytes: number them by the character they begin or belong to
        characters = np.cumsum((np.frombuffer(chunk.encode("utf-8", "replace"), np.uint8) & 0xC0) != 0x80) - 1
        found = np.fromiter((p.begin for p in self.model.encode(chunk, return_type="proto").pieces), np.int64)
        return start + np.append(characters, len(chunk))[found]

    def count_long(self, text: str) -> int:
        """Tokens of a text by overlapping chunks, spliced where a word ends in both."""
        total, spliced = 0, 0  # all tokens before the offset `spliced` are counted
        stop = min(len(text), self.chunk)
        left = self.begins(text, 0, stop)
        while stop < len(text):
            overlap, following = self.overlap, min(len(text), stop + self.chunk)
            while True:
                start = max(spliced, stop - overlap)
                right = self.begins(text, start, following)
                common = np.intersect1d(left, right)
                splice = max((int(o) for o in common if start < o < stop and _word_ends(text, o)), default=None)
                if splice is not None or start == spliced:
                    break
                overlap *= 2
            if splice is not None:
                total += int(np.sum(left < splice))
                spliced = splice
                left = right[right >= splice]
            else:  # the chunk starts at the last splice and so replaces the one before
                left = right
            stop = following
        return total + len(left)


def _word_ends(text: str, offset: int) -> bool:
    return text[offset] in (" ", SPACE) and text[offset - 1] not in (" ", SPACE)


def count_tokens(documents: DataFrame, model: bytes, limit: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row; null and empty texts have no bytes and no tokens.

    ``model`` is the content of a SentencePiece model file.  Rows are counted one by one
    where they lie; a text is never cut short.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(model)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": [counter.count(t) for t in batch["text"]]})

    sized = documents.select(id_text("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInPandas(counted, "doc_id string, n_bytes long, n_tokens long").withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "over_limit": F.col("n_tokens") > limit})


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the 32k piece vocabulary, and whether they exceed a context of 4,096."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return count_tokens(read_table(spark, folder, "documents"), file.read(), 4096)
