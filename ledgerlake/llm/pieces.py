"""Token ids under a SentencePiece vocabulary that was made by merging pairs, and texts from ids."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlake.sources.tables import SourceTables

SPACE = "▁"
#: Words remembered by a task, and the length up to which they are.
REMEMBERED, LONGEST = 500_000, 40
#: Order of a pair that forms no piece: after all others.
NO_PIECE = float("inf")


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class Remembered(dict):
    """Packed ids of words as ``merged`` finds them; short words are kept, up to a bounded number, those met lately longest."""

    def __init__(self, merged: Callable[[str], bytes]):
        super().__init__()
        self.merged = merged
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.earlier.get(word) or self.merged(word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED // 2:
                self.earlier = dict(self)
                self.clear()
            self[word] = found
        return found


class PairMerger:
    """Encodes text by merging neighbouring pieces, the best-scored pair first.

    In a short word the best pair is looked for anew after each merge. In a
    long one, all pairs of neighbours that form a piece wait in an agenda
    ordered by score, then by place. Where no piece has a space after another
    character, or letters beside other signs, the runs of a text can't
    influence each other and are merged one by one; a vocabulary that has
    such pieces gets the text as a whole.
    """

    def __init__(self, library: SentencePieceProcessor):
        self.library = library
        every = range(library.get_piece_size())
        if any(map(library.is_unused, every)) or not any(map(library.is_byte, every)):
            raise ValueError("the vocabulary needs a piece for each byte and no unused pieces")
        plain = {library.id_to_piece(i): i for i in every if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
        self.order = {piece: -library.get_score(i) for piece, i in plain.items()}
        self.ids = {piece: packed([i]) for piece, i in plain.items()}
        # A byte's piece reads <0x41>.
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): packed([i]) for i in every if library.is_byte(i)}
        self.begin, self.end = packed([library.bos_id()]), packed([library.eos_id()])
        letters = re.escape("".join(sorted({c for piece in self.ids for c in piece if c.isalpha()})))
        runs = re.compile(f"{SPACE}*(?:[{letters}]+|[^{SPACE}{letters}]+)|{SPACE}+").findall
        self.words = runs if all(len(runs(piece)) == 1 for piece in self.ids) else re.compile("(?s:.+)").findall
        self.known = Remembered(lambda word: self.merged(word) if len(word) <= LONGEST else self.merged_long(word))

    def encode(self, text: str) -> bytes:
        """Ids of a text with its begin and end marks, each as four bytes, the lowest first."""
        words = self.words(self.library.normalize(text))
        return b"".join([self.begin, *map(self.known.__getitem__, words), self.end])

    def merged(self, word: str) -> bytes:
        """Ids of a word; time grows with the square of its length."""
        parts, order = list(word), self.order.get
        pairs = list(map(order, map(str.__add__, parts, parts[1:]), repeat(NO_PIECE)))
        while pairs and (best := min(pairs)) != NO_PIECE:
            left = pairs.index(best)
            piece = parts[left] = parts[left] + parts.pop(left + 1)
            del pairs[left]
            if left < len(pairs):
                pairs[left] = order(piece + parts[left + 1], NO_PIECE)
            if left:
                pairs[left - 1] = order(parts[left - 1] + piece, NO_PIECE)
        return self.packed_parts(parts)

    def merged_long(self, word: str) -> bytes:
        """The same ids in time that hardly grows faster than the word."""
        parts, order, end = list(word), self.order, len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        pairs = map(str.__add__, parts, parts[1:])
        agenda = [(order[pair], left, left + 1, 2) for left, pair in enumerate(pairs) if pair in order]
        heapify(agenda)
        while agenda:
            _, left, right, length = heappop(agenda)
            # A pair is out of date once either side was merged with another piece.
            if not parts[left] or not parts[right] or len(parts[left]) + len(parts[right]) != length:
                continue
            parts[left] = piece = parts[left] + parts[right]
            parts[right] = ""
            after[left] = right = after[right]
            if right < end:
                before[right] = left
                if (pair := piece + parts[right]) in order:
                    heappush(agenda, (order[pair], left, right, len(pair)))
            if (other := before[left]) >= 0 and (pair := parts[other] + piece) in order:
                heappush(agenda, (order[pair], other, left, len(pair)))
        return self.packed_parts(filter(None, parts))

    def packed_parts(self, parts: Iterable[str]) -> bytes:
        return b"".join([self.ids.get(part) or b"".join(self.bytes[b] for b in part.encode()) for part in parts])


@lru_cache(maxsize=1)
def merger_of(model: bytes) -> PairMerger:
    """The merger of a vocabulary, kept with the words it remembers for the next task of the same process."""
    return PairMerger(SentencePieceProcessor(model_proto=model))


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``pieces``: the token ids of ``text``, the text that they decode to, and whether the library agrees.

    ``model`` is the content of a ``.model`` file. ``pieces.ids`` holds the ids
    as little-endian unsigned 32-bit integers, the layout of token files for
    training, with begin and end marks. ``pieces.agreed`` tells whether the
    library encodes the text alike. Null and empty texts have the two marks
    alone. All rows and columns of ``docs`` stay; one named ``pieces`` is
    replaced.
    """

    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        merger = merger_of(model)
        library = merger.library
        for batch in texts:
            rows = []
            for text in batch:
                ids = merger.encode(text)
                other = library.encode(text, add_bos=True, add_eos=True)
                agreed = ids == packed(other)
                rows.append((ids, library.decode(other if agreed else np.frombuffer(ids, "<u4").tolist()), agreed))
            yield pd.DataFrame(rows, columns=["ids", "decoded", "agreed"])

    run = F.pandas_udf(encoded, "ids binary, decoded string, agreed boolean", F.PandasUDFType.SCALAR_ITER)
    return docs.withColumn("pieces", run(F.coalesce("text", F.lit(""))))


def document_pieces(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text that they decode to.

    ``model_file`` defaults to the vocabulary in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        found = encode_texts(SourceTables(spark, source_dir).read("documents").select("doc_id", "text"), f.read())
    return found.select(
        "doc_id", (F.octet_length("pieces.ids") / 4).cast("long").alias("n_tokens"), F.sha2("pieces.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("pieces.decoded").cast("binary"), 256).alias("decoded_sha256"), F.col("pieces.agreed").alias("agreed"),
    )
