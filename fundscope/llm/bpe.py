"""Encoding texts with a trained byte-pair vocabulary, and decoding them.

Texts are cut into chunks where a rolling hash of the last characters says so,
so passages that documents share are cut alike and each chunk is encoded
once per worker. A cut may fall into a word. So the words beside it are joined again, out to the nearest
space after a visible character: no token spans such a place, and what stands on one side doesn't change
the tokens on the other, so the encodings of the pieces together are exactly that of the text.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from fundscope.llm.frames import map_batches, texts_of
from fundscope.llm.rolling import window_hashes

CONTEXT = 24
#: A cut at one position in 512, on average.
CUT_BITS = 9
#: Characters of chunks that a worker remembers, and that are encoded at once.
REMEMBERED = 4_000_000
AT_ONCE = 500_000
REMEMBERED_WORDS = 700_000
SPACE_AFTER_WORD = re.compile(r"(?<=[!-~\w])\x20")
WORD_END = re.compile(r"(?<=[!-~\w])(?=\x20)")
OTHER_SPACE = re.compile(r"\x20(?:\x20|\Z)|[^!-~\w\x20]\x20")


@cache
def _tokenizer(vocabulary: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    found = Tokenizer.from_str(vocabulary)
    found.no_truncation()
    found.no_padding()
    return found


def pieces(text: str) -> list[str]:
    """The text cut into chunks and the words that were joined again between them."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    hashes = window_hashes((codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), CONTEXT)
    cuts = np.flatnonzero(hashes >> np.uint64(64 - CUT_BITS) == 0) + CONTEXT
    out, done = [], 0
    for cut in cuts.tolist():
        if cut <= done:
            continue
        left = text.rfind(" ", done, cut)
        while left > done and not SPACE_AFTER_WORD.match(text, left):
            left = text.rfind(" ", done, left)
        right = SPACE_AFTER_WORD.search(text, cut)
        if right is None:
            break
        if left > done:
            out.append(text[done:left])
            done = left
        out.append(text[done:right.start()])
        done = right.start()
    out.append(text[done:])
    return out


def words_of_piece(piece: str) -> list[str]:
    """The piece cut before each space, or only at its sure places if some space follows none of the visible characters."""
    if OTHER_SPACE.search(piece):
        return WORD_END.split(piece)
    first, *others = piece.removeprefix(" ").split(" ")
    return [" " + first if piece.startswith(" ") else first, *(" " + word for word in others)]


class Encoder:
    """Encodes texts as the vocabulary's own tokenizer does, each remembered piece once."""

    def __init__(self, vocabulary: str):
        self.tokenizer = _tokenizer(vocabulary)
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.size = 0

    def _learn(self, new: list[str]) -> None:
        """Encode pieces, word by word where they can be cut so; words are remembered too."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        cut = [words_of_piece(piece) for piece in new]
        unknown = [word for word in dict.fromkeys(chain.from_iterable(cut)) if word not in self.words]
        for word, found in zip(unknown, self.tokenizer.encode_batch_fast(unknown, add_special_tokens=False)):
            self.words[word] = np.array(found.ids, "<u4").tobytes()
        for piece, words in zip(new, cut):
            self.known[piece] = b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        cut = pieces(text)
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        new, length = [], 0
        for piece in dict.fromkeys(cut):
            if piece not in self.known:
                new.append(piece)
                length += len(piece)
                if length > AT_ONCE:
                    self._learn(new)
                    self.size += length
                    new, length = [], 0
        self._learn(new)
        self.size += length
        return b"".join(map(self.known.__getitem__, cut))


@cache
def encoder_for(vocabulary: str) -> Encoder:
    """The worker's encoder, which serves one task after another with all that it remembers."""
    return Encoder(vocabulary)


def _vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


KINDS = {"binary": (BinaryType(), pa.binary()), "string": (StringType(), pa.string())}


def _with_column(df: DataFrame, source: str, name: str, kind: str, make) -> DataFrame:
    """``df`` with column ``name`` computed from column ``source`` in its place, or added last."""
    rows = df.select(*(F.col(c) for c in df.columns if c.lower() != name.lower() or c == source))
    at = rows.columns.index(source)

    def add(batches):
        function = make()
        for batch in batches:
            new = pa.array((function(v) for v in texts_of(batch.column(at))),
                           type=KINDS[kind][1])
            yield pa.RecordBatch.from_arrays([*batch.columns, new], names=[*batch.schema.names, name])

    return map_batches(rows, add, StructType([*rows.schema.fields, StructField(name, KINDS[kind][0])]))


def encode(docs: DataFrame, vocabulary_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the tokens of each whole text in ``ids_col``, as packed little-endian unsigned 32-bit integers.

    ``vocabulary_path`` names a file of the ``tokenizers`` library; Spark's driver reads it. Null and
    empty texts have no tokens. A column that is named like ``ids_col`` is replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(_vocabulary(vocabulary_path))
    return _with_column(docs, text_col, ids_col, "binary", lambda: encoder_for(vocabulary.value).encode)


def token_bytes(tokenizer) -> list[bytes]:
    """The bytes of each token. Byte-level vocabularies write a byte that isn't printable as a character from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    signs = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [bytes(signs[c] for c in token) if all(c in signs for c in token) else token.encode() for token in tokens]


def decode(docs: DataFrame, vocabulary_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of the tokens in ``ids_col``, special tokens included, in ``text_col``.

    Null and empty tokens give an empty text. Tokens that end within a character give U+FFFD there.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(_vocabulary(vocabulary_path))

    def decoder():
        table = token_bytes(_tokenizer(vocabulary.value))
        return lambda ids: b"".join(map(table.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")

    return _with_column(docs, ids_col, text_col, "string", decoder)
