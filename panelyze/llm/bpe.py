"""Byte-level BPE: encode texts into token ids with character offsets, and decode them.

The vocabulary is a file of ranks (a base64 token and its rank on each line). A rank
file names only merged tokens, so the merges are derived from it: every way to cut a
token into two known tokens is a merge, and merges are ordered by the rank of their
result. Texts go through the ``tokenizers`` library in Arrow batches.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.llm.tables import freeing

#: How a text is cut into pieces before merging: contractions, words, numbers, marks, white space.
SPLIT_PATTERN = r"""'(?:s|t|re|ve|m|ll|d)| ?(?:\p{L}++|\p{N}++|[^\s\p{L}\p{N}]++)|\s+(?!\S)|\s+"""

#: Texts are encoded in slices of so many rows, and of so many characters where texts are long.
SLICE_ROWS = 256
SLICE_CHARS = 1_000_000

#: Encoded pieces that a task remembers; beyond that it forgets them all and starts again.
REMEMBERED = 200_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code points
    from 256 on, in byte order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """The definition of a ``tokenizers`` BPE model that merges within pieces by these ranks."""
    chars = byte_characters()

    def shown(token: bytes) -> str:
        return "".join(chars[b] for b in token)

    merges = []
    for token, rank in ranks.items():
        cuts = [(token[:i], token[i:]) for i in range(1, len(token))]
        known = [(ranks[a], ranks[b], a, b) for a, b in cuts if a in ranks and b in ranks]
        merges += [(rank, *cut) for cut in sorted(known)]
    merges.sort(key=lambda m: m[:3])
    return json.dumps(
        {
            "version": "1.0",
            "truncation": None,
            "padding": None,
            "added_tokens": [],
            "normalizer": None,
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": False,
                "use_regex": False,
            },
            "post_processor": None,
            "decoder": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False},
            "model": {
                "type": "BPE",
                "dropout": None,
                "unk_token": None,
                "continuing_subword_prefix": None,
                "end_of_word_suffix": None,
                "fuse_unk": False,
                "byte_fallback": False,
                "ignore_merges": False,
                "vocab": {shown(t): r for t, r in ranks.items()},
                "merges": [[shown(a), shown(b)] for _, _, _, a, b in merges],
            },
        }
    )


class PieceEncoder:
    """Encodes texts piece by piece; a piece that comes again is looked up instead."""

    def __init__(self, definition: str, pattern: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.pieces = regex.compile(pattern).findall
        self.ids: dict[str, bytes] = {}
        self.spans: dict[str, list[tuple[int, int]]] = {}

    def _learn(self, pieces: set[str], offsets: bool) -> None:
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
            self.spans.clear()
        new = list(pieces.difference(self.spans if offsets else self.ids))
        encode = self.tokenizer.encode_batch if offsets else self.tokenizer.encode_batch_fast
        for at in range(0, len(new), 5_000):
            some = new[at : at + 5_000]
            for piece, e in zip(some, encode(some, add_special_tokens=False), strict=True):
                self.ids[piece] = np.array(e.ids, dtype="<u4").tobytes()
                if offsets:
                    self.spans[piece] = e.offsets

    def encode(self, texts: list[str], offsets: bool) -> list[tuple[bytes, list[int], list[int]]]:
        """The packed ids of each text, and the first character and the end of each token."""
        if len(texts) > 1 and sum(map(len, texts)) <= SLICE_CHARS:
            cut = [[self.pieces(text)] for text in texts]
            self._learn({p for parts in cut for p in parts[0]}, offsets)
            return [self._joined(parts, offsets) for parts in cut]
        return [self._joined(self._cut(text, offsets), offsets) for text in texts]

    def _cut(self, text: str, offsets: bool) -> Iterator[list[str]]:
        for part in _slices(text):
            pieces = self.pieces(part)
            self._learn(set(pieces), offsets)
            yield pieces

    def _joined(self, parts: Iterable[list[str]], offsets: bool) -> tuple[bytes, list[int], list[int]]:
        packed, starts, ends, base = [], [], [], 0
        for pieces in parts:
            packed.append(b"".join(map(self.ids.__getitem__, pieces)))
            for piece in pieces if offsets else ():
                starts += [base + a for a, _ in self.spans[piece]]
                ends += [base + b for _, b in self.spans[piece]]
                base += len(piece)
        return b"".join(packed), starts, ends


def _slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """Cut a long text before white space that follows other text.

    No piece of the split pattern spans such a place, so the slices encode as the whole does.
    """
    start = 0
    while len(text) - start > size:
        cut = start + size
        while cut < len(text) and not (text[cut].isspace() and not text[cut - 1].isspace()):
            cut += 1
        if cut == len(text):
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def decode_ids(packed: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join([tokens[i] for i in np.frombuffer(packed, "<u4").tolist()])


def _token_table(ranks: dict[bytes, int]) -> list[bytes]:
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def encode(
    docs: DataFrame, ranks_path: str, *, pattern: str = SPLIT_PATTERN, offsets: bool = True, decoded: bool = False
) -> DataFrame:
    """Token ids of every ``text``: one row per input row.

    Returns ``doc_id``, ``token_ids`` (binary: the ids as little-endian unsigned 32-bit
    integers) and, with ``offsets``, ``token_starts`` and ``token_ends``: the characters
    of the text that each token covers. A character whose bytes fall into several tokens
    is covered by each of them. With ``decoded``, the ids are also turned back into bytes
    in the same pass, to check them.

    A null or empty text has no tokens. Rows that repeat are each encoded, an empty table
    gives an empty result, and other columns of ``docs`` are not read.
    """
    ranks = read_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json(ranks), _token_table(ranks)))
    fields = [docs.schema["doc_id"], T.StructField("token_ids", T.BinaryType())]
    if offsets:
        fields += [T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("token_starts", "token_ends")]
    if decoded:
        fields.append(T.StructField("decoded", T.BinaryType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, tokens = shared.value
        encoder = PieceEncoder(definition, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids, starts, ends = zip(*encoder.encode(texts, offsets), strict=True)
                columns = [part.column(0), pa.array(ids, pa.binary())]
                if offsets:
                    columns += [pa.array(x, pa.list_(pa.int32())) for x in (starts, ends)]
                if decoded:
                    columns.append(pa.array([decode_ids(x, tokens) for x in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return docs.select("doc_id", "text").mapInArrow(freeing(run), T.StructType(fields))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add what ``token_ids`` decode to: ``decoded`` (bytes) and ``decoded_text``.

    Tokens can split a character, so the bytes of all tokens are joined before they are
    read as text. Bytes that are not whole characters (ids cut off in the middle of one)
    become U+FFFD in the text and stay as they are in ``decoded``. Null ids decode to
    nothing. The other columns of ``encoded`` are kept; columns named as the new ones are replaced.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast(_token_table(read_ranks(ranks_path)))

    @F.pandas_udf(T.BinaryType())
    def joined(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: decode_ids(x or b"", tokens.value))

    with_bytes = encoded.withColumn("decoded", joined("token_ids"))
    return with_bytes.withColumn("decoded_text", F.make_valid_utf8(F.col("decoded").cast("string")))
