"""Pack tokenised documents into as few training sequences as possible.

Documents are dealt to partitions of bounded size, and each is packed by best-fit
decreasing.  Dual-feasible functions give a lower bound for the number of sequences
a partition needs.  Where the packing meets the bound, it is proven minimal and
stays.  Other partitions give up the documents of their emptiest sequences; these
meet documents of other partitions and are packed again, as long as that saves sequences.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakeferry.llm.tables import stored, table

PARTITION_ROWS = 50_000
ROUNDS = 4
#: Emptiest sequences that a partition gives up for each one above its bound.
GIVEN_UP = 8
CACHED_WORDS = 500_000
#: Words that normal form C leaves as they are; U+0130 is left out, as its lower case is two characters.
_LATIN = re.compile("[^\u0130\u0180-\U0010ffff]*")
_LETTERS, _DIGITS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u017f", "0-9\xb2\xb3\xb9\xbc-\xbe"
#: Parts of such words, in lower case, that are encoded apart.
_PIECE = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[{_DIGITS}]|[^\x85\xa0{_LETTERS}{_DIGITS}]+")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long, part int, excess int"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Ids of words as packed bytes, for byte-level tokenizers that ignore case, drop white space and split letters, digits and marks."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {code: byte_level.pre_tokenize_str(chr(code))[0][0] for code in range(0x180)}

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = self.encode(word.lower())
        elif (word.isascii() or _LATIN.fullmatch(word)) and not self.added.search(word):
            pieces = _PIECE.findall(word.lower())
            ids = self.encode(word.translate(self.as_bytes)) if pieces == [word] else b"".join(map(self.__getitem__, pieces))
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, piece: str) -> bytes:
        """Merge a single piece, without the tokenizer's normalizer and splitter, which take longer than the merging."""
        return _packed([token.id for token in self.model.tokenize(piece)])


_loaded: dict[str, WordIds] = {}


def token_ids(texts: pa.Array, path: str) -> pa.Array:
    """The ids of each text, each as four little-endian bytes; every different word is looked up once."""
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    known = _loaded[path]
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    found = words.flatten().dictionary_encode()
    different = found.dictionary.to_numpy(zero_copy_only=False)
    ids = pa.array(map(known.__getitem__, different), pa.large_binary())
    if len(known) >= CACHED_WORDS:  # the words of these texts are the likeliest to come again
        recent = {word: known[word] for word in different[: CACHED_WORDS // 2] if word in known}
        known.clear()
        known.update(recent)
    by_text = pa.LargeListArray.from_arrays(words.offsets.cast(pa.int64()), ids.take(found.indices))
    return pc.binary_join(by_text, pa.scalar(b"", ids.type))


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """No packing of the lengths needs fewer sequences: the best of three families of dual-feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int((count * size).sum()) // capacity)
    many, total = np.append(np.cumsum(count[::-1])[::-1], 0), np.append(np.cumsum((count * size)[::-1])[::-1], 0)
    # Lengths under e count as nothing, those that leave room for less than e as a whole sequence.
    e = np.arange(1, capacity // 2 + 1)
    weight = many[capacity - e + 1] * capacity + total[e] - total[capacity - e + 1]
    best = max(best, -(-int(weight.max(initial=0)) // capacity))
    # Lengths are rounded down to multiples of capacity / (k + 1), which weigh 1 / k each.
    for k in range(1, 33):
        scaled = np.where((k + 1) * size % capacity == 0, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int((count * scaled).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sequence and offset of each length, longest first into the fullest sequence it fits; room left in each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, left = 0, []
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(left)
            left.append(capacity)
        sequence[i], offset[i] = at, capacity - room
        left[at] = room - length
        if not by_room[left[at]]:
            rooms |= 1 << left[at]
        by_room[left[at]].append(at)
    return sequence, offset, left


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """The documents' token spans of at most ``capacity``, with a checksum of the ids of each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), token_ids(batch.column("text"), tokenizer).to_pylist()):
                ids += bytes(4)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, PIECES)


def _packer(turn: int, capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset, left = best_fit(rows["length"].to_numpy(), capacity)
        gap = len(left) - lower_bound(rows["length"].to_numpy(), capacity)
        freed = np.zeros(len(left), np.int32)
        freed[np.argsort(-np.array(left), kind="stable")[: GIVEN_UP * gap]] = 1
        base = (turn << 56) + (int(rows["part"].iloc[0]) << 24)
        return rows.assign(sequence_id=base + sequence, offset=offset, excess=freed[sequence])

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """A row for each piece of a document: its token span and its place in a sequence of at most ``capacity`` tokens.

    A document is its ids, then id 0; a null text counts as empty.  Only longer ones
    are cut, into full pieces and a last one that may be shorter.  Every row of
    ``docs`` is packed, rows with equal or null ids too; no other column matters.
    """
    waiting = stored(tokenized_pieces(docs, tokenizer, capacity), "token-pieces")
    done, released = [], None
    for turn in range(ROUNDS):
        parts = max(1, -(-waiting.count() // PARTITION_ROWS))
        dealt = waiting.select(*(c.split()[0] for c in PIECES.split(", "))).withColumn(
            "part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(parts)).cast("int")
        )
        packed = stored(dealt.groupBy("part").applyInPandas(_packer(turn, capacity), PACKED), "packed-pieces")
        if released is not None and packed.select("sequence_id").distinct().count() >= released:
            done.append(waiting)
            break
        waiting = packed.where("excess = 1")
        released = waiting.select("sequence_id").distinct().count()
        done.append(packed.where("excess = 0"))
        if not released or parts == 1 or turn == ROUNDS - 1:
            done.append(waiting)
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.drop("part", "excess")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer)
