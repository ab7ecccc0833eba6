"""Exact token counts of texts and of their prefixes, without encoding any prefix anew.

Byte-pair encoding has a property that allows dynamic programming over prefixes:
the encoding of a prefix is the encoding of a shorter one and a last token, and
only one last token is possible, the one that the encoder also leaves apart from the
token before it.  One pass over a word so gives the count at each of its prefixes.
A text's counts add up over its words.
"""

from __future__ import annotations

import os
import re
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeferry.llm.tables import put, table

#: Parts whose totals a worker remembers, and token pairs.
CACHED = 1_000_000
#: Longest prefix whose last token is remembered, as other words begin alike.
SHARED = 16
#: Words, the marks after them, anything else between spaces, and line feeds.
_CHUNK = re.compile(r" ?[^\W\d_]++(?=[ \n,.]|\Z)|[,.]+(?=[ \n]|\Z)| ?[^ \n]+|\n")
#: White space whose split depends on what surrounds it.
_IRREGULAR = re.compile(r"\s\s|\s\Z")


class PrefixCounter:
    """Token counts under a byte-level BPE tokenizer file; special strings in a text count as one token."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.apart = _Apart(self.tokenizer)
        self.last_tokens: dict[str, str] = {}
        self.chunks = _Totals(self)

    def prefixes(self, piece: str) -> list[int]:
        """Tokens of each prefix of a piece, from the empty one on; a piece has a character for each byte."""
        counts, last = [0], [""]
        for end in range(1, len(piece) + 1):
            token = self.last_tokens.get(piece[:end]) if end <= SHARED else None
            if token is None:
                # Mostly the last token grows.  As only one last token fits, any order finds it.
                for start in chain((end - 1 - len(last[-1]),), range(end - 1, -1, -1)):
                    token = piece[start:end]
                    if token in self.vocabulary and self.apart[last[start], token]:
                        break
                if end <= SHARED:
                    self.last_tokens[piece[:end]] = token
            counts.append(counts[end - len(token)] + 1)
            last.append(token)
        if len(self.last_tokens) >= CACHED:
            self.last_tokens.clear()
        return counts

    def split(self, text: str) -> list[tuple[str, int]]:
        """Pieces that are encoded apart, with the place in the text where each ends."""
        return [(piece, span[1]) for piece, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def parts(self, text: str) -> list[str]:
        """Parts of the text whose counts add up, as large as a word or larger."""
        if self.special.search(text):
            out, at = [], 0
            for found in self.special.finditer(text):
                out += [text[at : found.start()], found.group()]
                at = found.end()
            return [x for x in [*out, text[at:]] if x]
        return [text] if _IRREGULAR.search(text) else _CHUNK.findall(text)

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of the text, and characters of its longest prefix of at most ``budget`` tokens.

        A prefix that is not the whole text ends inside or after a word, not in white space.
        """
        parts = self.parts(text)
        sizes = list(map(self.chunks.__getitem__, parts))
        total = sum(sizes)
        return total, len(text) if total <= budget else self._cut(text, parts, sizes, budget)

    def _cut(self, text: str, parts: list[str], sizes: list[int], budget: int) -> int:
        crossing = next(i for i, n in enumerate(accumulate(sizes)) if n > budget)
        at, used = sum(map(len, parts[:crossing])), sum(sizes[:crossing])
        best = begin = at
        if self.special.fullmatch(parts[crossing]):
            return len(text[:best].rstrip())
        for piece, end in self.split(parts[crossing]):
            counts, size = self.prefixes(piece), 0
            for place in range(begin, at + end):
                size += len(text[place].encode())
                whole = place + 1 == at + end
                if used + counts[size] <= budget and not text[place].isspace() and (whole or piece[0] != "'"):
                    best = place + 1
            used, begin = used + counts[-1], at + end
            if used > budget:
                break
        return len(text[:best].rstrip())


class _Apart(dict):
    """Whether the encoder leaves a token apart from the one before it ("" at the start of a piece)."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenize = tokenizer.model.tokenize

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= CACHED:
            self.clear()
        before, token = pair
        tokens = [t.value for t in self.tokenize(before + token)]
        self[pair] = apart = tokens == ([before, token] if before else [token])
        return apart


class _Totals(dict):
    def __init__(self, counter: PrefixCounter):
        self.counter = counter

    def __missing__(self, part: str) -> int:
        if self.counter.special.fullmatch(part):
            total = 1
        else:
            total = sum(self.counter.prefixes(piece)[-1] for piece, _ in self.counter.split(part))
        if len(self) >= CACHED:
            self.clear()
        if len(part) < 100:
            self[part] = total
        return total


_loaded: dict[str, PrefixCounter] = {}


def counter(path: str) -> PrefixCounter:
    """The counter of a tokenizer file, one for each Python worker."""
    if path not in _loaded:
        _loaded[path] = PrefixCounter(path)
    return _loaded[path]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars``.

    ``fitting_chars`` is where to cut the text so that it has at most ``limit`` tokens.
    A null text counts as empty.  Nothing is shuffled, and repeated rows get equal
    results.  Columns named like the results are replaced.
    """

    @F.arrow_udf("n long, fit long")
    def count(texts: pa.Array) -> pa.Array:
        own, totals, fits = counter(tokenizer), [], []
        for text in texts:
            total, fit = own.measure(text.as_py() or "", limit)
            totals.append(total), fits.append(fit)
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(fits, pa.int64())], ["n", "fit"])

    counted = docs.withColumn("_tokens", count("text"))
    return put(
        counted, n_bytes=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), n_tokens=F.col("_tokens.n"),
        over_limit=F.col("_tokens.n") > limit, fitting_chars=F.col("_tokens.fit"),
    ).drop("_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, tokens, whether it exceeds 1024 tokens, and where it would have to be cut."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer).drop("text")
