"""Count the tokens of texts with a byte-level BPE vocabulary.

Most words of a text are tokens as they stand. The strings of the vocabulary that the
tokenizer encodes as one token each are found once, before the job starts; a piece of text
among them counts one. Only other pieces go through the merges, and their counts are kept
for the next time they occur.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ballotlens.llm.storage import documents

VOCABULARY = "byte_bpe_50k.json"
MAX_TOKENS = 1024
# Pieces whose counts a task keeps.
MEMORY = 500_000
# How byte-level BPE cuts a text before it merges.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The strings of the vocabulary that are one piece and encode alone as one token."""
    strings = tokenizer.decode_batch([[k] for k in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    strings = sorted({s for s in strings if "�" not in s and PIECE.fullmatch(s)})
    found = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, found) if len(e.ids) == 1]


def unassigned() -> str:
    """A character class of the code points without a category, on which libraries may differ."""
    runs: list[list[int]] = []
    for code in range(0x250, sys.maxunicode + 1):
        if unicodedata.category(chr(code)) == "Cn":
            if runs and runs[-1][1] == code - 1:
                runs[-1][1] = code
            else:
                runs.append([code, code])
    return "[" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in runs) + "]"


class Counter(dict):
    """Token counts by piece; pieces not yet known are encoded."""

    def __init__(self, definition: str, whole: list[str], unsure: str) -> None:
        super().__init__(dict.fromkeys(whole, 1))
        self.whole, self.tokenizer = whole, Tokenizer.from_str(definition)
        special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.unsure = regex.compile(unsure)
        self.beyond_latin = regex.compile("[^\\x00-\\u024f]")

    def __missing__(self, piece: str) -> int:
        if len(self) > MEMORY:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) < 100:
            self[piece] = n
        return n

    def count(self, text: str) -> int:
        """The tokens of a whole text."""
        if self.special and self.special.search(text) or self.beyond_latin.search(text) and self.unsure.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(text) < 1 << 20:
            return sum(map(self.__getitem__, PIECE.findall(text)))
        return sum(self[m[0]] for m in PIECE.finditer(text))


def token_counts(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: the id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text; a null text is empty.

    ``vocabulary`` is a tokenizer definition that the driver can read; tasks get its content. Strings of special tokens
    inside a text count as the library takes them by default: as one token.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    whole, unsure = whole_tokens(Tokenizer.from_str(definition)), unassigned()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(definition, whole, unsure)
        for batch in batches:
            tokens = [counter.count(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(tokens, pa.int64())], names=[key, "n_bytes", "n_tokens"])

    whole_text = F.coalesce(docs[text].cast("string"), F.lit(""))
    rows = docs.select(docs[key].alias(key), F.octet_length(whole_text).cast("long").alias("n_bytes"), whole_text.alias("text"))
    return rows.mapInArrow(count, f"`{key}` {rows.schema[0].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, and which exceed the limit.

    The vocabulary lies in ``tokenizer_dir``, or else in the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_counts(documents(spark, folder), vocabulary).withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
