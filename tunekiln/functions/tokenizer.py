"""Tokenizers that run on the workers.

``HashTokenizer`` is the corpus tokenizer of the SQL pipelines: tokens are the
successive leftmost matches of ``TOKEN_PATTERN`` and a token's id is the value
of the first 7 hex digits of its md5, plus 3. It is a pure Spark expression, so
it stays in the JVM and in code generation; the same definition in any SQL
engine gives the same ids.

``FileTokenizer`` wraps a vocabulary file of the ``tokenizers`` library (byte
BPE and similar). It runs through ``mapInArrow``: each Python worker loads the
vocabulary once and encodes whole Arrow batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Special tokens, newline runs, runs of other non-space text, or a lone '<'.
TOKEN_PATTERN = r"<\|[a-z_]+\|>|\n+|[^ \t\r\n<]+|<"
BOS_ID = 1
PAD_ID = 2
ID_OFFSET = 3
IGNORE = -100


class HashTokenizer:
    """Regex split plus md5-derived ids; id 1 begins every sequence.
    ``pad_token`` names an ordinary token to pad with, for model families
    without a pad id."""

    bos_id = BOS_ID
    pad_id = PAD_ID

    def __init__(self, pad_token: str | None = None):
        if pad_token is not None:
            self.pad_id = self.token_ids([pad_token])[0]

    def ids_column(self, text: Column) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
        ids = F.transform(tokens, lambda t: F.conv(F.substring(F.md5(t), 1, 7), 16, 10)
                          .cast("int") + F.lit(ID_OFFSET))
        return F.concat(F.array(F.lit(self.bos_id)), ids)

    def token_ids(self, tokens: Sequence[str]) -> list[int]:
        """Ids of single tokens, for markers."""
        return [int(hashlib.md5(t.encode("utf-8")).hexdigest()[:7], 16) + ID_OFFSET
                for t in tokens]


_LOADED: dict[tuple, object] = {}


class FileTokenizer:
    """A ``tokenizers`` vocabulary file, loaded once per Python worker.

    ``special_tokens`` are registered before encoding so that template markers
    always encode to one id each, whatever text surrounds them. Vocabularies
    without a pad token are padded with the end-of-sequence id.
    """

    def __init__(self, path: str, special_tokens: Sequence[str] = (),
                 bos_id: int | None = None, pad_id: int | None = None,
                 eos_id: int | None = None):
        self.path = path
        self.special_tokens = tuple(special_tokens)
        self.bos_id = bos_id
        self.pad_id = eos_id if pad_id is None else pad_id

    def _load(self):
        key = (self.path, self.special_tokens)
        tok = _LOADED.get(key)
        if tok is None:
            from tokenizers import Tokenizer
            tok = Tokenizer.from_file(self.path)
            if self.special_tokens:
                tok.add_special_tokens(list(self.special_tokens))
            _LOADED[key] = tok
        return tok

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        encoded = self._load().encode_batch(list(texts), add_special_tokens=False)
        prefix = [self.bos_id] if self.bos_id is not None else []
        return [prefix + e.ids for e in encoded]

    def token_ids(self, tokens: Sequence[str]) -> list[int]:
        tok = self._load()
        out = []
        for t in tokens:
            i = tok.token_to_id(t)
            if i is None:
                ids = tok.encode(t, add_special_tokens=False).ids
                if len(ids) != 1:
                    raise ValueError(f"marker token {t!r} is not a single token")
                i = ids[0]
            out.append(i)
        return out


def tokenize(df: DataFrame, text_col: str, tokenizer, ids_col: str = "ids",
             drop_text: bool = True) -> DataFrame:
    """Add ``ids_col`` (array<int>) encoding ``text_col``; drop the text.

    Select only the columns you need first: columns cannot be pruned through
    the Python stage of a file tokenizer.
    """
    if hasattr(tokenizer, "ids_column"):
        out = df.withColumn(ids_col, tokenizer.ids_column(F.col(text_col)))
        return out.drop(text_col) if drop_text else out
    keep = [f for f in df.schema.fields if not (drop_text and f.name == text_col)]
    out_schema = T.StructType(keep + [T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    names = [f.name for f in keep]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            present = [t if t is not None else "" for t in texts]
            ids = tokenizer.encode(present)
            ids = [None if t is None else i for t, i in zip(texts, ids)]
            cols = [batch.column(n) for n in names]
            cols.append(pa.array(ids, type=pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(cols, names=names + [ids_col])

    return df.mapInArrow(encode_batches, out_schema)
