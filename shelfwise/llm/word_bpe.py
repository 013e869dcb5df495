"""BPE encoding and decoding through a table of distinct words.

The vocabulary's splitter never joins characters across white space, so a text's
ids are the ids of its words in order. Spark splits the texts; each task keeps a
table of the words it has met and runs the merges once for each distinct one,
then puts the ids back by the words' positions. Decoding joins ids to pieces.
"""

from __future__ import annotations

import os
from functools import lru_cache, partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.llm.storage import ready
from shelfwise.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Distinct words a task remembers before it starts its table anew (about 80 MB).
WORDS_HELD = 400_000
#: Texts split, and words encoded, at once: what lies around beside the table.
TEXTS_SPLIT, WORDS_ENCODED = 32, 1_000


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _learn(words: set[bytes], table: dict[bytes, bytes], tokenizer) -> None:
    """Add the ids of words not met before, as packed 32-bit integers."""
    new = iter([w for w in words if w not in table])
    while some := list(islice(new, WORDS_ENCODED)):
        found = tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
        table.update((w, np.array(e.ids, np.int32).tobytes()) for w, e in zip(some, found, strict=True))


def _encode(batches, definition):
    tokenizer, table = _tokenizer(definition.value), {}
    for batch in batches:
        rows = []
        for k in range(0, len(batch), TEXTS_SPLIT):
            split = [(x or b"").split() for x in batch["text"][k:k + TEXTS_SPLIT].cast(pa.large_binary()).to_pylist()]
            if len(table) > WORDS_HELD:
                table.clear()
            _learn(set().union(*split), table, tokenizer)
            rows += [b"".join(map(table.__getitem__, words)) for words in split]
        ends = np.cumsum([0, *map(len, rows)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))
        yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])


def _decode(batches, definition):
    tokenizer = _tokenizer(definition.value)
    pieces = pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], pa.string())
    for batch in batches:
        ids = batch["ids"]
        words = pa.ListArray.from_arrays(ids.offsets, pieces.take(ids.values))
        text = pc.fill_null(pc.binary_join(words, " "), "")
        yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "decoded"])


def vocabulary(spark: SparkSession, path: str):
    """The tokenizer file's content for all executors, which may not see its folder."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Add ``ids`` (array<int>): the token ids of the whole ``text``, without special tokens
    around it. ``path`` names a tokenizer file whose splitter drops white space. A null,
    empty or blank text has no ids. A column ``ids`` of the input is replaced."""
    docs = docs.drop("ids")
    schema = StructType([*docs.schema.fields, *_field("ids array<int>")])
    return docs.mapInArrow(partial(_encode, definition=vocabulary(docs.sparkSession, path)), schema)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``: the pieces of ``ids`` joined by one space, special tokens included;
    no ids or null give an empty text. A column ``decoded`` of the input is replaced."""
    encoded = encoded.drop("decoded")
    schema = StructType([*encoded.schema.fields, StructField("decoded", StringType())])
    return encoded.mapInArrow(partial(_decode, definition=vocabulary(encoded.sparkSession, path)), schema)


def _field(ddl: str) -> list[StructField]:
    return StructType.fromDDL(ddl).fields


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids (decimal, one space
    between) and of its decoded text, to compare encodings without storing them."""
    coded = decode(encode(docs.select("doc_id", "text"), path).drop("text"), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ``documents`` table; the vocabulary lies in
    ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_digests(read_table(ready(spark), source_dir, "documents"), path)
