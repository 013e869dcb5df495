"""Token counts that follow edits without encoding a document again.

A counted document keeps a segment tree: its leaves are runs of pre-tokens, each
with its length in characters and its tokens, and every inner node holds the sum
below it. Leaves begin where one space stands before another character, which no
token crosses, so an edit changes only the leaves it touches, and the leaf before
when it reaches a leaf's first two characters.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import pyarrow as pa
from bisect import bisect_right
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfwise.llm.byte_pieces import CUT, Pieces, pieces, rank_file

LEAF_PIECES = 64
COUNTED = "leaf_chars array<int>, token_tree array<int>"


def build_tree(text: str, table: Pieces) -> tuple[list[int], list[int]]:
    """(characters per leaf, tree of token counts); node 1 is the root, the children of k
    are 2k and 2k + 1."""
    parts = CUT.split(text)
    sizes = [len(table[p]) // 2 for p in parts]
    chars = [sum(map(len, parts[k:k + LEAF_PIECES])) for k in range(0, len(parts), LEAF_PIECES)]
    width = 1 << (len(chars) - 1).bit_length()
    tree = [0] * width + [sum(sizes[k:k + LEAF_PIECES]) for k in range(0, len(parts), LEAF_PIECES)]
    tree += [0] * (2 * width - len(tree))
    for k in range(width - 1, 0, -1):
        tree[k] = tree[2 * k] + tree[2 * k + 1]
    return chars, tree


def apply_edits(text: str, chars: list[int], tree: list[int], edits: list[dict], table: Pieces) -> tuple[str, int]:
    """Apply edits to a text and its tree in place; returns the new text and how many
    characters were encoded again. Touched leaves next to each other become one leaf."""
    starts = [0, *accumulate(chars)][:-1]
    runs: list[list] = []
    for edit in sorted(edits, key=lambda e: (e["begin"], e["end"])):
        first = bisect_right(starts, edit["begin"]) - 1
        while first and edit["begin"] <= starts[first] + 1:
            first -= 1
        last = max(first, bisect_right(starts, max(edit["begin"], edit["end"] - 1)) - 1)
        if last + 1 < len(starts) and edit["end"] >= starts[last + 1]:
            last += 1
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(last, runs[-1][1])
            runs[-1][2].append(edit)
        else:
            runs.append([first, last, [edit]])
    out, at, encoded, width = [], 0, 0, len(tree) // 2
    for first, last, own in runs:
        stop = starts[last] + chars[last]
        out.append(text[at:starts[first]])
        at, new = starts[first], []
        for edit in own:
            new += [text[at:edit["begin"]], edit["text"] or ""]
            at = max(at, edit["end"])
        new = "".join([*new, text[at:stop]])
        out.append(new)
        at, encoded = stop, encoded + len(new)
        for leaf in range(first, last + 1):
            chars[leaf] = len(new) if leaf == first else 0
            tokens = len(table.encode(new)) // 2 if leaf == first else 0
            change, node = tokens - tree[width + leaf], width + leaf
            while node:
                tree[node] += change
                node //= 2
    return "".join([*out, text[at:]]), encoded


def _count(batches, ranks):
    table = pieces(ranks.value)
    for batch in batches:
        built = [build_tree(x.as_py() or "", table) for x in batch["text"]]
        lists = [pa.array(x, pa.list_(pa.int32())) for x in zip(*built, strict=True)] or [
            pa.array([], pa.list_(pa.int32()))] * 2
        yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, "leaf_chars", "token_tree"])


def _recount(batches, ranks):
    table = pieces(ranks.value)
    for batch in batches:
        done = []
        for text, chars, tree, edits in zip(*(batch[k] for k in ("text", "leaf_chars", "token_tree", "edits")),
                                            strict=True):
            text, chars, tree = text.as_py() or "", chars.as_py(), tree.as_py()
            text, encoded = apply_edits(text, chars, tree, edits.as_py() or [], table)
            done.append((text, chars, tree, encoded))
        kinds = (pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64())
        new = dict(zip(("text", "leaf_chars", "token_tree", "encoded_chars"),
                       (pa.array(c, k) for c, k in zip(zip(*done, strict=True) if done else [[]] * 4, kinds)), strict=True))
        names = [*batch.schema.names, "encoded_chars"]
        yield pa.RecordBatch.from_arrays([new[n] if n in new else batch[n] for n in names], names)


def with_token_tree(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add the token count of every whole ``text`` as a segment tree: ``leaf_chars`` and
    ``token_tree``, whose element 1 (from 0) is the document's count. Null counts as empty."""
    docs = docs.drop("leaf_chars", "token_tree")
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(COUNTED).fields])
    return docs.mapInArrow(partial(_count, ranks=rank_file(docs.sparkSession, tokenizer_dir)), schema)


def recount(counted: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Apply ``edits`` (array<struct<begin, end, text>>: characters [begin, end) of the old text
    become ``text``; they don't overlap) and update text, leaves and tree. ``encoded_chars``
    says how much text was encoded again: 0 for a document without edits."""
    counted = counted.drop("encoded_chars")
    schema = StructType([*counted.schema.fields, *StructType.fromDDL("encoded_chars long").fields])
    return counted.mapInArrow(partial(_recount, ranks=rank_file(counted.sparkSession, tokenizer_dir)), schema)


def edited_counts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, n_tokens_edited, encoded_chars) of documents with ``edits``."""
    done = recount(with_token_tree(docs.select("doc_id", "text", "edits"), tokenizer_dir)
                   .selectExpr("*", "token_tree[1] as n_tokens"), tokenizer_dir)
    return done.selectExpr("doc_id", "cast(n_tokens as long) n_tokens",
                           "cast(token_tree[1] as long) n_tokens_edited", "encoded_chars")
