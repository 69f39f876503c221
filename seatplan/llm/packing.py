"""Packing tokenised documents into training sequences of a fixed length.

Documents go to groups at random, by a seeded hash of their id, and each group
is packed by itself. A document longer than a sequence fills whole sequences
first. What is left of it is placed first-fit decreasing: longest first, into
the first sequence with room, which a tournament tree over the sequences' free
room finds in logarithmic time. At the end the emptiest sequences are
dissolved to fill the gaps of the others, and what remains of a group is cut
at powers of two, lengths that need no padding. So no sequence is padded,
and only a few documents per group are cut there.

A null text counts as empty; such a document is its end mark alone.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, functions as F

SEQUENCE_TOKENS = 1024
GROUP_DOCUMENTS = 2048
END_ID = 0
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# How byte-level BPE vocabularies of this kind split a text into words, but for one rule:
# the last blank of a run belongs to the word after it. Texts are cut there beforehand, as
# a pattern without lookahead is faster and has no trouble with very long runs.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
BLANK = r"[^\S\x1c-\x1f]"  # Python also counts four control characters as blanks
LAST_BLANK = re.compile(rf"(?<={BLANK})(?={BLANK}[\S\x1c-\x1f])")
BLANK_RUN = r"[\s\x0b\x{85}\p{Z}]{2}"  # the same blanks, as Arrow's patterns write them


@lru_cache(maxsize=2)
def byte_bpe(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    Its ids equal those of the ``tokenizers`` library for text between added tokens.
    The vocabulary writes bytes as printable characters: those that are
    printable in Latin-1 as themselves, the others from code point 256 on.
    """
    spec = json.loads(tokenizer_json)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("byte-bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def added_tokens(tokenizer_json: str) -> re.Pattern:
    """Finds the vocabulary's added tokens in texts, the longest where several begin."""
    names = sorted(byte_bpe(tokenizer_json).special_tokens_set, key=len, reverse=True)
    return re.compile(f"({'|'.join(map(re.escape, names)) or '(?!)'})")


def token_ids(text: str, tokenizer_json: str, blank_runs: bool = True) -> np.ndarray:
    """A text's ids and the end mark. Texts known to hold no two blanks in a row need no cutting.

    An added token that is written out in the text has its own id, and the text
    on either side is encoded by itself.
    """
    bpe, ids = byte_bpe(tokenizer_json), []
    for k, between in enumerate(added_tokens(tokenizer_json).split(text)):
        if k % 2:
            ids.append(bpe.encode_single_token(between))
        else:
            for part in LAST_BLANK.split(between) if blank_runs else [between]:
                ids += bpe.encode_ordinary(part)
    return np.frombuffer(struct.pack(f"<{len(ids) + 1}I", *ids, END_ID), "<u4")


class FirstFit:
    """Free room of up to ``size`` sequences in a tournament tree: each node holds its children's most."""

    def __init__(self, size: int, capacity: int):
        self.leaves = 1 << max(size - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Take room in the first sequence that has enough of it."""
        node = 1
        while node < self.leaves:
            node = 2 * node if self.room[2 * node] >= length else 2 * node + 1
        at = node - self.leaves
        self.room[node] -= length
        while node > 1:
            node //= 2
            self.room[node] = max(self.room[2 * node], self.room[2 * node + 1])
        return at


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length), each full or a power of two long.

    ``capacity`` is a power of two. Every token of every document lies in one piece.
    """
    full, rest = [], []
    for doc, n in enumerate(lengths):
        whole = n // capacity * capacity
        full += [[(doc, start, capacity)] for start in range(0, whole, capacity)]
        if n > whole:
            rest.append((doc, whole, n - whole))
    rest.sort(key=lambda piece: -piece[2])
    tree, open_ = FirstFit(len(rest), capacity), []
    for piece in rest:
        at = tree.place(piece[2])
        if at == len(open_):
            open_.append([])
        open_[at].append(piece)

    free = lambda pieces: capacity - sum(p[2] for p in pieces)
    open_.sort(key=free)
    gaps = [free(pieces) for pieces in open_]
    taker = 0
    while taker < len(open_):
        while gaps[taker] and taker < len(open_) - 1:
            doc, start, n = open_[-1].pop()
            moved = min(n, gaps[taker])
            open_[taker].append((doc, start + n - moved, moved))
            gaps[taker] -= moved
            if n > moved:
                open_[-1].append((doc, start, n - moved))
            elif not open_[-1]:
                open_.pop()
        taker += 1
    if open_:
        last, size = open_.pop(), capacity
        while last:
            left = sum(p[2] for p in last)
            while size > left:
                size //= 2
            sequence, room = [], size
            while room:
                doc, start, n = last.pop()
                taken = min(n, room)
                sequence.append((doc, start, taken))
                room -= taken
                if n > taken:
                    last.append((doc, start + taken, n - taken))
            open_.append(sequence)
    return full + open_


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS,
                   group_documents: int = GROUP_DOCUMENTS, seed: int = 17) -> DataFrame:
    """Pieces of all documents: where each lies in its document and in which sequence.

    ``ids`` are the piece's token ids, little-endian and 32 bits each. Every
    document ends with the id ``END_ID``. The number of groups follows the
    number of documents, and texts are shuffled once, to their group.
    Documents may share a ``doc_id``: each row is packed for itself.
    """
    groups = max(1, -(-docs.count() // group_documents))
    kind = docs.schema["doc_id"].dataType.simpleString()
    mixed = F.xxhash64("doc_id", F.lit(seed))
    dealt = (docs.select("doc_id", "text", F.pmod(mixed, F.lit(groups)).alias("part"))
             .repartition("part").sortWithinPartitions("part", "doc_id", "text"))  # a repeated task packs alike

    def pack_group(part: int, ids: list, tokens: list) -> Iterator[pa.RecordBatch]:
        rows = [(ids[doc], start, n, tokens[doc][start:start + n].tobytes(), len(tokens[doc]),
                 (part << 32) + number, offset)
                for number, sequence in enumerate(pack([len(t) for t in tokens], capacity))
                for (doc, start, n), offset in zip(sequence, np.cumsum([0] + [p[2] for p in sequence]).tolist())]
        for i in range(0, len(rows), 4096):
            columns = zip(*rows[i:i + 4096])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names)

    id_type = {"int": pa.int32(), "string": pa.string()}.get(kind, pa.int64())
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", *(c.split()[0] for c in PIECES.split(", "))]

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, tokens = None, [], []
        for batch in batches:
            runs = pc.match_substring_regex(batch.column(1), BLANK_RUN)
            for doc_id, text, of, blank_runs in zip(*(c.to_pylist() for c in (*batch.columns, runs))):
                if of != part:
                    if ids:
                        yield from pack_group(part, ids, tokens)
                    part, ids, tokens = of, [], []
                ids.append(doc_id)
                tokens.append(token_ids(text or "", tokenizer_json, blank_runs))
        if ids:
            yield from pack_group(part, ids, tokens)

    return dealt.mapInArrow(pack_groups, f"doc_id {kind}, {PIECES}")
