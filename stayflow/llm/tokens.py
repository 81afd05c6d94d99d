"""Byte-pair encoding of texts by a published vocabulary, and decoding.

Two neighbouring bytes that no token holds together can never end up in one token, so a
word is cut between them for certain. The fragments are encoded by themselves, each distinct
one once for many texts, and their tokens are put together again.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.words import hash_ranges
from stayflow.sources.tables import read_table

#: Texts are encoded together up to about this many characters; a longer one by itself.
TOGETHER = 1 << 18
VOCABULARY_FILE = "word_bpe_49k.json"
#: What a character is to the vocabulary's rule for words. A digit and a mark are words by themselves.
BLANK, LETTER, DIGIT, OTHER, MARK = range(5)
#: Endings that are words by themselves after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Letters and digits that Unicode has had since version 16, which Python's own tables may lack: first, last, kind.
NEWER_CHARACTERS = [
    (0x1C89, 0x1C8A, LETTER), (0xA7CB, 0xA7CD, LETTER), (0xA7DA, 0xA7DC, LETTER), (0x105C0, 0x105F3, LETTER),
    (0x10D40, 0x10D49, DIGIT), (0x10D4A, 0x10D65, LETTER), (0x10D6F, 0x10D85, LETTER), (0x10EC2, 0x10EC4, LETTER),
    (0x11380, 0x11389, LETTER), (0x1138B, 0x1138B, LETTER), (0x1138E, 0x1138E, LETTER), (0x11390, 0x113B5, LETTER),
    (0x113B7, 0x113B7, LETTER), (0x113D1, 0x113D1, LETTER), (0x113D3, 0x113D3, LETTER), (0x116D0, 0x116E3, DIGIT),
    (0x11BC0, 0x11BE0, LETTER), (0x11BF0, 0x11BF9, DIGIT), (0x13460, 0x143FA, LETTER), (0x16100, 0x1611D, LETTER),
    (0x16130, 0x16139, DIGIT), (0x16D40, 0x16D6C, LETTER), (0x16D70, 0x16D79, DIGIT), (0x18CFF, 0x18CFF, LETTER),
    (0x1CCF0, 0x1CCF9, DIGIT), (0x1E5D0, 0x1E5ED, LETTER), (0x1E5F0, 0x1E5F0, LETTER), (0x1E5F1, 0x1E5FA, DIGIT),
]
#: Capitals that are as new, and how far their small letters lie from them: first, last, distance.
NEWER_CAPITALS = [
    (0x1C89, 0x1C89, 1), (0xA7CB, 0xA7CB, 0x264 - 0xA7CB), (0xA7CC, 0xA7CC, 1), (0xA7CE, 0xA7CE, 1), (0xA7D2, 0xA7D2, 1),
    (0xA7D4, 0xA7D4, 1), (0xA7DA, 0xA7DA, 1), (0xA7DC, 0xA7DC, 0x19B - 0xA7DC), (0x10D50, 0x10D65, 0x20), (0x16EA0, 0x16EB8, 0x1B),
]
_SMALL = {chr(c): chr(c + distance) for first, last, distance in NEWER_CAPITALS for c in range(first, last + 1)}
_CAPITALS = re.compile(f"[{''.join(_SMALL)}]")
_NEVER = np.int32(1 << 30)


def _byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def _character_kinds() -> np.ndarray:
    kinds = {"L": LETTER, "N": DIGIT, "Z": BLANK}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    table[[*range(0x09, 0x0E), 0x85]] = BLANK
    for first, last, kind in NEWER_CHARACTERS:
        table[first : last + 1] = kind
    return table


def _lower(text: str) -> str:
    if text.isascii():
        return text.lower()
    # Capital sigma has two small forms; the vocabulary's rule always takes the first.
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return _CAPITALS.sub(lambda found: _SMALL[found[0]], text)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


class WordEncoder:
    """Encodes texts by a vocabulary whose last token of a word carries an end mark."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        alphabet = _byte_alphabet()
        byte_of = {c: b for b, c in enumerate(alphabet)}
        self.first_ids = np.array([ids[c] for c in alphabet], np.int32)
        self.last_ids = np.array([ids[c + end] for c in alphabet], np.int32)
        merges = [(ids[a] << 32 | ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])]
        self.pairs, ranks, merged = np.array(sorted(merges)).T.copy()
        self.ranks, self.merged = ranks.astype(np.int32), merged.astype(np.int32)
        joined = np.zeros((256, 256), bool)
        for token in ids:
            places = [byte_of[c] for c in token.removesuffix(end)]
            joined[places[:-1], places[1:]] = True
        self.apart = ~joined.ravel()
        names = {i: t.encode() + b" " for t, i in [*ids.items(), *self.special.items()]}
        spelled = [names.get(i, b"") for i in range(max(names) + 1)]
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_sizes = np.array([len(x) for x in spelled])
        self.spelled_at = np.cumsum(self.spelled_sizes) - self.spelled_sizes
        self.kinds = _character_kinds()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging pairs of tokens; pairs that don't merge rank last."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        at[at == len(self.pairs)] = 0
        ok = self.pairs[at] == pairs
        return np.where(ok, self.ranks[at], _NEVER), self.merged[at]

    def _merge(self, tokens: np.ndarray, owners: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge the tokens of all fragments at once: per round the lowest pair of each, wherever it occurs.

        Returns the tokens in order of their fragments, and the number of tokens of each.
        """
        done_tokens, done_owners = [], []
        ranks, results = np.full(len(tokens), _NEVER), np.zeros(len(tokens), np.int32)
        stale = np.flatnonzero(owners[:-1] == owners[1:])
        while len(tokens):
            ranks[stale], results[stale] = self._rank(tokens[stale], tokens[stale + 1])
            starts = np.flatnonzero(np.diff(owners, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(starts, append=len(tokens))
            active = np.repeat(lowest < _NEVER, sizes)
            done_tokens.append(tokens[~active])
            done_owners.append(owners[~active])
            chosen = active & (ranks == np.repeat(lowest, sizes))
            at = np.flatnonzero(chosen)
            # Where the pair overlaps itself, as in a run of one letter, every other place counts.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            offset = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
            at = at[offset % 2 == 0]
            tokens[at] = results[at]
            changed = np.zeros(len(tokens), bool)
            changed[at] = True
            active[at + 1] = False
            tokens, owners, ranks, results, changed = (x[active] for x in (tokens, owners, ranks, results, changed))
            changed[:-1] |= changed[1:]
            ranks[changed] = _NEVER
            inner = np.flatnonzero(changed[:-1])
            stale = inner[owners[inner] == owners[inner + 1]]
        owners = np.concatenate(done_owners or [owners])
        order = np.argsort(owners, kind="stable")
        return np.concatenate(done_tokens or [tokens])[order], np.bincount(owners, minlength=count)

    def _word_starts(self, characters: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        starts = np.ones(len(kinds), bool)
        starts[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT) | (kinds[1:] == MARK)
        quotes = np.flatnonzero((characters == ord("'")) & starts & (kinds == OTHER))
        padded = np.concatenate([characters[-1:] * 0, characters, np.zeros(3, characters.dtype)])[1:]
        for ending in ENDINGS:
            found = quotes
            for k, letter in enumerate(ending):
                found = found[padded[found + 1 + k] == ord(letter)]
            starts[found + 1] = False
            after = found + 1 + len(ending)
            starts[after[after < len(starts)]] = True
        return starts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of tokens of each text."""
        parts, marks, sizes = [], [], []
        place = 0
        for text in texts:
            begun, at = place, 0
            for mark in [*self.marks.finditer(text), None]:
                part = text[at : mark.start() if mark else None]
                part = _lower(part)
                parts.append(part + " ")
                place += len(part)
                if mark:
                    marks.append((place, self.special[mark[0]]))
                    at = mark.end()
                place += 1
            sizes.append(place - begun)
        joined = "".join(parts)
        characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(joined.encode(), np.uint8)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        kinds = np.take(self.kinds, characters)
        kinds[[m for m, _ in marks]] = MARK
        begin = data & 0xC0 != 0x80  # the first byte of each character
        begins = np.flatnonzero(begin)
        words = begins[self._word_starts(characters, kinds)]
        whole = np.zeros(len(data) + 1, bool)
        whole[words] = whole[-1] = True
        cuts = whole.copy()
        cuts[1:-1] |= np.take(self.apart, data[:-1].astype(np.uint16) << 8 | data[1:])
        edges = np.flatnonzero(cuts)
        place_of = np.cumsum(begin, dtype=np.int32) - 1
        used = kinds[place_of[edges[:-1]]] != BLANK
        starts, ends = edges[:-1][used], edges[1:][used]
        last = whole[ends]
        special = np.zeros(len(data), np.int64)
        special[begins[[m for m, _ in marks]]] = [i for _, i in marks]

        keys = hash_ranges(data, starts, ends) + (special[starts] * 2 + last).astype(np.uint64)
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        lengths = ends[first] - starts[first]
        places = _spread(starts[first], lengths)
        tokens = self.first_ids[data[places]]
        final = np.cumsum(lengths) - 1
        tokens[final] = np.where(last[first], self.last_ids[data[places[final]]], tokens[final])
        marked = special[starts[first]]
        tokens[final[marked > 0]] = marked[marked > 0]
        tokens, counts = self._merge(tokens, np.repeat(np.arange(len(first), dtype=np.int32), lengths), len(first))

        offsets = np.cumsum(counts) - counts
        out = tokens[_spread(offsets[which], counts[which])]
        owner = np.searchsorted(np.cumsum(sizes), place_of[starts], "right")
        return out, np.bincount(owner, counts[which], len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all decoded texts in a row, and the number of bytes of each.

        A text is its tokens with blanks between them, as the vocabulary's file defines no other decoder.
        """
        sizes = self.spelled_sizes[ids]
        data = self.spelling[_spread(self.spelled_at[ids], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        keep = np.ones(len(data), bool)
        keep[ends[counts > 0] - 1] = False  # the blank after the last token
        return data[keep], np.diff(ends, prepend=0) - (counts > 0)


def _groups(column: pa.Array) -> Iterator[list[str]]:
    group, size = [], 0
    for text in column:
        text = text.as_py() or ""
        if group and size + len(text) > TOGETHER:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _binary(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column of byte strings that lie in a row, with their sizes in bytes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.Array.from_buffers(kind, len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(values)])


def encoded(docs: DataFrame, text: str, vocabulary: str) -> F.Column:
    """Column of a text's ``ids`` (little-endian 32-bit numbers) and the text ``decoded`` from them.

    ``vocabulary`` is the path of a tokenizer definition that the driver can read. Null and empty
    texts have no tokens and decode to the empty text.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(definition.value)
        for column in columns:
            ids_of, texts_of = [pa.array([], pa.large_binary())], [pa.array([], pa.large_string())]
            for texts in _groups(column):
                ids, counts = encoder.encode(texts)
                ids_of.append(_binary(ids.astype("<u4"), 4 * counts, pa.large_binary()))
                texts_of.append(_binary(*encoder.decode(ids, counts), pa.large_string()))
            parts = [pa.concat_arrays(ids_of).cast(pa.binary()), pa.concat_arrays(texts_of).cast(pa.string())]
            yield pa.StructArray.from_arrays(parts, names=["ids", "decoded"])

    return F.arrow_udf(encode, "ids binary, decoded string")(text)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def document_tokens_job(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of all documents: their number, and digests of the ids and of the decoded text."""
    docs = read_table(spark, tables_dir, "documents")
    coded = docs.select("doc_id", encoded(docs, "text", vocabulary or default_vocabulary()).alias("t"))
    return coded.select(
        "doc_id",
        (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )
