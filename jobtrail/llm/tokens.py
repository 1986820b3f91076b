"""Token ids in packed files: encode documents in a given order, store, read back.

**File format.**  A segment holds the ids of whole documents one after another, each id
in the fewest bits that the vocabulary needs::

    magic "TOKPACK1" | bits, block size, number of ids (3 x uint64)
    | offset of each block in bytes (uint64 each) | blocks

A block packs ``BLOCK`` ids into 64-bit words.  64 ids fill exactly ``bits`` words, so
packing and unpacking are a few numpy operations over all groups of 64 at once, and any
slice of ids is reached through the offsets without reading the rest.

Spark writes the segments as a binary column of a Parquet table, so they reach every
store that Spark reaches and a lost executor leaves no half-written files.  Beside the
bytes, a row names the documents of the segment and their numbers of ids.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from string import ascii_letters

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.common import stored

MAGIC = b"TOKPACK1"
BLOCK = 4096
SEGMENT_TOKENS = 1 << 20
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def bits_for(vocabulary: int) -> int:
    """Bits that the largest id of a vocabulary of this size needs."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """One segment with these ids."""
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(n_blocks * BLOCK, np.uint64)
    padded[: len(ids)] = ids
    groups = padded.reshape(-1, 64)
    words = np.zeros((len(groups), bits), np.uint64)
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        words[:, word] |= groups[:, k] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= groups[:, k] >> np.uint64(64 - shift)
    head = np.array([bits, BLOCK, len(ids)], "<u8")
    first = len(MAGIC) + head.nbytes + 8 * n_blocks
    offsets = first + np.arange(n_blocks, dtype="<u8") * np.uint64(BLOCK * bits // 8)
    return MAGIC + head.tobytes() + offsets.tobytes() + words.astype("<u8").tobytes()


class PackedIds:
    """Random access to the ids of a segment held in bytes or in a memory map."""

    def __init__(self, data) -> None:
        self.data = memoryview(data)
        if bytes(self.data[:8]) != MAGIC:
            raise ValueError("not a packed token segment")
        bits, block, n = np.frombuffer(self.data, "<u8", 3, 8)
        self.bits, self.block, self.n = int(bits), int(block), int(n)
        self.offsets = np.frombuffer(self.data, "<u8", -(-self.n // self.block), 32)

    def __len__(self) -> int:
        return self.n

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, reading only the blocks they lie in."""
        stop = self.n if stop is None else min(stop, self.n)
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // self.block, (stop - 1) // self.block
        size = (last - first + 1) * self.block * self.bits // 64
        words = np.frombuffer(self.data, "<u8", size, int(self.offsets[first])).reshape(-1, self.bits)
        ids = np.empty((len(words), 64), np.uint32)
        mask = np.uint64((1 << self.bits) - 1)
        for k in range(64):
            word, shift = divmod(k * self.bits, 64)
            value = words[:, word] >> np.uint64(shift)
            if shift + self.bits > 64:
                value = value | words[:, word + 1] << np.uint64(64 - shift)
            ids[:, k] = value & mask
        begin = first * self.block
        return ids.reshape(-1)[start - begin : stop - begin]


class Encoder:
    """A tokenizer that remembers the ids of words it has met.

    For tokenizers that drop white space and never join what it separates, the ids of a
    text are those of its space-separated words one after another.  Most words of a
    corpus repeat, so few reach the tokenizer itself.  The memory is emptied when the
    words in it exceed ``HELD_CHARS`` characters.

    New words of letters alone are encoded together if the tokenizer marks the last id of
    each word.  Case and a full stop or comma at the end make no new word for a tokenizer
    that ignores the one and splits off the other.
    """

    HELD_CHARS = 6_000_000
    _loaded: dict[bytes, Encoder] = {}

    def __init__(self, definition: bytes) -> None:
        # Spark runs a task on every core, so the tokenizer's own threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.known: dict[str, bytes] = {}
        self.held = 0
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str(ascii_letters) == ascii_letters.lower()
        self.split_off = tuple(c for c in ".," if splitter is not None and len(splitter.pre_tokenize_str(ascii_letters + c)) == 2)
        mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.last_of_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.last_of_word[[i for token, i in vocabulary.items() if mark and token.endswith(mark)]] = True

    @classmethod
    def of(cls, definition: bytes) -> Encoder:
        """The process's encoder for this tokenizer, kept between tasks."""
        key = hashlib.sha256(definition).digest()
        if key not in cls._loaded:
            cls._loaded[key] = cls(definition)
        return cls._loaded[key]

    def _remember(self, words: list[str]) -> None:
        """Encode different words and keep their ids."""
        self.held += sum(map(len, words))
        letters = [w for w in words if w.isalpha()]
        if letters:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.last_of_word[ids]) + 1
            # Every word has one last id at least, so with as many as words each has one.
            if len(ends) == len(letters) and ends[-1] == len(ids):
                data, places = ids.tobytes(), [0, *(4 * ends).tolist()]
                self.known.update(zip(letters, [data[a:b] for a, b in zip(places, places[1:])]))
                words = [w for w in words if not w.isalpha()]
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def _plain(self, word: str) -> tuple[str, str]:
        """The word as it is encoded, and the mark split off its end."""
        end = word[-1] if word.endswith(self.split_off) else ""
        core = word[:-1] if end else word
        if not (core.isascii() and core.isalpha()):
            return word, ""
        return core.lower() if self.ignores_case else core, end

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text (null: of the empty text), without an end id."""
        words, known = (text or "").replace("\n", " ").split(" "), self.known
        new = [w for w in words if w not in known]
        if new:
            if self.held > self.HELD_CHARS:
                known.clear()
                self.held, new = 0, words
            plain = {w: self._plain(w) for w in new}
            unknown = {part for parts in plain.values() for part in parts if part not in known}
            if unknown:
                self._remember(list(unknown))
            for word, (core, end) in plain.items():
                if word not in known:
                    self.held += len(word)
                    known[word] = known[core] + known[end]
        return np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4")


def store_tokens(docs: DataFrame, order: list[str], tokenizer: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text, columns of ``order``), append the end id to each, and store the ids.

    The table returned lies in the shared work folder and has one row per segment:
    ``part`` and ``before`` (the segment's partition and the ids before it there),
    ``doc_ids``, ``n_tokens`` (per document) and ``data`` (the packed ids).  Partitions,
    segments and documents follow the ``order`` columns; equal ones come in the order of
    their texts' hashes.
    """
    with open(tokenizer or default_tokenizer(), "rb") as f:
        definition = f.read()
    from tokenizers import Tokenizer

    bits = bits_for(max(END_ID + 1, *(i + 1 for i in Tokenizer.from_buffer(definition).get_vocab().values())))
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = Encoder.of(shared.value), TaskContext.get().partitionId()
        names, ids, held, before = [], [], 0, 0

        def segment() -> pd.DataFrame:
            return pd.DataFrame(
                {"part": [part], "before": [before], "doc_ids": [names], "n_tokens": [[len(x) for x in ids]], "data": [pack(np.concatenate(ids), bits)]}
            )

        for batch in batches:
            for name, text in zip(batch["doc_id"], batch["text"]):
                names.append(None if pd.isna(name) else int(name))
                ids.append(np.append(encoder.encode(text), np.uint32(END_ID)))
                held += len(ids[-1])
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    before += held
                    names, ids, held = [], [], 0
        if ids:
            yield segment()

    by_text = F.xxhash64("text")
    placed = docs.repartitionByRange(*order).sortWithinPartitions(*order, by_text).select("doc_id", "text")
    return stored(
        placed.mapInPandas(encoded, "part int, before long, doc_ids array<long>, n_tokens array<long>, data binary"),
        "tokens",
    )


def read_tokens(
    segments: DataFrame, digest: Callable[[int | None, int, np.ndarray], list[tuple]], schema: str
) -> DataFrame:
    """Read stored tokens back and apply ``digest`` to each document.

    ``digest`` gets the document's id, the number of ids before it in the whole store and
    its own ids, and returns rows of ``schema``.  Only one number per partition goes
    through the driver.
    """
    starts, total = {}, 0
    sizes = segments.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)))
    for part, n in sorted(sizes.collect()):
        starts[part] = total
        total += n
    names = [field.split()[0] for field in schema.split(", ")]

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                packed, at, rows = PackedIds(row.data), 0, []
                ids = packed.read()
                for name, n in zip(row.doc_ids, row.n_tokens):
                    name = None if pd.isna(name) else int(name)
                    rows += digest(name, starts[row.part] + row.before + at, ids[at : at + n])
                    at += n
                yield pd.DataFrame(dict(zip(names, map(list, zip(*rows)))), columns=names)

    return segments.mapInPandas(digested, schema)
