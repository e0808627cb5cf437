"""Token ids in directly addressable codes.

A segment holds the ids of consecutive documents.  Each id is split into
bytes, lowest first.  Level 0 has the first byte of every id, level 1 the
second byte of those that need one, and so on; a bitmap per level marks the
ids that continue, and a directory counts the marks before every 512th.  Any
token can so be read by itself: its place on the next level is the number of
marks before it.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The id that ends every document.
END_ID = 1
#: A segment is closed once it has this many ids.
SEGMENT_IDS = 1 << 20
#: Words whose ids a task remembers, and words encoded in one call.
CACHED_WORDS, JOINED = 400_000, 2000
#: Texts encoded together.
TEXTS = 500
#: Marks between two entries of a rank directory.
RANK_STEP = 512

LEVELS = "array<struct<chunks: binary, more: binary, ranks: binary>>"


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        marks = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, range(0, len(more), RANK_STEP)))]) if len(more) else [0]
        levels.append({"chunks": (rest & 255).astype(np.uint8).tobytes(), "more": marks.tobytes(),
                       "ranks": np.asarray(ranks, "<u4").tobytes()})
        rest = rest[more] >> 8
        if not len(rest):
            break
    return levels


def unpack(levels: list) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(len(levels[0]["chunks"]), np.uint32)
    at = np.arange(len(ids))
    for k, level in enumerate(levels):
        ids[at] |= np.frombuffer(level["chunks"], np.uint8).astype(np.uint32) << np.uint32(8 * k)
        at = at[np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(at), bitorder="little").astype(bool)]
    return ids


def token_at(levels: list, at: int) -> int:
    """The id at one position of a segment, without decoding others."""
    value = 0
    for k, level in enumerate(levels):
        value |= level["chunks"][at] << 8 * k
        if not level["more"][at // 8] >> at % 8 & 1:
            break
        block = at // RANK_STEP
        before = np.unpackbits(np.frombuffer(level["more"], np.uint8, min(RANK_STEP // 8, len(level["more"]) - block * RANK_STEP // 8),
                                             block * RANK_STEP // 8), bitorder="little")[:at % RANK_STEP]
        at = int(np.frombuffer(level["ranks"], "<u4")[block]) + int(before.sum())
    return value


#: How a tokenizer prepares texts if it ignores case and never joins anything across white space.
NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]}
SPLIT = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
#: What marks a token that ends a word.
WORD_END = "</w>"
#: Punctuation that ends a word, which is encoded apart from it; not after letters that become a letter and an accent, like İ.
MARKS = r"([0-9A-Za-zÀ-ÖØ-öø-įı-ʯΑ-ΡΣ-ώЀ-ҁҊ-ԯ])([.,!?#*$%&|]+)( |$)"


def by_words(tokenizer_json: str) -> bool:
    """Whether a tokenizer encodes each word by itself, so that ``WordIds`` gives the ids of whole texts."""
    found = json.loads(tokenizer_json)
    return (found["normalizer"] == NORMALIZER and found["pre_tokenizer"] == SPLIT and not found["post_processor"]
            and found["model"].get("end_of_word_suffix") == WORD_END and not found["model"].get("dropout"))


class Letters(dict):
    """What the model of a tokenizer reads for a letter."""

    def __init__(self, tokenizer):
        super().__init__()
        self.prepare = lambda letter: tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(letter))

    def __missing__(self, letter: str) -> str:
        (self[letter], _), = self.prepare(letter)
        return self[letter]


def by_letters(word: str) -> bool:
    """Whether a word is one piece that is prepared letter by letter: Latin, Greek or Cyrillic letters that nothing composes or expands."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0530" and "\u0130" not in word and is_normalized("NFC", word))


class WordIds:
    """Ids of whole texts, by a tokenizer for which ``by_words`` holds; a distinct word is encoded once and remembered."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model, self.letters = self.tokenizer.model, Letters(self.tokenizer)
        self.known: dict[str, bytes] = {}

    def encoded(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of distinct words, as bytes; those of letters alone go straight to the tokenizer's model."""
        plain, ids, ends = [word for word in words if by_letters(word)], [], [0]
        for word in plain:
            ids += [token.id for token in self.model.tokenize("".join(map(self.letters.__getitem__, word)))]
            ends.append(4 * len(ids))
        data = np.array(ids, "<u4").tobytes()
        yield from ((word, data[start:end]) for word, start, end in zip(plain, ends, ends[1:]))
        rest = [word for word in words if not by_letters(word)]
        for at in range(0, len(rest), JOINED):
            some = rest[at:at + JOINED]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                yield word, np.array(found.ids, "<u4").tobytes()

    def of(self, texts: pd.Series) -> Iterator[np.ndarray]:
        """The ids of each text, with the end id."""
        spaced = pc.replace_substring(pc.fill_null(pa.array(texts, pa.large_string(), from_pandas=True), ""), "\n", " ")
        parts = pc.split_pattern(pc.replace_substring_regex(spaced, MARKS, r"\1 \2\3"), " ")
        cased = parts.flatten().dictionary_encode()
        forms = cased.dictionary
        lower = pc.if_else(pc.string_is_ascii(forms), pc.ascii_lower(forms), forms).dictionary_encode()
        asked, places = lower.dictionary.to_pylist(), lower.indices.to_numpy()[cased.indices.to_numpy()]
        if len(self.known) > CACHED_WORDS:
            # Frequent words are among those asked for just now.
            self.known = {word: self.known[word] for word in asked if word in self.known}
        self.known.update(self.encoded([word for word in asked if word not in self.known]))
        found = [self.known[word] for word in asked]
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        # A word's ids stand at its start among those of all distinct words and go where the ids before it end.
        starts, lengths = (np.cumsum(sizes) - sizes)[places], sizes[places]
        ends = np.cumsum(lengths)
        ids = ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]
        cuts = ends[np.cumsum(pc.list_value_length(parts).to_numpy()) - 1].tolist()
        for start, end in zip([0, *cuts], cuts):
            yield np.append(ids[start:end], np.uint32(END_ID))


class TextIds:
    """Ids of whole texts, by any tokenizer."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def of(self, texts: pd.Series) -> Iterator[np.ndarray]:
        """The ids of each text, with the end id."""
        for found in self.tokenizer.encode_batch_fast([text or "" for text in texts], add_special_tokens=False):
            yield np.array([*found.ids, END_ID], np.uint32)


def write_tokens(documents: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode every ``text`` and write the ids below ``path``, in ascending order of ``doc_id``.

    ``tokenizer`` is the file of any tokenizer; the default is ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    A null text is empty and has the end id alone.  Rows without a doc_id come
    first; rows that repeat one follow each other in the order of their texts.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer_json, encoder = documents.sparkSession.sparkContext.broadcast(content), WordIds if by_words(content) else TextIds

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part = encoder(tokenizer_json.value), TaskContext.get().partitionId()
        segment, before, ids, docs, size = 0, 0, [], [], 0

        def closed() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "segment": [segment], "before": [before], "n_ids": [size], "doc_ids": [docs],
                                 "lengths": [[len(x) for x in ids]], "levels": [pack(np.concatenate(ids))]})

        texts = (batch.iloc[at:at + TEXTS] for batch in batches for at in range(0, len(batch), TEXTS))
        for some in texts:
            for doc, own in zip(some["doc_id"].astype(object), words.of(some["text"])):
                ids.append(own)
                docs.append(None if pd.isna(doc) else int(doc))
                size += len(ids[-1])
                if size >= SEGMENT_IDS:
                    yield closed()
                    segment, before, ids, docs, size = segment + 1, before + size, [], [], 0
        if ids:
            yield closed()

    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(encoded, f"part int, segment int, before long, n_ids long, doc_ids array<long>, lengths array<long>, levels {LEVELS}")
     .write.parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a token store with ``start``, the number of ids before each."""
    segments = spark.read.parquet(path)
    # One row for each task that wrote, so the table of parts stays small.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("all"))
    first = F.sum("all").over(Window.partitionBy(F.lit(0)).orderBy("part")) - F.col("all")
    return (segments.join(F.broadcast(parts.select("part", first.alias("first"))), "part")
            .withColumn("start", F.col("first") + F.col("before")).drop("first", "before"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start, n_tokens and the CRC-32 of its ids as little-endian 32-bit integers.

    Each document's last token is also read by its place alone; the job fails if it isn't the end id.
    """
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, docs, lengths, levels in batch.itertuples(index=False):
                ids, ends = unpack(levels).astype("<u4"), np.cumsum(lengths)
                if any(token_at(levels, end - 1) != END_ID for end in ends.tolist()):
                    raise ValueError(f"a document of the segment from token {start} on has no end")
                yield pd.DataFrame({
                    "doc_id": pd.array(docs, "Int64") if None in docs else docs, "start": start + ends - lengths, "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(ids[end - size:end]) for end, size in zip(ends, lengths)]})

    return read_segments(spark, path).select("start", "doc_ids", "lengths", "levels").mapInPandas(
        decoded, "doc_id long, start long, n_tokens long, ids_crc32 long")
