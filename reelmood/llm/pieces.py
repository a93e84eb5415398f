"""Encode texts to the pieces of a SentencePiece BPE model, and decode them, a batch at a time.

The different words of a batch are joined to one text whose suffixes are sorted.
Binary search finds all places of every piece in it. Each place is an edge from
its start to its end; taken in order of position, edges extend the encodings that
end where they start. Of the edges into a position, just one continues its
encoding with a pair of pieces that merging would leave apart: that one stays.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from reelmood.sources.tables import read_table

SPACE = "▁"
#: Bytes of text whose words are looked up together, and characters of different words that are searched together.
BATCH_BYTES, SEARCH_CHARS = 8 << 20, 1 << 19
_NEVER = np.iinfo(np.int64).max


@dataclass
class Vocabulary:
    """Pieces that merging can make, in order of merging, and what each is merged from.

    Single characters come first. ``ids`` has the model's number of each.
    """

    texts: list[str]
    ids: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pair_keys: np.ndarray
    pair_texts: np.ndarray
    byte_ids: np.ndarray
    by_id: list[bytes]

    def joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that two pieces make together, or _NEVER."""
        key = a * len(self.texts) + b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_texts[at], _NEVER)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves a border between pieces a and b, side by side.

        Walks back through the merges that made them, the later one first. At
        each step the two pieces at the border could have merged with each
        other; the border stands if their own merges came first every time.
        """
        apart = np.ones(len(a), dtype=bool)
        at = np.arange(len(a))
        until_a, until_b = np.full(len(a), _NEVER - 1), np.full(len(a), _NEVER - 1)
        while len(at):
            both = self.joined(a, b)
            crossed = (both < until_a) & (both <= until_b)
            apart[at[crossed]] = False
            undo_a = (a > b) & (self.right[a] >= 0)
            undo_b = ~undo_a & (self.left[b] >= 0)
            undo_a |= ~undo_b & (self.right[a] >= 0)
            until_a, until_b = np.where(undo_a, a, until_a), np.where(undo_b, b, until_b)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_b, self.left[b], b)
            go = ~crossed & (undo_a | undo_b)
            at, a, b, until_a, until_b = at[go], a[go], b[go], until_a[go], until_b[go]
        return apart


def _merge(symbols: list[str], rank: dict[str, int]) -> list[str]:
    """Merge neighbours, the pair with the lowest rank first, until two are left or none fits."""
    while len(symbols) > 2:
        best = min(range(len(symbols) - 1), key=lambda i: rank.get(symbols[i] + symbols[i + 1], _NEVER))
        if symbols[best] + symbols[best + 1] not in rank:
            break
        symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
    return symbols


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a BPE model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    every = range(model.vocab_size())
    plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    plain.sort(key=lambda i: (len(model.id_to_piece(i)) > 1, -model.get_score(i), i))
    rank = {model.id_to_piece(i): n for n, i in enumerate(plain)}
    halves = {t: _merge(list(t), rank) for t in rank}
    made = [t for t, h in halves.items() if len(h) <= 2 and all(x in rank for x in h)]
    place = {t: n for n, t in enumerate(made)}
    pairs = sorted((place[t[:k]] * len(made) + place[t[k:]], n) for n, t in enumerate(made) for k in range(1, len(t)) if t[:k] in place and t[k:] in place)
    side = lambda k: np.array([place[halves[t][k]] if len(t) > 1 else -1 for t in made])
    by_id = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
    byte_ids = np.zeros(256, dtype=np.int32)
    for i in every:
        if model.is_byte(i):
            byte = int(model.id_to_piece(i)[3:5], 16)
            byte_ids[byte], by_id[i] = i, bytes([byte])
        elif model.is_control(i):
            by_id[i] = b""
    keys, texts = np.array(pairs, dtype=np.int64).T
    ids = np.array([plain[rank[t]] for t in made], dtype=np.int32)
    return Vocabulary(made, ids, side(0), side(1), keys, texts, byte_ids, by_id)


def _below(keys: np.ndarray, order: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How many sorted suffixes are smaller than each wanted string, all found by one binary search."""
    low, high = np.zeros(wanted.shape[1], dtype=np.int64), np.full(wanted.shape[1], len(order))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(order) - 1)
        less, same = np.zeros(len(low), dtype=bool), np.ones(len(low), dtype=bool)
        for have, want in zip(keys[:, order[middle]], wanted, strict=True):
            less |= same & (have < want)
            same &= have == want
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def find_pieces(codes: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and piece of every place of a piece in the text.

    Characters are numbered by the alphabet of this text, so that a sort key
    holds many of them: seven bits each for most languages.
    """
    alphabet = np.unique(codes)
    bits = int(len(alphabet) + 1).bit_length()
    per_key = 63 // bits
    longest = max(map(len, vocabulary.texts))
    words = -(-longest // per_key)

    def packed(letters: np.ndarray) -> np.ndarray:
        """Keys over windows of the last axis, which is at least as long as all keys together."""
        out = []
        for w in range(words):
            key = np.zeros(letters[0].shape, dtype=np.int64)
            for letter in letters[w * per_key : (w + 1) * per_key]:
                key = (key << bits) | letter
            out.append(key)
        return np.stack(out)

    padded = np.concatenate([np.searchsorted(alphabet, codes) + 1, np.zeros(words * per_key, dtype=np.int64)])
    keys = packed([padded[k : k + len(codes)] for k in range(words * per_key)])
    order = np.lexsort(keys[::-1])
    sizes = np.array([len(t) for t in vocabulary.texts])
    wanted = _codes("".join(vocabulary.texts))
    letters = np.zeros((words * per_key, len(sizes)), dtype=np.int64)
    at = np.minimum(np.searchsorted(alphabet, wanted), len(alphabet) - 1)
    letters[_gather(np.zeros(len(sizes), dtype=np.int64), sizes), np.repeat(np.arange(len(sizes)), sizes)] = np.where(alphabet[at] == wanted, at + 1, -1)
    here = np.flatnonzero((letters >= 0).all(0))
    letters = letters[:, here]
    full = np.where(np.arange(len(letters))[:, None] < sizes[here], letters, (1 << bits) - 1)
    first, end = _below(keys, order, packed(letters)), _below(keys, order, packed(full))
    piece = np.repeat(here, end - first)
    return order[_gather(first, end - first)], sizes[piece], piece


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of runs that begin at ``starts`` and have ``sizes`` members, one after another."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and how many each word has.

    Words are kept apart by a character that no piece has. A character outside
    the vocabulary becomes its bytes.
    """
    codes = _codes("\0".join([*words, ""]))
    start, size, piece = find_pieces(codes, vocabulary)
    in_word = np.array([len(w) for w in words]) + 1
    first = np.cumsum(in_word) - in_word
    offset = np.arange(len(codes)) - np.repeat(first, in_word)
    last = np.full(len(codes) + 1, -1, dtype=np.int64)  # the piece that ends before a position; -1: none
    came = np.full(len(codes) + 1, -1, dtype=np.int64)
    reached = np.zeros(len(codes) + 1, dtype=bool)
    reached[first] = True
    unknown = np.ones(len(codes), dtype=bool)
    unknown[start[size == 1]] = False
    unknown[first + in_word - 1] = False
    strange = np.flatnonzero(unknown)
    start, size = np.concatenate([start, strange]), np.concatenate([size, np.ones(len(strange), dtype=np.int64)])
    piece = np.concatenate([piece, np.full(len(strange), -1)])
    longest = int(in_word.max(initial=0))
    by_offset = np.argsort(offset[start].astype(np.min_scalar_type(longest)), kind="stable")
    start, size, piece = start[by_offset], size[by_offset], piece[by_offset]
    steps = np.searchsorted(offset[start], np.arange(longest + 1))
    for a, b in zip(steps[:-1], steps[1:], strict=True):
        s, n, p = start[a:b], size[a:b], piece[a:b]
        fits = reached[s]
        both = np.flatnonzero(fits & (last[s] >= 0) & (p >= 0))
        fits[both] = vocabulary.stay_apart(last[s[both]], p[both])
        s, n, p = s[fits], n[fits], p[fits]
        last[s + n], came[s + n], reached[s + n] = p, s, True
    chosen, at = np.zeros(len(codes) + 1, dtype=bool), first + in_word - 1
    while len(at := at[came[at] >= 0]):
        chosen[at] = True
        at = came[at]
    ends = np.flatnonzero(chosen)
    pieces, word = last[ends], np.searchsorted(first, ends, "right") - 1
    word -= first[word] == ends
    ids = vocabulary.ids[pieces]
    odd = np.flatnonzero(pieces < 0)
    letters = [chr(c).encode() for c in codes[ends[odd] - 1]]
    length = np.ones(len(ids), dtype=np.int64)
    length[odd] = [len(x) for x in letters]
    ids, word = np.repeat(ids, length), np.repeat(word, length)
    ids[_gather((np.cumsum(length) - length)[odd], length[odd])] = vocabulary.byte_ids[np.frombuffer(b"".join(letters), dtype=np.uint8)]
    return ids.astype(np.int32), np.bincount(word, minlength=len(words))


def _runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut a list into runs of about ``most`` in size."""
    part = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    return ((int(a), int(b)) for a, b in zip(edges[:-1], edges[1:], strict=True) if a < b)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All texts cut before each run of spaces, and how many cuts each text has. A non-empty text gets a space in front."""
    spaced = pc.replace_substring(texts, SPACE, " ")
    spaced = pc.if_else(pc.equal(spaced, ""), "", pc.binary_join_element_wise(" ", spaced, "")).cast(pa.large_string())
    sizes = pc.binary_length(spaced).to_numpy().astype(np.int64)
    data = np.frombuffer("".join(spaced.to_pylist()).encode(), dtype=np.uint8)
    begin = data == 0x20
    begin[1:] &= data[:-1] != 0x20
    begin[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    cuts = np.flatnonzero(begin)
    per_text = np.diff(np.searchsorted(cuts, np.concatenate([[0], np.cumsum(sizes)])))
    offsets = np.append(cuts, len(data)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(cuts), pa.py_buffer(offsets), pa.py_buffer(data))
    return words.dictionary_encode(), per_text


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """The piece ids of each text, as the model's own encoder gives them; null and empty texts have none."""
    words, per_text = _words(pc.fill_null(texts, ""))
    if not len(words):
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    every = [w.replace(" ", SPACE) for w in words.dictionary.to_pylist()]
    encoded = [encode_words(every[a:b], vocabulary) for a, b in _runs(np.array([len(w) for w in every]), SEARCH_CHARS)]
    ids, sizes = (np.concatenate(x) for x in zip(*encoded, strict=True))
    which = words.indices.to_numpy().astype(np.int64)
    flat = ids[_gather((np.cumsum(sizes) - sizes)[which], sizes[which])]
    upto = np.concatenate([[0], np.cumsum(sizes[which])])[np.concatenate([[0], np.cumsum(per_text)])]
    return pa.ListArray.from_arrays(pa.array(upto.astype(np.int32)), pa.array(flat))


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The text of each list of ids, without the space that encoding put in front; bad bytes become replacement characters."""
    sizes = np.array([len(b) for b in vocabulary.by_id])
    data = np.frombuffer(b"".join(vocabulary.by_id), dtype=np.uint8)
    flat = ids.flatten().to_numpy().astype(np.int64)
    out = data[_gather((np.cumsum(sizes) - sizes)[flat], sizes[flat])].tobytes()
    ends = np.concatenate([[0], np.cumsum(sizes[flat])])[ids.offsets.to_numpy()]
    return pa.array([out[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())


def _encoder(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            for a, b in _runs(pc.binary_length(texts).to_numpy().astype(np.int64), BATCH_BYTES):
                part = texts.slice(a, b - a)
                ids = encode_texts(part, vocabulary)
                restored = pc.equal(decode_ids(ids, vocabulary), part)
                count = pc.list_value_length(ids).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a), count, ids, restored], names=["doc_id", "n_pieces", "pieces", "restored"])

    return encode


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_pieces, pieces (ids) and ``restored``: whether decoding gives the text back.

    That fails only for texts that hold the model's own sign for a space. Null
    texts are empty. The vocabulary is read once and sent to the tasks; its size
    is fixed by the model. There is no shuffle, and repeated rows stay.
    """
    encode = _encoder(load_vocabulary(model_file))
    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, n_pieces bigint, pieces array<int>, restored boolean")


def encoded_corpus(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """All documents as pieces of the BPE model in the folder that TOKENIZER_DIR names, or of another one."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, folder, "documents"), model_file)
