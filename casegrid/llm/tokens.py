"""Tokenising whole texts, each distinct word only once per task.

Words of a language repeat, so a task keeps what the tokenizer made of the last words it saw. The
texts are cut only where the tokenizer always cuts, so the ids are those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Unicode white space, as regular expressions for text see it.
SPACE = (r"[\x09-\x0D \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
REMEMBERED = 400_000


class ChunkEncoder:
    """Encodes arrays of whole texts chunk by chunk and remembers the chunks.

    ``keeps_spaces``: the tokenizer puts a single space into the word after it (byte-level BPE);
    otherwise it drops white space. ``encode_chunks`` says what the tokenizer makes of new chunks.
    """

    #: Searches a chunk for characters that take ``encode_chunks`` longer; such chunks are kept apart.
    odd: Callable[[str], object] | None = None

    def __init__(self, keeps_spaces: bool, remembered: int = REMEMBERED):
        self.keeps_spaces = keeps_spaces
        self.remembered = remembered
        self._forget()

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks in order, and their number per chunk."""
        raise NotImplementedError

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids start."""
        chunks, codes, starts = self._cut(texts)
        place = self._look_up(chunks)[codes]
        sizes = np.diff(self.starts)[place]
        ends = np.cumsum(sizes)
        take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[place] - (ends - sizes), sizes)
        return self.pool[take], np.concatenate([[0], ends])[starts]

    def _cut(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Distinct chunks, the chunk numbers of all texts, and where each text's chunks start."""
        if not self.keeps_spaces:
            lists = pc.ascii_split_whitespace(texts)
            coded = lists.flatten().dictionary_encode()
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            return (coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False),
                    np.concatenate([[0], np.cumsum(sizes)]))
        # A space between other white space belongs to a longer run; such a text stays in one piece.
        odd = pc.match_substring_regex(texts, f"{SPACE} ({SPACE}|$)")
        lists = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        flat = lists.flatten()
        heads = pc.if_else(odd, texts, flat.take(pa.array(starts[:-1])))
        coded = flat.dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        codes[starts[:-1]] = len(coded.dictionary) + np.arange(len(texts))
        spaced = pc.binary_join_element_wise("", coded.dictionary, " ")
        return spaced.to_pylist() + heads.to_pylist(), codes, starts

    def _look_up(self, chunks: list[str]) -> np.ndarray:
        if len(self.known) > self.remembered:
            self._forget()
        place = np.fromiter(map(self.known.get, chunks, repeat(-1)), np.int64, len(chunks))
        missing = np.flatnonzero(place < 0)
        asked = [chunks[k] for k in missing.tolist()]
        new = list(dict.fromkeys(asked))
        if self.odd:
            found = list(map(self.odd, new))
            new = [c for c, odd in zip(new, found) if not odd] + [c for c, odd in zip(new, found) if odd]
        pieces, sizes = [self.pool], []
        for a in range(0, len(new), 2000):
            part = new[a:a + 2000]
            ids, counts = self.encode_chunks(part)
            pieces.append(ids)
            sizes.append(counts)
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.pool = np.concatenate(pieces)
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])
            place[missing] = np.fromiter(map(self.known.__getitem__, asked), np.int64, len(asked))
        return place


def token_bytes(vocabulary: dict[str, int], word_end: str | None) -> dict[bytes, int]:
    """The bytes of each token of a byte-level vocabulary, which writes every byte as one printable
    character. A word's end becomes a space."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(c): bytes([b]) for c, b in [*zip(shown, shown), *zip(range(256, 512), hidden)]}
    result = {}
    for token, number in vocabulary.items():
        ends = bool(word_end) and token.endswith(word_end)
        plain = token[:-len(word_end)] if ends else token
        result[b"".join(map(byte.__getitem__, plain)) + b" " * ends] = number
    return result


class TextEncoder(ChunkEncoder):
    """Encodes by a byte-level BPE file of the ``tokenizers`` library, without special tokens; a text that
    names a special token is encoded as plain text.

    The ids are those of that library. Most of them come from ``tiktoken``, which merges several times
    faster: whole texts if the tokenizer keeps spaces, otherwise new words of simple characters. It
    needs a vocabulary whose ids rise in the order of merging; other files go through the library.
    """

    #: How a text is split that keeps its spaces, and the words of one that does not.
    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
    #: Characters other than those that are split and turned into lower case alike everywhere.
    odd = re.compile(r"[^!-~À-ÖØ-öø-ÿ]").search
    #: White space of this length is too much for the quick way.
    GAP = 50_000

    def __init__(self, path: str, keeps_spaces: bool, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__(keeps_spaces, remembered)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.quick = self._quick(content["model"], {t["content"] for t in content["added_tokens"]})

    def _quick(self, model: dict, special: set[str]):
        import tiktoken

        end, vocabulary = model.get("end_of_word_suffix"), model["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged) or bool(end) == self.keeps_spaces:
            return None
        ranks = token_bytes({t: n for t, n in vocabulary.items() if t not in special}, end)
        return tiktoken.Encoding("file", pat_str=self.SPLIT if self.keeps_spaces else r"\S+ |\n", mergeable_ranks=ranks,
                                 special_tokens={})

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not (self.keeps_spaces and self.quick):
            return super().__call__(texts)
        ids = [self._whole(t) for t in texts.to_pylist()]
        return (np.concatenate([np.empty(0, np.int32), *ids]),
                np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)]))

    def _whole(self, text: str) -> np.ndarray:
        if len(text) > self.GAP and re.search(rf"\s{{{self.GAP}}}", text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        return np.array(self.quick.encode_ordinary(text), np.int32)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.quick and not self.odd("".join(chunks)):
            # Every word gets a space, which stands for its end; line ends, which no word has, part the chunks.
            ids = np.array(self.quick.encode_ordinary(self.WORD.sub(r"\g<0> ", "\n".join([*chunks, ""]).lower())), np.int32)
            cuts = np.flatnonzero(ids == self.quick.encode_single_token(b"\n"))
            return np.delete(ids, cuts), np.diff(cuts, prepend=-1) - 1
        done = self.tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
        return np.array(done.ids, np.int32), np.bincount(np.array(done.word_ids, np.int64), minlength=len(chunks))


def with_end(ids: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end`` after each document's, and the new starts."""
    return np.insert(ids, starts[1:], end), starts + np.arange(len(starts))


def id_bytes(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Each document's ids as little-endian unsigned 32-bit integers."""
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1,
                                 [None, pa.py_buffer((starts * 4).astype(np.int64)),
                                  pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
