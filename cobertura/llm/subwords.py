"""Exact, fast sub-word encoding of many texts with a ``tokenizers`` vocabulary file.

A vocabulary first splits a text into pieces, such as words, digits and runs of signs,
and then each piece into sub-words, whatever stands beside it. Here many texts are split
at once with array operations, and each distinct piece is encoded once per process and
then looked up. That is many times faster than encoding whole texts, because most pieces
of a corpus repeat.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

VOCABULARY_FILE = "word_bpe_49k.json"
# The split that array operations can do; vocabularies with another one are split by their pattern.
_WORDS_DIGITS_SIGNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE, _SIGN, _LETTER, _DIGIT = range(4)
# Characters that may need more than lower case to be normalized. The first of a run may join the one before it.
_UNUSUAL = re.compile(r"[^\0-\u012f\u0131-\u02ff]")
_UNUSUAL_RUN = re.compile(f".?{_UNUSUAL.pattern}+", re.S)
_MAX_CACHED_WORDS = 200_000


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _character_kinds() -> np.ndarray:
    """The kind of every code point, as ``tokenizers`` knows them: white space, letter, digit or another sign."""
    from tokenizers import Regex, pre_tokenizers

    def found(pattern: str, text: str) -> list[tuple[int, int]]:
        return [span for _, span in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text)]

    codes = np.arange(0x40000, dtype=np.uint32)  # higher ones are neither letters, digits nor white space
    codes[0xD800:0xE000] = ord("?")  # these stand for no character
    kinds = np.full(0x110000, _SIGN, np.uint8)
    for block in range(0, len(codes), 0x1000):  # the library takes a hundred bytes for each character of a text
        characters = codes[block:block + 0x1000].tobytes().decode("utf-32-le")
        runs = found(r"\p{L}+|\p{N}+|\s+", characters)
        heads = "".join(characters[start] for start, _ in runs)
        for kind, pattern in ((_SPACE, r"\s"), (_LETTER, r"\p{L}"), (_DIGIT, r"\p{N}")):
            for i, _ in found(pattern, heads):
                kinds[block + runs[i][0]:block + runs[i][1]] = kind
    return kinds


class WordEncoder:
    """Encodes texts piece by piece; pieces already seen come from a bounded cache.

    For vocabularies that split words by a pattern and then merge bytes. Known pieces are
    held in arrays, a few bytes each: Spark may deal tasks to many Python processes in turn,
    and each keeps its encoder.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_file(path)
        normalize = tokenizer.normalizer.normalize_str
        self._normalize = lru_cache(50_000)(lambda run: normalize(run.encode("utf-8", "replace").decode()))
        self._merge = tokenizer.model.tokenize
        steps = json.loads(tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self._pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self._kinds = _character_kinds() if self._pattern.pattern == _WORDS_DIGITS_SIGNS else None
        self._markers = {t.content.encode(): i for i, t in tokenizer.get_added_tokens_decoder().items()}
        contents = [marker.decode() for marker in self._markers]
        self._marker = re.compile(f"({'|'.join(map(re.escape, contents)) or '(?!)'})")
        self._marker_start = os.path.commonprefix(contents)
        # The printable stand-in character of each byte, as the vocabulary spells it.
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._spelling = {}
        samples = [*range(0x800), *range(0x800, 0xD800, 0x400), *range(0xE000, 0x110000, 0x1000)]
        for char in map(chr, samples):
            spelled = level.pre_tokenize_str(char)[0][0]
            self._spelling.update(zip(char.encode(), spelled, strict=True))
        self._known = pa.array([], pa.large_binary())
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._uses = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    @property
    def _index(self) -> dict[bytes, int]:
        """The known pieces with their numbers."""
        return {piece: n for n, piece in enumerate(self._known.to_pylist())}

    def _forget(self) -> None:
        """Keep only the pieces used most: most words of a corpus are rare and don't come again soon."""
        most = np.sort(np.argsort(self._uses, kind="stable")[-_MAX_CACHED_WORDS // 4:])
        self._ids, self._lengths = self._ids_of(most), self._lengths[most]
        self._starts, self._uses = np.cumsum(self._lengths) - self._lengths, self._uses[most]
        self._known = self._known.take(pa.array(most))

    def _ids_of(self, which: np.ndarray) -> np.ndarray:
        """The ids of known pieces, by their numbers, one after another."""
        lengths = self._lengths[which]
        source = np.repeat(self._starts[which] - np.cumsum(lengths) + lengths, lengths)
        source += np.arange(len(source))
        return self._ids[source]

    def _learn(self, pieces: pa.Array) -> None:
        ids, lengths = array("I"), []
        for piece in pieces.to_pylist():
            before = len(ids)
            if piece in self._markers:
                ids.append(self._markers[piece])
            else:
                text = piece.decode("latin-1")
                plain = piece.isascii() and text.isprintable()
                ids.extend([t.id for t in self._merge(text if plain else text.translate(self._spelling))])
            lengths.append(len(ids) - before)
        self._known = pa.concat_arrays([self._known, pieces])
        self._starts = np.append(self._starts, len(self._ids) + np.cumsum(lengths, dtype=np.int64) - lengths)
        self._lengths = np.append(self._lengths, lengths)
        self._uses = np.append(self._uses, np.zeros(len(pieces), np.int64))
        self._ids = np.append(self._ids, np.frombuffer(ids, np.uint32))

    def _normalized(self, text: str) -> str:
        if not text.isascii() and _UNUSUAL.search(text):
            text = _UNUSUAL_RUN.sub(lambda run: self._normalize(run[0]), text)
        return text.lower()

    def _split(self, text: str, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which characters of a normalized text start a piece, and which belong to one."""
        if self._kinds is None:
            starts, inside = np.zeros((2, len(chars)), bool)
            for match in self._pattern.finditer(text):
                starts[match.start()] = inside[match.start():match.end()] = True
            return starts, inside
        kinds = self._kinds[chars]
        inside = kinds != _SPACE
        starts = kinds == _DIGIT
        starts[1:] |= kinds[1:] != kinds[:-1]
        starts[:1] = True
        starts &= inside
        # A short ending such as 's or 'll is a piece; letters after it start another one.
        quotes = np.flatnonzero((chars[:-3] == ord("'")) & starts[:-3])
        one, two = chars[quotes + 1], chars[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = (one == ord("l")) & (two == ord("l")) | np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))
        starts[quotes[short | long] + 1] = False
        for after in (quotes[short] + 2, quotes[long] + 3):
            starts[after] = inside[after]
        return starts, inside

    def _pieces(self, texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts one after another, and each text's end among them."""
        parts, last, markers = [], [], []
        for text in texts:
            if text and self._marker_start in text:
                # Texts between markers are split each on its own.
                own = self._marker.split(text)
                markers += range(len(parts) + 1, len(parts) + len(own), 2)
                own[::2] = map(self._normalized, own[::2])
                parts += own
            else:
                parts.append(self._normalized(text or ""))
            last.append(len(parts) - 1)
        ends = np.cumsum([len(part) + 1 for part in parts], dtype=np.int64)
        joined = "\n".join(parts) + "\n\n\n\n"
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts, inside = self._split(joined, chars)
        for i in markers:
            begin, end = ends[i] - len(parts[i]) - 1, ends[i] - 1
            inside[begin:end], starts[begin:end], starts[begin] = True, False, True
        first = np.flatnonzero(starts)
        chars = chars[inside]
        data = chars.tobytes().decode("utf-32-le").encode()
        at = np.append(np.flatnonzero(starts[inside]), len(chars))
        if len(data) > len(chars):
            sizes = np.add(chars > 0x7F, 1, dtype=np.uint8) + (chars > 0x7FF) + (chars > 0xFFFF)
            at[1:] = np.cumsum(sizes, dtype=np.int64)[at[1:] - 1]
        buffers = [None, pa.py_buffer(at), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(first), buffers), np.searchsorted(first, ends[last])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (null: none) one after another, and each text's id count."""
        if len(self._known) > _MAX_CACHED_WORDS:
            self._forget()
        pieces, ends = self._pieces(texts)
        found = pc.index_in(pieces, value_set=self._known)
        which = found.fill_null(-1).to_numpy().astype(np.int64)
        if found.null_count:
            new = pieces.filter(found.is_null()).dictionary_encode()
            which[which < 0] = new.indices.to_numpy() + len(self._known)
            self._learn(new.dictionary)
        self._uses += np.bincount(which, minlength=len(self._uses))
        return self._ids_of(which), np.diff(np.append(0, np.cumsum(self._lengths[which]))[ends], prepend=0)


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a vocabulary file, loaded once."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def size_chunks(sizes: list[int | None], most: int):
    """Cut a list into (start, end) runs whose sizes add up to about ``most``."""
    start = total = 0
    for i, size in enumerate(sizes):
        total += size or 0
        if total >= most:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(sizes):
        yield start, len(sizes)


def text_chunks(texts: list[str | None], max_chars: int = 3_000_000):
    """Cut a list of texts into (start, end) runs of about ``max_chars`` characters."""
    return size_chunks([len(text or "") for text in texts], max_chars)
