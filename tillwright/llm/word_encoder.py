"""Token ids of texts by way of their words.

The tokenizer in use lower-cases a text, splits it into words and encodes each
word by itself. So a Python worker splits many texts at once, remembers the ids
of the words it has seen lately, and has the tokenizers library encode new ones only.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwright.llm.recent import Recent

TOKENIZER_FILE = "word_bpe_49k.json"
# Words whose ids a Python worker remembers (see `Recent`).
REMEMBERED_WORDS = 400_000
WORDS_IN_A_CALL = 20
# Documents are encoded together up to about so many bytes of text: the more, the fewer words are looked up again.
TEXT_BYTES = 4 << 20

# Latin-1 texts without other control characters. For them, the pattern below splits as the tokenizer's own does.
_PLAIN = re.compile(r"[\t\n\r -~¡-ÿ]*")
_WORDS = re.compile(r"[a-zªµºß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9²³¹¼-¾]|[^\sa-z0-9ª²³µ¹º¼-¾ß-öø-ÿ]+".encode("latin-1"))

# The same split for arrays of characters: space, letters, digits (each a word by itself) and other signs.
SPACE, LETTER, DIGIT, SIGN = range(4)
_LATIN = [chr(c) for c in range(256)]
_KINDS = bytes(SPACE if c.isspace() else LETTER if c.isalpha() else DIGIT if c.isnumeric() else SIGN for c in _LATIN)
_LOWER = "".join(_LATIN).lower().encode("latin-1")
_SPACES = "".join(filter(str.isspace, _LATIN)).encode("latin-1")


def _plain_words(texts: list[str]) -> tuple[list[bytes], pa.Array, np.ndarray]:
    """Distinct words of plain texts, the places among them of all words in order, and the number of words before each text and in all."""
    lower = "\n".join([*texts, "\n\n"]).encode("latin-1").translate(_LOWER)
    data, kinds = np.frombuffer(lower, np.uint8), np.frombuffer(lower.translate(_KINDS), np.uint8)
    inside = kinds != SPACE
    starts = np.r_[True, kinds[1:] != kinds[:-1]] & inside | (kinds == DIGIT)
    # An apostrophe after a letter, digit or space takes the letters of a contraction with it.
    marks = np.flatnonzero(starts & (data == ord("'")))
    first, second = data[marks + 1], data[marks + 2]
    pairs = [(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")]
    length = np.isin(first, np.frombuffer(b"stmd", np.uint8)) + 2 * np.logical_or.reduce(pairs)
    marks, length = marks[length > 0], length[length > 0]
    starts[marks + 1] = False
    after = marks + 1 + length
    starts[after] = inside[after]

    joined = lower.translate(None, _SPACES)
    offsets = np.append(np.flatnonzero(starts[inside]), len(joined)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined)]).dictionary_encode()
    borders = accumulate((len(t) + 1 for t in texts), initial=0)
    counts = [np.count_nonzero(starts[a:b]) for a, b in pairwise(borders)]
    return words.dictionary.to_pylist(), words.indices, np.cumsum([0, *counts])


def tokenizer_spec(folder: str | None = None) -> str:
    """The JSON of the word tokenizer in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts as the library does with ``add_special_tokens=False``.

    ``spec`` is the JSON of a tokenizer that lower-cases texts, splits them as
    `word_bpe_49k.json` does and marks the last token of each word by a suffix.
    """

    def __init__(self, spec: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(spec)
        self.whole.no_truncation()
        self.whole.no_padding()
        data = json.loads(spec)
        self.added = [t["content"] for t in data["added_tokens"]]
        # The same vocabulary for words that are split and lower-cased already.
        split = {"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
        steps = {"normalizer": None, "added_tokens": [], "truncation": None, "padding": None}
        self.words = Tokenizer.from_str(json.dumps(data | steps | {"pre_tokenizer": {"type": "Sequence", "pretokenizers": split}}))
        self.ends = np.zeros(max(data["model"]["vocab"].values()) + 1, bool)
        suffix = data["model"]["end_of_word_suffix"]
        self.ends[[i for token, i in data["model"]["vocab"].items() if token.endswith(suffix)]] = True
        self.known = Recent(REMEMBERED_WORDS)

    def _plain(self, text: str) -> bool:
        return _PLAIN.fullmatch(text) is not None and not any(a in text for a in self.added)

    def _split(self, text: str) -> list[bytes | str]:
        """Lower-case words as Latin-1 bytes, and whole pieces between spaces where only the library can tell the words."""
        pieces = text.replace("\n", " ").split(" ")
        return list(chain.from_iterable(_WORDS.findall(p.lower().encode("latin-1")) if self._plain(p) else [p] for p in pieces))

    def _learn_words(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word, which are remembered."""
        groups = [b" ".join(words[i : i + WORDS_IN_A_CALL]).decode("latin-1") for i in range(0, len(words), WORDS_IN_A_CALL)]
        found = self.words.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(f.ids for f in found), "<u4")
        packed, ends = ids.tobytes(), 4 * np.flatnonzero(self.ends[ids]) + 4
        results = [packed[a:b] for a, b in pairwise([0, *ends.tolist()])]
        self.known.update(zip(words, results, strict=True))
        return results

    def _learn(self, units: list[bytes | str]) -> None:
        pieces = [u for u in units if isinstance(u, str)]
        for piece, found in zip(pieces, self.whole.encode_batch_fast(pieces, add_special_tokens=False), strict=True):
            self.known[piece] = np.array(found.ids, "<u4").tobytes()
        self._learn_words([u for u in units if isinstance(u, bytes)])

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        words, places, borders = _plain_words(texts)
        if not words:
            return [np.empty(0, "<u4") for _ in texts]
        found = self.known.recall(words)
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._learn_words([words[i] for i in new]), strict=True):
            found[i] = ids
        # The ids of all words, one after the other.
        every = pa.array(found, pa.large_binary()).take(places)
        _, offsets, data = every.buffers()
        ends = np.frombuffer(offsets, np.int64, len(every) + 1)[borders] // 4
        ids = np.frombuffer(data, "<u4", ends[-1])
        return [ids[a:b] for a, b in pairwise(ends.tolist())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as unsigned 32-bit integers."""
        plain = [self._plain(t) for t in texts]
        found = iter(self._encode_plain([t for t, simple in zip(texts, plain, strict=True) if simple]))
        split = [None if simple else self._split(t) for t, simple in zip(texts, plain, strict=True)]
        self._learn(self.known.missing(chain.from_iterable(filter(None, split))))
        return [next(found) if units is None else np.frombuffer(b"".join(map(self.known.__getitem__, units)), "<u4") for units in split]


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(spec: str) -> WordEncoder:
    """One encoder for each tokenizer in a Python worker, kept from task to task."""
    if spec not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[spec] = WordEncoder(spec)
    return _ENCODERS[spec]


def encoded(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and token ids of the documents in ``batches(doc_id, text)``, some at a time. A null text counts as empty."""
    encoder = word_encoder(spec)
    for batch in filter(len, batches):
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
            some = batch.slice(start, end - start)
            yield some.column("doc_id").to_pylist(), encoder.encode([t or "" for t in some.column("text").to_pylist()])
