"""Token ids of texts, worked out once for each distinct word.

Texts are cut where a vocabulary never joins what lies on both sides, and the
ids of every stretch are remembered.  That is exact, and several times faster
than running the tokenizer over whole texts.  Which cuts are safe follows from
the tokenizer's own rules; texts of a tokenizer with other rules than the two
kinds known here are encoded whole.
"""

from __future__ import annotations

import json
import re
from array import array
from codecs import charmap_decode
from hashlib import sha256
from unicodedata import is_normalized

# White space in the sense of the tokenizers; Python's \s also has \x1c to \x1f.
_BLANK, _INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# White space other than the space and the line feed.
_OTHER_BLANKS = [c for c in map(chr, range(0x3001)) if re.match(_BLANK, c) and c not in " \n"]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
_LOWER_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Letters from here on may be newer than the tokenizer's tables.
_LATER = "\u0530"
# Marks that form a token of their own, or several, after a letter.
_MARKS = "#$%&*.,;:!?()/+="
# Stretches that a Python worker remembers before it starts anew.
REMEMBERED = 2_500_000
# The characters that stand for bytes in vocabularies: visible ones for
# themselves, all others for characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
_BYTE_CHARACTERS = "".join(chr(b if b in _VISIBLE else 256 + _HIDDEN.index(b)) for b in range(256))


class AfterSpace(dict):
    """The ids of stretches that follow a space, or begin with a line feed instead.

    Raises KeyError where blanks follow each other, as they belong together.
    """

    def __init__(self, stretches: TokenIds) -> None:
        super().__init__()
        self.stretches = stretches

    def __missing__(self, part: str) -> bytes:
        if part in ("", "\n"):
            raise KeyError(part)
        stretch = part if part[:1] == "\n" else " " + part
        # Not looked up there again, so it need not be remembered twice.
        ids = self[part] = self.stretches.get(stretch) or self.stretches.worked_out(stretch)
        return ids


class TokenIds(dict):
    """Little-endian 32-bit ids of stretches of text."""

    def __init__(self, vocabulary: bytes) -> None:
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.decode("utf-8"))
        self.model = self.tokenizer.model
        rules = json.loads(vocabulary)
        self.after_space = AfterSpace(self)
        self.cut = self._safe_cut(rules)

    def _safe_cut(self, rules: dict):
        """How to cut a text into stretches, or None if only whole texts are safe."""
        plain = not any(re.search(rf"\s|^\w*$|\w[{_MARKS}]", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
                        for t in rules["added_tokens"])
        if not plain or rules["post_processor"] or rules["truncation"] or rules["padding"]:
            return None
        split = rules["pre_tokenizer"] or {}
        if rules["normalizer"] is None and split == _BYTE_LEVEL:
            self.keeps_blanks = True
            # A run of blanks belongs to the word after it.
            return re.compile(f"{_BLANK}*{_INK}+|{_BLANK}+").findall
        if (rules["normalizer"] == _LOWER_CASE and split.get("type") == "Sequence"
                and split["pretokenizers"][0].get("pattern") == {"Regex": _WORD_PATTERN}):
            self.keeps_blanks = False
            return lambda text: text.replace("\n", " ").split(" ")
        return None

    @classmethod
    def shared(cls, vocabulary: bytes) -> TokenIds:
        """One for each vocabulary, for all tasks that this Python worker runs."""
        # Set on first use: an attribute of the class body would be reset
        # whenever a task brings the class along by value.
        if "loaded" not in cls.__dict__:
            cls.loaded = {}
        key = sha256(vocabulary).digest()
        if key not in cls.loaded:
            cls.loaded[key] = cls(vocabulary)
        return cls.loaded[key]

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, text: str) -> bytes:
        """Letters, perhaps after a space, which go straight to the model."""
        if not text.isalpha() or not text.isascii():
            text = charmap_decode(text.encode(), "strict", _BYTE_CHARACTERS)[0]
        return array("I", [t.id for t in self.model.tokenize(text)]).tobytes()

    def worked_out(self, part: str) -> bytes:
        """The ids of a stretch that is not remembered yet."""
        head = part.rstrip(_MARKS)
        if self.keeps_blanks:
            letters = part[1:] if part[:1] in (" ", "\n") else part
            plain = letters.isalpha() and (letters.isascii() or max(letters) < _LATER)
        else:
            letters = part.lower() if part.isascii() else part
            plain = part.isalpha() and max(part) < _LATER and part.lower() == letters and is_normalized("NFC", part)
        if plain and part[:1] == "\n":
            ids = self["\n"] + self[letters]
        elif plain:
            ids = self._letters(part if self.keeps_blanks else letters)
        elif head != part and head[-1:].isalpha() and head[-1:].lower().isalpha():
            ids = self[head] + self[part[len(head):]]
        else:
            ids = self._whole(part)
        return ids

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = self.worked_out(part)
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, as the tokenizer gives them without added tokens."""
        if self.cut is None:
            return self._whole(text or "")
        if len(self) + len(self.after_space) > REMEMBERED:
            self.clear(), self.after_space.clear()
        text = text or ""
        if self.keeps_blanks and text and not any(blank in text for blank in _OTHER_BLANKS):
            # With single blanks only, a plain split is faster and cuts at the same places.
            first, *others = text.replace("\n", " \n").split(" ")
            try:
                return (self[first] if first else b"") + b"".join(map(self.after_space.__getitem__, others))
            except KeyError:
                pass
        return b"".join(map(self.__getitem__, self.cut(text)))
