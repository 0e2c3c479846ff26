"""Token ids of many texts by the tokenizers library, which sees each distinct word once."""

import itertools
import os

import numpy as np
from tokenizers import Tokenizer

from farelake.llm.bpe import byte_letters, expand

KEPT_WORDS = 800_000
PROBE = " Ab  c,d\n\n's naïve. \n"
SIGNS = set(".,;:!?")
LATIN_END = "ɐ"


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number


class WordTokenizer:
    """An encoder for one vocabulary: the text of a ``tokenizer.json``.

    If the vocabulary drops white space and case, texts are cut at blanks and line feeds and
    the ids of every word are remembered.  Plain Latin words then go straight to the
    library's model, as nothing that it does before can change or split them.  With any
    other vocabulary, whole texts go to the library.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.size = 1 + max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        words = PROBE.lower().replace("\n", " ").split(" ")
        self.by_word = self._by_library([PROBE])[0] == [i for ids in self._by_library(words) for i in ids]
        self.by_word = self.by_word and self._of_plain("naïve") == self._by_library(["naïve"])[0]
        self.forget()

    def _by_library(self, texts: list) -> list:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _of_plain(self, word: str) -> list:
        """The ids of lower-case Latin letters."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.model.tokenize(word)]

    def ids_of(self, words: list) -> list:
        """The ids of each word; a sign after a plain word is a word of its own."""
        ids, signs, others = [], {s: self._by_library([s])[0] for s in SIGNS}, []
        for at, word in enumerate(words):
            sign = word[-1:] if word[-1:] in SIGNS else ""
            body = word[:-1] if sign else word
            if body.isalpha() and max(body) < LATIN_END and body == body.lower():
                ids.append(self._of_plain(body) + signs[sign] if sign else self._of_plain(body))
            else:
                ids.append(None)
                others.append(at)
        for at, found in zip(others, self._by_library([words[at] for at in others])):
            ids[at] = found
        return ids

    def forget(self):
        self.known = Numbers()
        self.flat, self.at, self.length = (np.zeros(0, dtype=np.int32) for _ in range(3))

    def learn(self, words: list, end_id: int):
        """Remember the ids of new words; None is the end of a text."""
        ids = self.ids_of([w or "" for w in words])
        if None in words:
            ids[words.index(None)] = [end_id]
        lengths = np.fromiter(map(len, ids), dtype=np.int32, count=len(ids))
        self.at = np.append(self.at, (len(self.flat) + np.cumsum(lengths) - lengths).astype(np.int32))
        self.length = np.append(self.length, lengths)
        self.flat = np.append(self.flat, np.fromiter(itertools.chain.from_iterable(ids), dtype=np.int32))

    def words(self, text: str) -> list:
        lowered = text.encode().lower().decode()  # A to Z alone
        if not any(t in lowered for t in self.added):
            text = lowered
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list, end_id: int) -> tuple:
        """The ids of all texts after each other, each with ``end_id`` at its end, and where each begins and ends."""
        if not self.by_word:
            found = self._by_library(texts)
            ends = np.cumsum([len(ids) + 1 for ids in found], dtype=np.int64)
            return np.array([i for ids in found for i in (*ids, end_id)], dtype=np.int32), np.append(0, ends)
        if len(self.known) > KEPT_WORDS:
            self.forget()
        words, counts = [], []
        for text in texts:
            mine = self.words(text)
            words += mine
            words.append(None)
            counts.append(len(mine) + 1)
        before = len(self.known)
        found = np.fromiter(map(self.known.__getitem__, words), dtype=np.int32, count=len(words))
        if len(self.known) > before:
            self.learn(list(itertools.islice(reversed(self.known), len(self.known) - before))[::-1], end_id)
        ids, ends = expand(self.flat, self.at[found], self.length[found])
        return ids, np.append(0, ends)[np.append(0, np.cumsum(counts, dtype=np.int64))]
