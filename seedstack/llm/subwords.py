"""Streaming byte-pair encoding with word ends, and its decoder.

The encoder is a transducer: text goes in block by block, ids come out as soon
as no later text can change them, and what it holds between blocks is bounded.

* The ids of every prefix of a word end in exactly one token.  It is the one that
  may stand behind the last token of the prefix before it, and it is at most
  ``lookahead`` bytes long, the longest token that the merge list can build.
* What all prefixes that end within the last ``lookahead`` bytes share is
  therefore final and is emitted, so a run without white space may have any length.
* White space ends every merge, so a finished word is final.  Words repeat, so
  their ids are remembered (a bounded table), and the unseen words of a block go
  through the transducer side by side, as array operations.

The decoder maps ids to the bytes of their token strings and bytes to text with
an incremental UTF-8 state machine, so ids may also arrive in pieces.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

from seedstack.llm.words import cut, find_words, grouped, word_at

# Bytes of text taken at a time, slots and ids of remembered words (a word whose
# slot another word takes is encoded again), and the length in bytes from which a
# run is encoded prefix by prefix.
BLOCK_BYTES = 1 << 20
WORD_SLOTS = 1 << 21
REMEMBERED_IDS = 1 << 23
LONG_RUN = 256
REMEMBERED_PAIRS = 1 << 16
NEVER = np.iinfo(np.int32).max
START = -1
HASH_BASE, HASH_SPREAD = np.uint64(0x5851F42D4C957F2D), np.uint64(0x9E3779B97F4A7C15)

# The tokenizer's own split pattern, for lower-case ASCII without white space.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9 ]+| ")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in token strings."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def sizes_by_end(tokens: Iterable[bytes]) -> list[list[int]]:
    """For each byte, the lengths of the tokens that end in it, shortest first."""
    found: list[set[int]] = [set() for _ in range(256)]
    for token in tokens:
        if token:
            found[token[-1]].add(len(token))
    return [sorted(sizes) for sizes in found]


class SubwordEncoder:
    """Encodes as the tokenizers library does for a BPE with ``</w>`` word ends.

    ``spec`` is the text of the tokenizer's JSON file.
    """

    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content.encode() for t in self.library.get_added_tokens_decoder().values()]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.rules = {int(k): i for i, k in enumerate(keys)}
        made = {int(token): i for i, token in enumerate(self.merged)}
        if any(made.get(vocab[part], -1) >= i for i, pair in enumerate(pairs) for part in pair):
            raise ValueError("a merge comes before the merges that build its parts")
        shown = byte_characters()
        self.inner_byte = np.array([vocab[c] for c in shown], np.int32)
        self.final_byte = np.array([vocab[c + end] for c in shown], np.int32)
        self.to_byte = {ord(c): b for b, c in enumerate(shown)}
        self.inner, self.final, self.spelled = {}, {}, {}
        for token, i in vocab.items():
            ends = token.endswith(end)
            raw = (token[: -len(end)] if ends else token).translate(self.to_byte).encode("latin-1")
            (self.final if ends else self.inner)[raw] = i
            self.spelled[i] = (raw, ends)
        self.lookahead = max(map(len, [*self.inner, *self.final]))
        self.inner_sizes, self.final_sizes = sizes_by_end(self.inner), sizes_by_end(self.final)
        self.edges: dict[int, tuple | None] = {}
        self.fitting: dict[int, bool] = {}
        self._index_tokens()
        self._forget()

    def _index_tokens(self) -> None:
        """Tokens by the hash of their bytes, complemented for tokens that end a word."""
        keys, ids = [], []
        for tokens, flip in ((self.inner, 0), (self.final, 2**64 - 1)):
            for raw, i in tokens.items():
                value = 0
                for byte in raw:
                    value = (value * int(HASH_BASE) + byte + 1) % 2**64
                keys.append(value ^ flip)
                ids.append(i)
        order = np.argsort(np.array(keys, np.uint64))
        self.token_keys, self.token_ids = np.array(keys, np.uint64)[order], np.array(ids, np.int32)[order]
        self.token_filter = np.zeros(1 << 20, bool)
        self.token_filter[self.token_keys * HASH_SPREAD >> np.uint64(44)] = True
        self.pair_answers = np.full(1 << 20, -1, np.int64)

    def _forget(self) -> None:
        self.slot_hash, self.slot_word = np.zeros(WORD_SLOTS, np.uint64), np.zeros(WORD_SLOTS, np.int32)
        self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.table, self.used = np.zeros(1 << 16, np.int32), 0

    # -- words ---------------------------------------------------------------

    def _split(self, words: list[bytes]) -> list[list[bytes]]:
        """The pieces of each of some words that aren't all ASCII."""
        normal, pre = self.library.normalizer, self.library.pre_tokenizer
        text = normal.normalize_str(b" ".join(words).decode())
        if text.count(" ") != len(words) - 1:  # other white space within a word
            return [self._split([w])[0] if len(words) > 1 else
                    [s.translate(self.to_byte).encode("latin-1") for s, _ in pre.pre_tokenize_str(text)] for w in words]
        shown = pre.pre_tokenize_str(text)
        coded = "\n".join([s for s, _ in shown]).translate(self.to_byte | {10: "\n"}).split("\n") if shown else []
        stops = np.flatnonzero(np.array([*text, " "]) == " ")
        edges = np.r_[0, np.searchsorted([at for _, (at, _) in shown], stops)].tolist()
        return [[s.encode("latin-1") for s in coded[a:b]] for a, b in zip(edges, edges[1:])]

    def _pieces(self, words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
        """The words' pieces in order, and how many each word has."""
        plain = [i for i, w in enumerate(words) if w.isascii()]
        other = [i for i, w in enumerate(words) if not w.isascii()]
        split: list[list[bytes]] = [[]] * len(words)
        if plain:
            coded = [p.encode() for p in ASCII_PIECES.findall(b" ".join([words[i] for i in plain]).lower().decode())]
            begin = 0
            stops = [k for k, piece in enumerate(coded) if piece == b" "] + [len(coded)]
            for i, stop in zip(plain, stops, strict=True):
                split[i] = coded[begin:stop]
                begin = stop + 1
        if other:
            for i, own in zip(other, self._split([words[i] for i in other]), strict=True):
                split[i] = own
        return [piece for own in split for piece in own], np.fromiter(map(len, split), np.int64, len(split))

    def _candidates(self, raw: np.ndarray, place: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every token found in the pieces: where its last byte is, its length and its id."""
        found, value, reach = [], np.zeros(len(raw), np.uint64), np.arange(len(raw))
        for size in range(1, min(self.lookahead, int(place.max()) + 1) + 1):
            # The hash of the ``size`` bytes up to each place continues that of the place before it.
            reach = reach[place[reach] >= size - 1]
            value[reach] = (value[reach - 1] if size > 1 else np.uint64(0)) * HASH_BASE + raw[reach] + np.uint64(1)
            key = np.where(ends[reach], ~value[reach], value[reach])
            maybe = np.flatnonzero(self.token_filter[key * HASH_SPREAD >> np.uint64(44)])
            key = key[maybe]
            spot = np.minimum(np.searchsorted(self.token_keys, key), len(self.token_keys) - 1)
            hit = self.token_keys[spot] == key
            at = reach[maybe[hit]]
            found.append((at, np.full(len(at), size), self.token_ids[spot[hit]]))
        return tuple(np.concatenate(column) for column in zip(*found))

    def _fit_together(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """``_fits`` for arrays; answers are remembered in a table of fixed size."""
        keys = (before + 1).astype(np.int64) * self.width + token
        slot = (keys.astype(np.uint64) * HASH_SPREAD >> np.uint64(44)).astype(np.int64)
        answer = self.pair_answers[slot]
        fits = (answer & 1).astype(bool)
        unseen = np.flatnonzero(answer >> 1 != keys)
        if len(unseen):
            new, first, of = np.unique(keys[unseen], return_index=True, return_inverse=True)
            own = np.array([self._fits(*pair) for pair in zip(before[unseen[first]].tolist(), token[unseen[first]].tolist())])
            fits[unseen] = own[of]
            self.pair_answers[slot[unseen[first]]] = new * 2 + own
        return fits

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and the number of ids of each.

        The transducer takes one byte of every piece per step.  Pieces end before
        it would have to emit, so their ids are read back from their last bytes.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        if not len(lengths):
            return np.zeros(0, np.int32), lengths
        raw, last = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(lengths) - 1
        place = np.arange(len(raw)) - np.repeat(last + 1 - lengths, lengths)
        ends = np.zeros(len(raw), bool)
        ends[last] = True
        at, size, token = self._candidates(raw, place, ends)
        order = np.argsort(place[at], kind="stable")
        at, size, token = at[order], size[order], token[order]
        steps = np.cumsum(np.bincount(place[at], minlength=int(lengths.max())))
        chosen, length = np.full(len(raw), START, np.int32), np.zeros(len(raw), np.int64)
        for begin, stop in zip([0, *steps[:-1].tolist()], steps.tolist()):
            own, own_size, own_token = at[begin:stop], size[begin:stop], token[begin:stop]
            before = np.where(place[own] >= own_size, chosen[own - own_size], START)
            fits = self._fit_together(before, own_token)
            chosen[own[fits]], length[own[fits]] = own_token[fits], own_size[fits]
        if not length.all():
            raise ValueError("the merge list leaves a prefix without an encoding")
        kept = np.zeros(len(raw), bool)
        while len(last):
            kept[last] = True
            last = last[place[last] >= length[last]]
            last = last - length[last]
        counts = np.add.reduceat(kept, np.cumsum(lengths) - lengths, dtype=np.int64)
        return chosen[kept], counts

    def _learn(self, words: list[bytes]) -> None:
        """Encodes unseen words and adds them to the table."""
        odd = {i: self.library.encode(w.decode(), add_special_tokens=False).ids
               for i, w in enumerate(words) if b"<|" in w and any(s in w for s in self.special)}
        pieces, per_word = self._pieces([b"" if i in odd else w for i, w in enumerate(words)])
        long = {k: self.encode_run(p) for k, p in enumerate(pieces) if len(p) > LONG_RUN}
        ids, per_piece = self._encode_pieces([b"-" if k in long else p for k, p in enumerate(pieces)])
        if long or odd:
            parts = np.split(ids, np.cumsum(per_piece)[:-1]) if pieces else []
            for k, own in long.items():
                parts[k] = np.array(own, np.int32)
            edges = np.r_[0, np.cumsum(per_word)]
            joined = [np.array(odd[i], np.int32) if i in odd else np.concatenate([np.zeros(0, np.int32), *parts[edges[i]:edges[i + 1]]]) for i in range(len(words))]
            ids, counts = np.concatenate(joined), np.array([len(j) for j in joined], np.int64)
        else:
            counts = np.diff(np.r_[0, np.cumsum(per_piece)][np.r_[0, np.cumsum(per_word)]])
        if self.used + len(ids) > len(self.table):
            self.table = np.concatenate([self.table[: self.used], np.zeros(2 * (self.used + len(ids)), np.int32)])
        self.table[self.used : self.used + len(ids)] = ids
        self.starts = np.concatenate([self.starts, (self.used + np.cumsum(counts) - counts).astype(np.int32)])
        self.counts = np.concatenate([self.counts, counts.astype(np.int32)])
        self.used += len(ids)

    # -- the transducer ------------------------------------------------------

    def _edges(self, token: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]] | None:
        """The symbols at a token's left and right end while it is built from bytes.

        Each comes with the rank of the merge that replaces it.  None if the merge
        list gives other tokens for these bytes.
        """
        if token not in self.edges:
            raw, ends = self.spelled[token]
            ids = [int(self.inner_byte[b]) for b in raw]
            if ends:
                ids[-1] = int(self.final_byte[raw[-1]])
            left, right = [], []
            while len(ids) > 1:
                rank, k = min((self.rules.get(a * self.width + b, NEVER), k) for k, (a, b) in enumerate(zip(ids, ids[1:])))
                if rank == NEVER:
                    break
                if k == 0:
                    left.append((ids[0], rank))
                if k == len(ids) - 2:
                    right.append((ids[-1], rank))
                ids = [*ids[:k], int(self.merged[rank]), *ids[k + 2 :]]
            self.edges[token] = ([*left, (token, NEVER)], [*right, (token, NEVER)]) if ids == [token] else None
        return self.edges[token]

    def _fits(self, before: int, token: int) -> bool:
        """Whether the two tokens can stand side by side in an encoding (``START``: nothing before).

        They can't if a merge across their border comes before those that take its
        two symbols into their tokens.  Of equal merges the leftmost comes first.
        """
        own = self._edges(token)
        if own is None or before == START:
            return own is not None
        for a, a_gone in self._edges(before)[1]:
            for b, b_gone in own[0]:
                rank = self.rules.get(a * self.width + b, NEVER)
                if rank < a_gone and rank <= b_gone:
                    return False
        return True

    def encode_run(self, run: bytes) -> list[int]:
        """Ids of one piece of any length, emitted as they become final."""
        out: list[int] = []
        base, length, width, fitting = 0, len(run), self.width, self.fitting
        # The last token of every open prefix, and where that token begins.
        last, begins = {0: START}, {0: 0}

        def emit(stop: int) -> None:
            own = []
            while stop != base:
                own.append(last[stop])
                stop = begins[stop]
            out.extend(reversed(own))

        for stop in range(1, length + 1):
            known, sizes = (self.inner, self.inner_sizes) if stop < length else (self.final, self.final_sizes)
            for size in sizes[run[stop - 1]]:
                begin = stop - size
                if begin < base:
                    raise ValueError("the merge list leaves a prefix without an encoding")
                if (token := known.get(run[begin:stop])) is None:
                    continue
                before = last[begin]
                if (fits := fitting.get(before * width + token)) is None:
                    if len(fitting) > REMEMBERED_PAIRS:
                        fitting.clear()
                    fits = fitting[before * width + token] = self._fits(before, token)
                if fits:
                    last[stop], begins[stop] = token, begin
                    break
            else:
                raise ValueError("the merge list leaves a prefix without an encoding")
            if stop - base >= 4 * self.lookahead and not stop % self.lookahead and stop < length:
                open_ends = set(range(stop - self.lookahead + 1, stop + 1))
                while len(open_ends) > 1:
                    open_ends.add(begins[furthest := max(open_ends)])
                    open_ends.remove(furthest)
                (shared,) = open_ends
                if shared > base:
                    emit(shared)
                    last = {p: t for p, t in last.items() if p >= shared}
                    begins = {p: b for p, b in begins.items() if p >= shared}
                    base = shared
        emit(length)
        return out

    # -- texts ---------------------------------------------------------------

    def _words(self, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First byte and place in the table of every word."""
        at, hashes = find_words(np.frombuffer(raw, np.uint8), fold=False)
        slot = (hashes >> np.uint64(43)).astype(np.int32)
        own = self.slot_word[slot]
        unseen = np.flatnonzero(self.slot_hash[slot] != hashes)
        if len(unseen):
            new, first, of = np.unique(hashes[unseen], return_index=True, return_inverse=True)
            place = len(self.starts)
            self._learn([word_at(raw, begin) for begin in at[unseen[first]].tolist()])
            own[unseen] = place + of
            slot = (new >> np.uint64(43)).astype(np.int32)
            self.slot_hash[slot], self.slot_word[slot] = new, place + np.arange(len(new))
        return at, own

    def encode_words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in order, the ids of each text, and the ids of each word."""
        if self.used > REMEMBERED_IDS:
            self._forget()
        at, own = self._words(b" ".join(texts))
        counts = self.counts[own]
        total = np.cumsum(counts)
        ids = self.table[np.repeat(self.starts[own] - total + counts, counts) + np.arange(total[-1] if len(total) else 0)]
        words = np.searchsorted(at, np.cumsum([len(t) + 1 for t in texts]))
        return ids, np.diff(np.r_[0, np.r_[0, total][words]]), counts

    def encode_many(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the number of ids of each."""
        return self.encode_words(texts)[:2]

    def stream(self, text: bytes) -> Iterator[np.ndarray]:
        """Ids of one text, block by block."""
        for block in cut(text, BLOCK_BYTES):
            yield self.encode_many([block])[0]

    def encode_each(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Ids of each text."""
        for group in grouped(texts, BLOCK_BYTES):
            if len(group) == 1:
                yield np.concatenate([*self.stream(group[0])])
            else:
                ids, counts = self.encode_many(group)
                yield from np.split(ids, np.cumsum(counts)[:-1])


class SubwordDecoder:
    """Ids back to the text that the tokenizer's own ``decode`` gives.

    A tokenizer without a decoder joins its token strings by one space.
    ``feed`` takes the next ids and returns the text that they complete.
    """

    def __init__(self, spec: str):
        library = Tokenizer.from_str(spec)
        size = max(library.get_vocab(with_added_tokens=True).values()) + 1
        self.strings = [(library.id_to_token(i) or "").encode() for i in range(size)]
        self.reset()

    def reset(self) -> None:
        self.state, self.begun = codecs.getincrementaldecoder("utf-8")(), False

    def raw(self, ids: np.ndarray) -> bytes:
        """UTF-8 bytes of the next ids."""
        if not len(ids):
            return b""
        lead = b" " if self.begun else b""
        self.begun = True
        return lead + b" ".join(map(self.strings.__getitem__, ids.tolist()))

    def feed(self, ids: np.ndarray) -> str:
        return self.state.decode(self.raw(ids))


_ENCODERS: dict[int, SubwordEncoder] = {}


def encoder_of(spec: str) -> SubwordEncoder:
    """This process's encoder of the given tokenizer, with what it remembers."""
    if (key := hash(spec)) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = SubwordEncoder(spec)
    return _ENCODERS[key]
