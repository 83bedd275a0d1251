"""Language-model scores by online logistic context mixing.

A text is read as its lower-cased words, each closed by a blank, and one end. Hashed contexts predict it
in binary choices. First: is it the word that mostly followed the last two words, and if not, the
one that mostly followed the last word? Otherwise it is drawn from all words by their exact counts, or
spelled byte by byte, in few choices each. Three predictors count how often a choice of the spelling went either way: after the last three bytes of the word,
after the word so far, and, for its first bytes, after these and the word before. Their predictions are added in the logistic
domain with weights that a gate selects by how often each context was seen, and a table of
observed outcomes refines the sum. The code lengths of all choices add up to the text's score.

Every occurrence in every training text is counted. Tasks predict each slice of their texts before they count
it, which is where weights and outcomes are learned online. Then the tables of all tasks
are added up and frozen, so a text's score doesn't depend on the texts scored beside it. Weights do depend a little on how
training texts were dealt to tasks. Tables grow with the
training texts up to ``max_slot_bits``. Beyond that, contexts share slots more often: rare words look
as if they had been seen before, and the gate learns to give such contexts less weight. The exact counts of words,
which are joined to the texts and not shared, grow with the corpus without a limit.

Last, each text adapts the model to itself: it spells all words or draws known ones by their counts, and words that it
has used before become likelier, to the degree that this pays off over the whole text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.batches import portions, split_words
from pricelens.plans.store import materialize

CONTEXTS = 3
LOCAL = 2  # of them lie within the word
GATES = 4**CONTEXTS
MIN_SLOT_BITS = 16
MAX_SLOT_BITS = 22  # a task that counts takes 40 bytes a slot, one that scores 16
BYTES_PER_SLOT = 2  # of training text
HEAD = 2  # bytes of a word that are also predicted from the word before it
PARTS = 64  # in which tables travel
PIECE = 1 << 16  # a longer word is spelled in pieces of this many bytes
CHUNK = 1 << 15  # bytes of different words that are spelled at a time
BLOCK = 1 << 15  # choices that are predicted at a time
SLICE_BYTES = 6_000_000  # of texts that a task reads at a time
FIRST_STEPS = 6
DISCOUNT = 0.75  # taken off the count of a word and left to the spelling
TEXT_PER_TABLE = 16  # bytes of text that a task counts for each byte of its tables
REUSE = (0.01, 0.1, 0.3, 0.6, 0.95)  # shares of a text's words that may repeat earlier ones
LEVELS = np.array([0, 1, 2, 2, *[3] * 12], np.int16)  # how often a context was seen, in four steps

VOTES = np.minimum(np.ceil(np.log2(np.arange(256) + 1)), 7).astype(np.int64)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOG = np.log(np.arange(1 << 15) + 0.2).astype(np.float32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _ODD
    return x ^ x >> np.uint64(29)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass(frozen=True)
class ByteCode:
    """A Huffman code that turns bytes into few binary choices: each byte's number of choices, and their nodes and bits by step."""

    length: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, seen: np.ndarray) -> ByteCode:
        heap = [(n + 0.01, i, [i]) for i, n in enumerate(seen.tolist())]
        heapq.heapify(heap)
        paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        for node in range(255):
            (n, _, zero), (m, _, one) = heapq.heappop(heap), heapq.heappop(heap)
            for bit, side in enumerate((zero, one)):
                for byte in side:
                    paths[byte].append((node, bit))
            heapq.heappush(heap, (n + m, 256 + node, zero + one))
        length = np.array([len(p) for p in paths])
        steps = np.zeros((256, length.max(), 2), np.int64)
        for byte, path in enumerate(paths):
            steps[byte, : len(path)] = path[::-1]
        return cls(length, steps[:, :, 0].copy(), steps[:, :, 1].copy())


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for each of the sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


@dataclass
class Spelling:
    """The choices that spell some pieces, one piece after another: ``first`` has where each piece's choices begin, and the end."""

    first: np.ndarray
    bit: np.ndarray
    node: np.ndarray
    place: np.ndarray  # hash of the word so far and the node
    slots: np.ndarray  # of the predictors within the word
    reach: np.ndarray  # choices of each piece's first bytes

    @classmethod
    def of(cls, pieces: list[bytes], code: ByteCode, slot_bits: int) -> Spelling:
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        n, before = len(data), _within(sizes)
        start = np.arange(n) - before
        b = np.r_[np.zeros(3, np.uint64), data.astype(np.uint64) + np.uint64(1)]
        near = sum(b[3 - k : n + 3 - k] * (before >= k) << np.uint64(9 * (k - 1)) for k in range(1, 4))
        # The hash of the word so far is a difference of running sums, shifted back to the word's start.
        sums = np.r_[np.uint64(0), np.cumsum(b[3:] * _powers(_ODD, n))]
        word = (sums[:n] - sums[start]) * _powers(_INVERSE, n)[start]
        length = code.length[data]
        at, step = np.repeat(np.arange(n), length), _within(length)
        byte = data[at]
        node = code.nodes[byte, step]
        salt = node.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        place = _mix(word[at] + salt)
        slots = np.stack([_mix(near[at] + salt) * _ODD, place * _ODD]) >> np.uint64(64 - slot_bits)
        ends, stops = np.r_[0, np.cumsum(sizes)], np.r_[0, np.cumsum(length)]
        reach = stops[ends[:-1] + np.minimum(sizes, HEAD)] - stops[ends[:-1]]
        return cls(stops[ends], code.bits[byte, step], node, place, slots.astype(np.int64), reach)


@dataclass
class Passage:
    """Tokens of some texts, and the different pairs of neighbouring words among them."""

    pieces: list[bytes]
    owner: np.ndarray  # word that each piece belongs to
    heads: np.ndarray  # whether it is the word's first piece
    tokens: np.ndarray  # numbers of words; an end has the number after all words
    sizes: np.ndarray  # tokens of each text
    names: np.ndarray  # hash of each token's word, above 0
    after: np.ndarray  # hashes of the last word and of the last two words before each token
    pair: np.ndarray  # number of each token's pair; pairs are sorted by their second word
    pair_word: np.ndarray
    pair_after: np.ndarray

    @classmethod
    def of(cls, words: list[bytes], tokens: np.ndarray, sizes: np.ndarray) -> Passage:
        """``tokens`` are the numbers of the words of all texts joined, ``sizes`` how many each text has."""
        tokens = np.insert(tokens.astype(np.int64), np.cumsum(sizes), len(words))
        sizes = sizes.astype(np.int64) + 1
        position = _within(sizes)
        each = np.fromiter(map(xxhash.xxh64_intdigest, [*words, b"\n"]), np.uint64, len(words) + 1)[tokens]
        one = _mix(np.where(position > 0, np.roll(each, 1), np.uint64(1)))
        two = _mix(one + np.where(position > 1, np.roll(each, 2), np.uint64(2)) * _ODD)
        # Sorted by the word's number, then by the hash of the word before it.
        _, at, pair = np.unique(tokens.astype(np.uint64) << np.uint64(36) | one >> np.uint64(28), return_index=True, return_inverse=True)
        whole = [*(w + b" " for w in words), b"\n"]
        n = np.fromiter((-(-len(w) // PIECE) for w in whole), np.int64, len(whole))
        pieces = [w[i : i + PIECE] for w in whole for i in range(0, len(w), PIECE)] if n.max() > 1 else whole
        return cls(pieces, np.repeat(np.arange(len(whole)), n), _within(n) == 0, tokens, sizes, (each >> np.uint64(32)).astype(np.uint32) | np.uint32(1),
                   np.stack([one, two]), pair, tokens[at], one[at])

    def spellings(self, code: ByteCode, slot_bits: int) -> Iterator[tuple[Spelling, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Pieces in chunks: their choices, the word of each choice, which of them don't depend on the word before, and (pair, choice) for the others."""
        ends = np.cumsum([len(p) for p in self.pieces])
        cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(CHUNK, ends[-1], CHUNK), "right"), len(ends)])
        used = np.searchsorted(self.pair_word, np.arange(self.owner[-1] + 2))
        for a, b in zip(cuts, cuts[1:]):
            owner, spelled = self.owner[a:b], Spelling.of(self.pieces[a:b], code, slot_bits)
            head = spelled.reach * self.heads[a:b]
            n = np.diff(spelled.first)
            tail = np.flatnonzero(_within(n) >= np.repeat(head, n))
            times = (used[owner + 1] - used[owner]) * self.heads[a:b]
            pairs, length = np.repeat(used[owner], times) + _within(times), np.repeat(head, times)
            yield (spelled, np.repeat(owner, n), tail, np.repeat(pairs, length),
                   np.repeat(np.repeat(spelled.first[:-1], times), length) + _within(length))


def _slots(place: np.ndarray, after: np.ndarray, slot_bits: int) -> np.ndarray:
    x = (place ^ after) * _ODD
    return ((x ^ x >> np.uint64(32)) * _ODD >> np.uint64(64 - slot_bits)).astype(np.int64)


def pack(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """A context's log odds (in 1/256) and, in the last two bits, how often it was seen."""
    most = len(_LOG) - 1
    odds = _LOG[np.minimum(ones, most)] - _LOG[np.minimum(zeros, most)]
    return (odds * 256).astype(np.int16) << 2 | LEVELS[np.minimum(zeros + ones, len(LEVELS) - 1)]


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _bucket(x: np.ndarray) -> np.ndarray:
    return (np.clip(x, -8, 8) * 2 + 16.5).astype(np.int64)


def first_weights() -> np.ndarray:
    """Before anything is learned, the longest context that was seen gets most of the weight."""
    levels = np.arange(GATES)[None] >> 2 * np.arange(CONTEXTS)[::-1, None] & 3
    trust = levels * 4.0 ** np.arange(CONTEXTS)[:, None]
    return (trust / np.maximum(trust.sum(0), 1)).astype(np.float32)


def _combine(packed: list[np.ndarray], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The weighted sum of log odds, the gate, and each predictor's log odds."""
    gate = (packed[0] & 3).astype(np.int64)
    for p in packed[1:]:
        gate = gate << 2 | p & 3
    odds = [(p >> 2) * np.float32(1 / 256) for p in packed]
    return sum(w.take(gate) * o for w, o in zip(weights, odds)), gate, odds


def expected(text: Passage, names: np.ndarray, votes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token, from its last two words and its last word: whether it is the word expected there, and the kind of both expectations."""
    slot_bits = names.shape[1].bit_length() - 1
    slots = (text.after * _ODD >> np.uint64(64 - slot_bits)).astype(np.int64)
    name = [n.take(s) for n, s in zip(names, slots)]
    one, two = (VOTES.take(np.minimum(v.take(s), len(VOTES) - 1)) for v, s in zip(votes, slots))
    return name[1] == text.names, name[0] == text.names, (two * 8 + one) * 2 + (name[0] == name[1])


def vote(names: np.ndarray, votes: np.ndarray, slots: np.ndarray, new: np.ndarray, n: np.ndarray) -> None:
    """Let different ``slots`` receive ``n`` votes for the word ``new``: votes for the expected word add up, those for another one cancel."""
    left = np.where(names[slots] == new, votes[slots] + n, votes[slots] - n)
    names[slots] = np.where(left < 0, new, names[slots])
    votes[slots] = np.abs(left)


def squeeze(counts: np.ndarray) -> bytes:
    """Counts as one byte each, after a list of the places and values of those that don't fit."""
    flat = counts.ravel()
    large = np.flatnonzero(flat >= 255)
    return np.r_[len(large), large, flat[large]].astype(np.int64).tobytes() + np.minimum(flat, 255).astype(np.uint8).tobytes()


def expand(data: bytes) -> np.ndarray:
    n = int(np.frombuffer(data, np.int64, 1)[0])
    large = np.frombuffer(data, np.int64, 2 * n, 8)
    counts = np.frombuffer(data, np.uint8, offset=8 + 16 * n).astype(np.int64)
    counts[large[:n]] = large[n:]
    return counts


class Learner:
    """Counts of a task's texts, and weights and outcomes learned online from predicting each slice before it is counted."""

    def __init__(self, code: ByteCode, slot_bits: int):
        self.code, self.slot_bits = code, slot_bits
        self.counts = np.zeros((CONTEXTS, 2 << slot_bits), np.int32)
        self.names, self.votes = np.zeros((2, 1 << slot_bits), np.uint32), np.zeros((2, 1 << slot_bits), np.int32)
        self.weights, self.seen = first_weights(), np.zeros(GATES)
        self.hits, self.met = np.zeros((2, 255 * 33)), np.zeros((2, 2, 128))

    def _look_up(self, k: int, slots: np.ndarray) -> np.ndarray:
        both = self.counts[k].view(np.int64).take(slots).view(np.int32)
        return pack(both[::2], both[1::2])

    def add(self, text: Passage) -> None:
        by_two, by_one, kind = expected(text, self.names, self.votes)
        self.met[0] += np.bincount(by_two * 128 + kind, minlength=256).reshape(2, -1)
        self.met[1] += np.bincount((by_one * 128 + kind)[~by_two], minlength=256).reshape(2, -1)
        for k in range(2):
            slots = (text.after[k] * _ODD >> np.uint64(64 - self.slot_bits))
            both, n = np.unique(slots << np.uint64(32) | text.names, return_counts=True)
            slots = (both >> np.uint64(32)).astype(np.int64)
            order = np.lexsort((n, slots))
            last = order[np.r_[slots[1:] != slots[:-1], True]]
            vote(self.names[k], self.votes[k], slots[last], both[last].astype(np.uint32), n[last].astype(np.int32))
        times = np.bincount(text.pair, minlength=len(text.pair_word)).astype(np.int32)
        of_word = np.bincount(text.tokens, minlength=text.owner[-1] + 1).astype(np.int32)
        for spelled, word, tail, pair, choice in text.spellings(self.code, self.slot_bits):
            near = [self._look_up(k, s) for k, s in enumerate(spelled.slots)]
            self._learn([*(p[tail] for p in near), np.zeros(len(tail), np.int16)], spelled.bit[tail], spelled.node[tail])
            for at in range(0, len(pair), BLOCK):
                c, p = choice[at : at + BLOCK], pair[at : at + BLOCK]
                slots, bit = _slots(spelled.place[c], text.pair_after[p], self.slot_bits), spelled.bit[c]
                self._learn([*(x[c] for x in near), self._look_up(LOCAL, slots)], bit, spelled.node[c])
                np.add.at(self.counts[LOCAL], slots << 1 | bit, times[p])
            for k, s in enumerate(spelled.slots):
                np.add.at(self.counts[k], s << 1 | spelled.bit, of_word[word])

    def parts(self) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """Number, counts, expected words and votes of each part of the tables; last, as part -1, the sums that all tables share."""
        cut = lambda x: np.split(x, PARTS, axis=1)
        for i, (counts, names, votes) in enumerate(zip(cut(self.counts), cut(self.names), cut(self.votes))):
            yield i, squeeze(counts), names.tobytes(), squeeze(votes)
        sums = np.concatenate([(self.weights * self.seen).ravel(), self.seen, self.hits.ravel(), self.met.ravel()])
        yield -1, sums.tobytes(), b"", squeeze(np.zeros(0, np.int32))

    def _learn(self, packed: list[np.ndarray], bit: np.ndarray, node: np.ndarray) -> None:
        x, gate, odds = _combine(packed, self.weights)
        error = bit - _squash(x)
        n = np.bincount(gate, minlength=GATES)
        self.seen += n
        rate = 0.3 / (n + 100) / (1 + self.seen / 1e6)
        for w, o in zip(self.weights, odds):
            w += rate * np.bincount(gate, error * o, minlength=GATES)
        self.hits += np.bincount(bit * self.hits.shape[1] + node * 33 + _bucket(x), minlength=self.hits.size).reshape(2, -1)


def _split_sums(sums: np.ndarray) -> list[np.ndarray]:
    shapes = [(CONTEXTS, GATES), (GATES,), (2, 255 * 33), (2, 2, 128)]
    ends = np.cumsum([int(np.prod(x)) for x in shapes])
    return [part.reshape(x) for part, x in zip(np.split(sums, ends[:-1]), shapes)]


class Mixer:
    """Frozen tables of all tasks: packed predictions of the spelling, and expected words with their votes."""

    def __init__(self, code: ByteCode, slot_bits: int, table: np.ndarray, names: np.ndarray, votes: np.ndarray, sums: np.ndarray):
        self.code, self.slot_bits, self.table, self.names, self.votes = code, slot_bits, table, names, votes
        weighed, seen, hits, met = _split_sums(sums)  # ``met[k]``: misses, then hits, of an expectation by kind
        self.weights = np.where(seen > 0, weighed / np.maximum(seen, 1), first_weights()).astype(np.float32)
        centre = np.tile(_squash((np.arange(33) - 16) / 2.0), 255)
        self.refined = ((hits[1] + 50 * centre) / (hits.sum(0) + 50)).astype(np.float32)
        kind = np.arange(128)
        votes_by_kind = np.stack([kind >> 4, kind >> 1 & 7])
        rates = np.full((2, 8), 0.2)  # of expected words that came, by votes; few outcomes lean on those with fewer votes
        for v in range(1, 8):
            for k in range(2):
                own = votes_by_kind[k] == v
                rates[k, v] = (met[k, 1, own].sum() + 4 * rates[k, v - 1]) / (met[k][:, own].sum() + 4)
        trust = (met[:, 1] + 4 * np.take_along_axis(rates, votes_by_kind, 1)) / (met.sum(1) + 4)
        self.trust = np.where(votes_by_kind > 0, np.minimum(trust, 0.9999), 0)  # chance that an expected word comes

    def _bits(self, packed: list[np.ndarray], bit: np.ndarray, node: np.ndarray) -> np.ndarray:
        x = _combine(packed, self.weights)[0]
        one = np.clip((_squash(x) + self.refined.take(node * 33 + _bucket(x))) / 2, 1e-5, 1 - 1e-5)
        return np.log2(np.where(bit, one, 1 - one))

    def log2_chances(self, text: Passage, drawn: tuple[np.ndarray, float] | None = None) -> np.ndarray:
        """The log2 probability of each token.

        ``drawn`` has the chance of each word, and last of an end, to be drawn from the words counted exactly, and the chance that it is spelled instead.
        With it, there are two rows: without and with such draws.
        """
        of_word, of_pair = np.zeros(text.owner[-1] + 1), np.zeros(len(text.pair_word))
        for spelled, word, tail, pair, choice in text.spellings(self.code, self.slot_bits):
            near = [self.table[k].take(s) for k, s in enumerate(spelled.slots)]
            low = word[0]
            own = np.bincount(word[tail] - low, self._bits([*(p[tail] for p in near), np.zeros(len(tail), np.int16)], spelled.bit[tail], spelled.node[tail]))
            of_word[low : low + len(own)] += own
            for at in range(0, len(pair), BLOCK):
                c, p = choice[at : at + BLOCK], pair[at : at + BLOCK]
                far = self.table[LOCAL].take(_slots(spelled.place[c], text.pair_after[p], self.slot_bits))
                own = np.bincount(p - p[0], self._bits([*(x[c] for x in near), far], spelled.bit[c], spelled.node[c]))
                of_pair[p[0] : p[0] + len(own)] += own
        spelled = of_word[text.tokens] + of_pair[text.pair]
        by_two, by_one, kind = expected(text, self.names, self.votes)
        with np.errstate(divide="ignore"):
            if drawn is not None:
                chances, left = drawn
                spelled = np.stack([spelled, np.logaddexp2(np.log2(chances)[text.tokens], np.log2(left) + spelled)])
            for k, hit in ((1, by_one), (0, by_two)):
                share = self.trust[k][kind]
                spelled = np.logaddexp2(np.log2(share * hit), np.log2(1 - share) + spelled)
        return spelled


def adapted(chance: np.ndarray, word: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log2 probability of each text from its words' log2 probabilities, adapted to the words it has used before.

    For each share in ``REUSE``, that share of a word's probability comes from the words before it
    in the text. The text's probability is the average over all shares, so the best one prevails.
    ``chance`` may have several rows, one for each model; the average is over them, too.
    """
    n, total = len(sizes), len(word)
    text = np.repeat(np.arange(n), sizes)
    position = np.arange(total) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.lexsort((position, word, text))
    new = np.r_[True, (word[order][1:] != word[order][:-1]) | (text[order][1:] != text[order][:-1])][:total]
    rank = np.arange(total)
    used = np.empty(total)
    used[order] = rank - np.maximum.accumulate(np.where(new, rank, 0))
    with np.errstate(divide="ignore"):
        again = np.log2(used / np.maximum(position, 1))
    sums = []
    for own in np.atleast_2d(chance):
        for share in REUSE:
            each = np.logaddexp2(again + np.log2(share), own + np.log2(1 - share))
            sums.append(np.bincount(text, np.where(position > 0, each, own), minlength=n))
    return np.logaddexp2.reduce(sums) - np.log2(len(sums))



def read_slices(rows: DataFrame) -> DataFrame:
    """Texts in slices of bounded size, one row each: the different ``words`` and, for all texts joined, the ``tokens`` (numbers of words).

    ``n`` has how often each word occurs in training texts.
    """
    kind = dict(rows.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in portions(whole, whole["text"], SLICE_BYTES):
                words, sizes = split_words(pc.ascii_lower(batch["text"]))
                words = words.dictionary_encode()
                tokens, train = words.indices.to_numpy(), ~batch["held_out"].to_numpy(zero_copy_only=False).astype(bool)
                columns = {
                    "doc_ids": batch["doc_id"], "held_out": batch["held_out"], "sizes": pa.array(sizes, pa.int32()), "tokens": pa.array(tokens, pa.int32()),
                    "words": words.dictionary.cast(pa.binary()),
                    "n": pa.array(np.bincount(tokens[np.repeat(train, sizes)], minlength=len(words.dictionary)), pa.int64())}
                yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int64())} | {
                    k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for k, v in columns.items()})
                number += 1

    return rows.mapInArrow(run, f"slice long, doc_ids array<{kind}>, held_out array<boolean>, sizes array<int>, tokens array<int>, "
                                "words array<binary>, n array<long>")


def _lists(batch: pa.RecordBatch, i: int, *names: str) -> list[np.ndarray]:
    return [batch[name][i].values.to_numpy(zero_copy_only=False) for name in names]


def byte_code(words: DataFrame) -> ByteCode:
    """The code that suits the bytes of all ``n`` occurrences of each of ``words``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(256)
        for batch in batches:
            text, n = batch["word"].to_pylist(), batch["n"].to_numpy()
            seen += np.bincount(np.frombuffer(b"".join(text), np.uint8), np.repeat(n, [len(w) for w in text]), minlength=256)
            seen[32] += n.sum()
        yield pa.RecordBatch.from_pydict({"byte": pa.array(np.arange(256), pa.int32()), "n": pa.array(seen)})

    seen = np.zeros(256)
    for r in words.select("word", "n").mapInArrow(count, "byte int, n double").groupBy("byte").agg(F.sum("n").alias("n")).collect():  # 256 rows
        seen[r.byte] = r.n
    return ByteCode.of(seen)


def learn(slices: DataFrame, code: ByteCode, slot_bits: int, tasks: int) -> Mixer:
    """Count the training texts of all slices in ``tasks`` tasks, and add up their tables."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = None
        for batch in batches:
            for i in range(batch.num_rows):
                tokens, sizes, held_out = _lists(batch, i, "tokens", "sizes", "held_out")
                train = ~held_out.astype(bool)
                # The first texts are taken in small steps, so that there is something to learn from soon.
                for chosen in np.array_split(np.flatnonzero(train), 1 if learner else FIRST_STEPS):
                    if len(chosen):
                        learner = learner or Learner(code, slot_bits)
                        inside = np.zeros(len(sizes), bool)
                        inside[chosen] = True
                        used, own = np.unique(tokens[np.repeat(inside, sizes)], return_inverse=True)
                        learner.add(Passage.of(batch["words"][i].values.take(pa.array(used)).to_pylist(), own, sizes[chosen]))
        for part in learner.parts() if learner else ():
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "counts", "names", "votes"), part), task=TaskContext.get().partitionId())], schema=sent)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = total = None
        for batch in batches:
            for r in batch.to_pylist():
                counts = np.frombuffer(r["counts"], np.float64).copy() if r["part"] < 0 else expand(r["counts"])
                names, votes = np.frombuffer(r["names"], np.uint32).copy(), expand(r["votes"])
                if r["part"] != number:
                    if total:
                        yield freeze(number, *total)
                    number, total = r["part"], (counts, names, votes)
                else:
                    total[0][:] += counts
                    vote(total[1], total[2], np.arange(len(names)), names, votes)
        if total:
            yield freeze(number, *total)

    def freeze(part: int, counts: np.ndarray, names: np.ndarray, votes: np.ndarray) -> pa.RecordBatch:
        frozen = counts if part < 0 else pack(counts[::2], counts[1::2])
        return pa.RecordBatch.from_pylist([{
            "part": part, "counts": frozen.tobytes(), "names": names.tobytes(), "votes": np.minimum(votes, 255).astype(np.uint8).tobytes(), "task": 0}], schema=sent)

    sent = pa.schema([("part", pa.int32()), ("counts", pa.binary()), ("names", pa.binary()), ("votes", pa.binary()), ("task", pa.int32())])
    shape = "part int, counts binary, names binary, votes binary, task int"
    counted = slices.select("tokens", "sizes", "held_out", "words").coalesce(tasks).mapInArrow(count, shape)
    table, sums = np.zeros((CONTEXTS, PARTS, (1 << slot_bits) // PARTS), np.int16), np.zeros(CONTEXTS * GATES + GATES + 2 * 255 * 33 + 512)
    names, votes = np.zeros((2, *table.shape[1:]), np.uint32), np.zeros((2, *table.shape[1:]), np.uint8)
    # Tables have a fixed size, however many texts there are. Tasks are added in order, so that a repeated task gives the same.
    for r in counted.repartition("part").sortWithinPartitions("part", "task").mapInArrow(add, shape).collect():
        if r.part < 0:
            sums = np.frombuffer(r.counts, np.float64)
        else:
            for own, sent_part in ((table, r.counts), (names, r.names), (votes, r.votes)):
                own[:, r.part] = np.frombuffer(sent_part, own.dtype).reshape(len(own), -1)
    return Mixer(code, slot_bits, *(x.reshape(len(x), -1) for x in (table, names, votes)), sums)


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id", max_slot_bits: int = MAX_SLOT_BITS) -> DataFrame:
    """Score every whole text with a model of the texts that are not held out.

    Returns, for each input row, ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (smoothed unigram log10 probability) and ``score`` (the model's log10
    probability of the text), both of the same token sequence. Null and empty texts are a sole end. A null
    ``held_out`` counts as false. Very long texts are read whole, in a slice of their own. Without training texts every choice has even odds.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    # Writers and readers hold a group of rows in memory, and each row is a whole slice.
    slices = materialize(read_slices(rows), **{"parquet.block.row.count.limit": "1"})
    ends = slices.agg(F.coalesce(F.sum(F.size(F.filter("held_out", lambda x: ~x))), F.lit(0))).first()[0]
    used = slices.select("slice", F.posexplode(F.arrays_zip("words", "n")).alias("at", "w")).select("slice", "at", F.col("w.words").alias("word"), "w.n")
    words = materialize(used.groupBy("word").agg(F.sum("n").alias("n")))
    n_words, distinct, size = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.coalesce(F.sum(F.col("n") * (F.octet_length("word") + 1)), F.lit(0))).first()
    total = n_words + ends
    norm = total + 0.5 * (distinct + (ends > 0) + 1)
    value = lambda c: np.log10((c + 0.5) / norm)
    unseen = DISCOUNT * (distinct + (ends > 0)) / total if total else 1.0

    slot_bits = min(max(MIN_SLOT_BITS, (size // BYTES_PER_SLOT).bit_length()), max_slot_bits)
    context = docs.sparkSession.sparkContext
    # A task reads much more text than the tables that it sends.
    tasks = max(context.defaultParallelism, size // (TEXT_PER_TABLE * 40 << slot_bits))
    shared = context.broadcast(learn(slices, byte_code(words), slot_bits, tasks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tokens, sizes = _lists(batch, i, "tokens", "sizes")
                n = np.zeros(len(batch["words"][i].values), np.int64)
                if batch["facts"][i].is_valid:
                    facts = batch["facts"][i].values
                    n[facts.field("at").to_numpy()] = facts.field("n").to_numpy()
                owner = np.repeat(np.arange(len(sizes)), sizes)
                passage = Passage.of(batch["words"][i].values.to_pylist(), tokens, sizes)
                drawn = np.maximum(np.r_[n, ends] - DISCOUNT, 0) / max(total, 1)
                score = adapted(shared.value.log2_chances(passage, (drawn, unseen)), passage.tokens, passage.sizes)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_ids"][i].values, "held_out": batch["held_out"][i].values, "n_tokens": pa.array(sizes + 1, pa.int64()),
                    "n_known": pa.array(np.bincount(owner, n[tokens] > 0, minlength=len(sizes)) + (ends > 0), pa.int64()),
                    "train_tokens": pa.array(np.full(len(sizes), total), pa.int64()),
                    "base_score": pa.array(value(ends) + np.bincount(owner, value(n)[tokens], minlength=len(sizes))), "score": pa.array(score * np.log10(2))})

    facts = used.select("slice", "at", "word").join(words.where("n > 0"), "word").groupBy("slice").agg(F.collect_list(F.struct("at", "n")).alias("facts"))
    kind = dict(rows.dtypes)["doc_id"]
    return slices.drop("n").join(facts, "slice", "left").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
