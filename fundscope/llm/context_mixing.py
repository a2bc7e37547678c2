"""Scoring texts by logistic mixing of bit predictors, as compressors of the PAQ family do.

A text is a row of words; a common word is spelled by a Huffman code over words, any other by an escape and a Huffman
code over its bytes. So a text is a row of bits. Several predictors give the next bit's odds by how often it was a one
after their context at this place in the code. A gate chooses weights by how well the contexts are known,
the weighted log odds give one probability, and the weights of words' bits are refined after every block of the text.
All weights start as fitted to the counts of all training texts.

That much fits into every task, as its contexts are few. Two things grow with the texts, the words outside the code and
the pairs of neighbouring words. Their counts are spread over the cluster by hash: texts are taken in groups, a group
sends each of its words and pairs once, with its count, and gets the count in all training texts back. Each word's
probability is then blended with its share among what followed the word before. The blend's shares are gated
too, by how well the word before is known and how long the text has kept to known pairs, and refined as the text is read.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.frames import cut_lineage, map_batches, texts_of

#: So many commonest words have a code of their own; all others are spelled.
COMMON_WORDS = 100_000
#: The last of so many commonest words tells languages and styles apart.
RECENT_WORDS = 32
#: Words of the texts in a group, and keys of a place, on average.
TOGETHER = 1_200_000
PLACE_KEYS = 1_000_000
LEAST_PLACES = 512
#: Keys that are counted at once, if they don't all belong to one place.
KEYS = 500_000
#: Cells of the table of recent words that are summed together.
SLICE = 1 << 16
#: Words whose bits are read at once; a longer text is read in parts.
PART = 75_000
#: Weights are refined after so many bits, some twenty words, so that short texts gain by it too.
BLOCK_BITS = 256
#: Far into a text, weights and shares are refined after one such part of what was read.
GROWTH = 8
GATES = 16
RATE = 0.6
#: Weights are fitted in so many steps, and so many bits speak for the weights before.
STEPS = 4
PRIOR = 100.0
#: Shares of a blend are refined after so many words, and start with the weight of so many.
BLOCK_WORDS = 16
LEARN_WORDS = 1024
BELIEF = 12.0
#: Natural log probability that stands for the spelling of any word while shares are fitted.
UNKNOWN = -100.0
#: Hashed contexts of letters: how many places those of the last one, two and three letters have.
LETTER_SLOTS = (1 << 8, 1 << 12, 1 << 13)
SPELLED_CONTEXTS = sum(LETTER_SLOTS)
#: How often the word before was seen, and how many pairs before this one were known without a break.
SEEN_LEVELS = (1, 2, 4, 8, 32, 256)
RUN_LEVELS = (1, 3, 8)
PAIR_GATES = (len(SEEN_LEVELS) + 1) * (len(RUN_LEVELS) + 1)
END = b"\n"
START = np.uint64(xxhash.xxh3_64_intdigest(b""))
MIXERS = np.random.default_rng(7).integers(1 << 62, 1 << 63, 3).astype(np.uint64) | np.uint64(1)


def tokens_of(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end of the text."""
    return [*(text.encode("utf-8", "surrogatepass").lower().split() if text else ()), END]


@dataclass(frozen=True)
class Code:
    """A Huffman code: for each symbol the length and start of its steps, from the root on, in flat arrays of tree nodes and bits."""

    lengths: np.ndarray
    starts: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    @staticmethod
    def of(counts: np.ndarray) -> Code:
        heap = [(int(c) + 1, i) for i, c in enumerate(counts)]
        heapq.heapify(heap)
        parent = np.zeros((2 * len(heap), 2), np.int64)
        for node in range(len(heap), 2 * len(heap) - 1):
            first, second = heapq.heappop(heap), heapq.heappop(heap)
            parent[first[1]], parent[second[1]] = (node, 0), (node, 1)
            heapq.heappush(heap, (first[0] + second[0], node))
        root = heap[0][1]
        place, steps = np.arange(len(counts)), []
        while (place != root).any():
            steps.append(np.where((place != root)[:, None], parent[place], -1))
            place = np.where(place != root, parent[place, 0], root)
        path = np.stack([np.full((len(counts), 2), -1), *steps[::-1]], axis=1)
        used = path[:, :, 0] >= 0
        lengths = used.sum(axis=1)
        return Code(lengths, np.cumsum(lengths) - lengths, (path[used][:, 0] - len(counts)).astype(np.int32), path[used][:, 1].astype(np.int8))

    def turns(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often a one and a zero follow at every node, by how often each symbol is there."""
        inner, used = max(1, len(self.lengths) - 1), np.flatnonzero(counts)
        steps = spread(self.starts[used], self.lengths[used])
        times = np.repeat(counts[used], self.lengths[used])
        all_, ones = np.bincount(self.nodes[steps], times, inner), np.bincount(self.nodes[steps], times * self.bits[steps], inner)
        return ones, all_ - ones

    def odds(self, counts: np.ndarray) -> np.ndarray:
        """Log odds of a one at every node, in each context (a row of ``counts`` by symbol), one context after another."""
        return np.concatenate([log_odds(*self.turns(row)) for row in counts])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def log_odds(right: np.ndarray, wrong: np.ndarray) -> np.ndarray:
    """Log odds in steps of 1/256, and in the two low bits how well they are known."""
    odds = np.clip(np.log((right + 0.3) / (wrong + 0.3)), -15, 15)
    seen = right + wrong
    known = (seen >= 1).astype(np.int16) + (seen >= 4) + (seen >= 64)
    return np.round(odds * 256).astype(np.int16) << 2 | known


def blocks(sizes: np.ndarray, block: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The first block of all texts, then the second and so on: which texts have it, the places, and each place's text among these.

    Blocks grow with what was read before them, so a long text has few.
    """
    starts, order, first = np.cumsum(sizes) - sizes, np.argsort(-sizes, kind="stable"), 0
    while len(order := order[sizes[order] > first]):
        size = max(block, first // GROWTH)
        lengths = np.minimum(sizes[order] - first, size)
        yield order, spread(starts[order] + first, lengths), np.repeat(np.arange(len(order)), lengths)
        first += size


def mix(inputs: np.ndarray, gates: np.ndarray, sizes: np.ndarray, weights: np.ndarray, block: int) -> np.ndarray:
    """Natural log probability of each bit of texts of ``sizes`` bits, whose log odds lie in ``inputs`` one text after another.

    ``weights`` (predictor by text by gate) are refined after each block of a text; the same block of all texts is read at once.
    """
    logs = np.zeros(inputs.shape[1], np.float32)
    for order, bits, texts in blocks(sizes, block):
        if len(order) == 1:
            bits = slice(bits[0], bits[-1] + 1)
        cells = texts * GATES + gates[bits]
        used, x = weights[:, order].reshape(len(weights), -1), [row[bits] for row in inputs]
        agree = sum(w.astype(np.float32).take(cells) * row for w, row in zip(used, x))
        against = np.exp(-np.clip(agree, -15, 15))
        logs[bits] = -np.log(1 + against)
        wrong = against / (1 + against)
        seen = np.bincount(cells, minlength=used.shape[1]) + 256
        for k in range(len(used)):
            used[k] += RATE * np.bincount(cells, wrong * x[k], used.shape[1]) / seen
        weights[:, order] = used.reshape(len(weights), -1, GATES)
    return logs


def slopes(inputs: np.ndarray, gates: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How the log probability of bits that occur so many ``times`` changes with the weights (predictor by gate), and how that change does."""
    agree = sum(w[gates] * x for w, x in zip(weights, inputs))
    wrong = 1 / (1 + np.exp(np.clip(agree, -15, 15)))
    first, second = times * wrong, times * wrong * (1 - wrong)
    return np.array([np.bincount(gates, values, GATES) for values in (*(first * x for x in inputs), *(second * x * y for x in inputs for y in inputs))])


def stepped(weights: np.ndarray, sums: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Weights nearer to those that make the bits behind the ``sums`` of slopes likeliest, by a step of Newton's method."""
    many = len(weights)
    bends = sums[many:].reshape(many, many, GATES).transpose(2, 0, 1) + PRIOR * np.eye(many)
    return weights + np.linalg.solve(bends, (sums[:many] - PRIOR * (weights - before)).T[:, :, None])[:, :, 0].T


def blend(usual: np.ndarray, counted: np.ndarray, gates: np.ndarray, sizes: np.ndarray, shares: np.ndarray, block: int) -> np.ndarray:
    """Natural log probabilities between ``usual`` and ``counted`` ones, for words of texts that lie one after another.

    ``shares`` (text by gate) say how much the counted ones weigh; they follow how well these did in the text so far.
    """
    found, belief = np.zeros(len(usual)), np.full(shares.shape, BELIEF)
    for order, words, texts in blocks(sizes, block):
        cells = texts * shares.shape[1] + gates[words]
        used, trust = shares[order].ravel(), belief[order].ravel()
        part = np.log(used)[cells] + counted[words]
        found[words] = whole = np.logaddexp(part, np.log1p(-used)[cells] + usual[words])
        times = np.bincount(cells, minlength=len(used))
        used = (used * trust + np.bincount(cells, np.exp(part - whole), len(used))) / (trust + times)
        shares[order], belief[order] = used.reshape(-1, shares.shape[1]), (trust + times).reshape(-1, shares.shape[1])
    return found


def log_share(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """Natural log of the counts' share of ``total``, at most 0; minus infinity for a count of 0."""
    with np.errstate(divide="ignore"):
        return np.minimum(0, np.log(counts / np.maximum(total, 1)))


def behind(values: np.ndarray, back: int, inside: np.ndarray, first) -> np.ndarray:
    """What stands ``back`` places before each value in its own text, or ``first``; ``inside`` are places in the text."""
    out = np.full_like(values, first)
    out[back:] = values[:-back]
    out[inside < back] = first
    return out


def letters_before(letters: np.ndarray) -> list[np.ndarray]:
    """The last letter, the one before and the one before that, in words with a space after each. None reaches into the word before."""
    places = np.arange(len(letters))
    begins = np.maximum.accumulate(np.where(np.concatenate([[True], letters[:-1] == 32]), places, 0)) if len(letters) else places
    return [behind(letters, back, places - begins, 32).astype(np.uint64) for back in (1, 2, 3)]


def letter_cells(last: list[np.ndarray]) -> list[np.ndarray]:
    """Contexts of letters by those before them."""
    hashes = last[0], (last[0] | last[1] << np.uint64(8)) * MIXERS[0] >> np.uint64(52), \
        (last[0] | last[1] << np.uint64(8) | last[2] << np.uint64(16)) * MIXERS[0] >> np.uint64(51)
    return [h.astype(np.int64) + start for h, start in zip(hashes, np.cumsum([0, *LETTER_SLOTS]))]


def runs_of(letters: np.ndarray) -> np.ndarray:
    """Each letter and the three before it as one number."""
    return sum(row << np.uint64(8 * back) for back, row in enumerate([letters.astype(np.uint64), *letters_before(letters)]))


def run_cells(runs: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The last letter of each run, and its contexts."""
    letters = [runs >> np.uint64(8 * back) & np.uint64(255) for back in range(4)]
    return letters[0].astype(np.int64), letter_cells(letters[1:])


@dataclass
class Group:
    """Texts one after another: their ids, words by number (0 if outside the code), the bytes of those outside, and sizes of both."""

    ids: pa.Array
    words: np.ndarray
    letters: np.ndarray
    sizes: np.ndarray
    spelled: np.ndarray

    def inside(self) -> np.ndarray:
        return spread(np.zeros(len(self.sizes), np.int64), self.sizes)

    def recent(self) -> np.ndarray:
        """The last of the commonest words before each word, or 0."""
        places, inside = np.arange(len(self.words)), self.inside()
        seen = np.maximum.accumulate(np.where((self.words > 0) & (self.words <= RECENT_WORDS), places + 1, 0))
        seen = behind(seen, 1, inside, 0)
        return np.where(seen > places - inside, self.words[seen - 1], 0).astype(np.int64)

    def keys(self, names: np.ndarray) -> np.ndarray:
        """Hashes of each pair of neighbouring words, then of each word outside the code. ``names`` are hashes of the others."""
        found = names[self.words]
        own = np.fromiter(map(xxhash.xxh3_64_intdigest, self.letters.tobytes().split(b" ")[:-1]), np.uint64)
        found[self.words == 0] = own
        pairs = (behind(found, 1, self.inside(), START) * MIXERS[1] ^ found) * MIXERS[2]
        return np.concatenate([pairs ^ pairs >> np.uint64(32), own])


class Words:
    """The common words' numbers, counts and hashes."""

    def __init__(self, counts: dict[bytes, int], others: int):
        self.numbers = {word: number for number, word in enumerate(counts, 1)}
        self.counts = np.array([others, *counts.values()], np.int64)
        self.names = np.array([0, *map(xxhash.xxh3_64_intdigest, counts)], np.uint64)

    def groups(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Group, np.ndarray]]:
        """Texts in groups, each with a number, below 0 for texts that fit weights, and whether each word is in a training text."""
        def group(side):
            rows, ids, words, letters, learned = zip(*waiting[side])
            sizes = np.array(list(map(len, words)))
            return (-1 - rows[0] if side else rows[0], Group(pa.array(ids, kind), np.concatenate(words), np.concatenate(letters), sizes,
                                                             np.array(list(map(len, letters)))), np.repeat(np.array(learned), sizes))

        waiting, size, kind = ([], []), [0, 0], None
        for batch in batches:
            kind = batch.column(0).type
            for id_, row, text, held, spare in zip(*(texts_of(c) for c in batch.columns)):
                side, tokens = int(spare and not held), tokens_of(text)
                words = np.fromiter(map(self.numbers.get, tokens, repeat(0)), np.int32, len(tokens))
                letters = np.frombuffer(b" ".join([*(tokens[i] for i in np.flatnonzero(words == 0).tolist()), b""]), np.uint8)
                waiting[side].append((row, id_, words, letters, not held))
                size[side] += len(words) + len(letters)
                if size[side] > TOGETHER:
                    yield group(side)
                    waiting[side].clear()
                    size[side] = 0
        for side in (0, 1):
            if waiting[side]:
                yield group(side)


class Model:
    """What every task knows: codes for words and letters, odds in their contexts, and the weights that texts start with."""

    def __init__(self, words: Words, recent: np.ndarray, letters: np.ndarray):
        self.words = words
        self.codes = Code.of(words.counts), Code.of(letters[:LETTER_SLOTS[0]].sum(axis=0))
        self.odds = self.codes[0].odds([words.counts, *recent]), self.codes[1].odds(letters)
        self.weights = [np.full((2, 1, GATES), 0.5), np.full((3, 1, GATES), 0.35)]
        self.shares = [np.full((1, PAIR_GATES), 0.3), np.full((1, 1), 0.5)]

    def bits(self, side: int, symbols: np.ndarray, contexts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each predictor's log odds for the bits of words (side 0) or letters (1) as they are, the bits' gates, and each symbol's number of bits."""
        code, odds = self.codes[side], self.odds[side]
        inner, lengths = max(1, len(code.lengths) - 1), code.lengths[symbols]
        steps = spread(code.starts[symbols], lengths)
        nodes, signs = code.nodes[steps], code.bits[steps] * np.float32(1 / 128) - np.float32(1 / 256)
        known = [odds.take(np.repeat((context * inner).astype(np.int32), lengths) + nodes) for context in contexts]
        return np.stack([(k >> 2) * signs for k in known]), (known[-1] & 3) * 4 + (known[-2] & 3), lengths

    def fit_words(self, recent: np.ndarray) -> None:
        """Set the weights that words start with by how often each follows the recent ones in all training texts.

        Each occurrence is judged by the odds that the others give after the same recent word.
        """
        code, before = self.codes[0], self.weights[0][:, 0]
        whole, weights = code.turns(self.words.counts), before
        for _ in range(STEPS):
            sums = np.zeros((6, GATES))
            for turns in map(code.turns, recent):
                for right in (0, 1):
                    used = np.flatnonzero(turns[right])
                    known = [log_odds(t[right][used] - own, t[1 - right][used]) for t, own in ((whole, 0), (turns, 1))]
                    sums += slopes(np.stack([k >> 2 for k in known]) / 256, (known[1] & 3) * 4 + (known[0] & 3), turns[right][used], weights)
            weights = stepped(weights, sums, before)
        self.weights[0] = weights[:, None]

    def word_logs(self) -> np.ndarray:
        """Natural log probability of every word after each of the recent ones, by the weights that texts start with."""
        words, none = np.arange(len(self.words.counts)), np.zeros(len(self.words.counts), np.int64)
        found = []
        for row in range(RECENT_WORDS + 1):
            inputs, gates, lengths = self.bits(0, words, [none, none + row + 1])
            logs = -np.logaddexp(0, -sum(w[0][gates] * x for w, x in zip(self.weights[0], inputs)))
            found.append(np.diff(np.concatenate([[0], np.cumsum(logs)])[np.concatenate([[0], np.cumsum(lengths)])]).astype(np.float32))
        return np.stack(found)

    def spell(self, words: np.ndarray, contexts: list[np.ndarray], sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Natural log probability of every word by its bits."""
        found = np.zeros(len(words))
        ends, text = np.concatenate([[0], np.cumsum(sizes)]), 0
        while text < len(sizes):
            last = max(text + 1, int(np.searchsorted(ends, ends[text] + PART, "right")) - 1)
            for first in range(ends[text], ends[last], PART):
                part = slice(first, min(first + PART, ends[last]))
                own = sizes[text:last] if last > text + 1 else np.array([part.stop - first])
                inputs, gates, lengths = self.bits(0, words[part], [context[part] for context in contexts])
                bits = np.concatenate([[0], np.cumsum(lengths)])
                logs = mix(inputs, gates, np.diff(bits[np.concatenate([[0], np.cumsum(own)])]), weights[:, text:last], BLOCK_BITS)
                found[part] = np.diff(np.concatenate([[0], np.cumsum(logs, dtype=np.float64)])[bits])
            text = last
        return found

    def letter_logs(self, letters: np.ndarray) -> np.ndarray:
        """Natural log probability of every letter, by the weights fitted on all training words. Each run of four letters is worked out once."""
        runs, at = np.unique(runs_of(letters), return_inverse=True)
        inputs, gates, lengths = self.bits(1, *run_cells(runs))
        logs = -np.logaddexp(0, -sum(w[0][gates] * x for w, x in zip(self.weights[1], inputs)))
        return np.diff(np.concatenate([[0], np.cumsum(logs)])[np.concatenate([[0], np.cumsum(lengths)])])[at]

    def pairs(self, group: Group, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log of each word's share among what followed the word before, and the share's gate."""
        pairs, inside, seen = counts[:len(group.words)], group.inside(), self.words.counts[group.words]
        seen[group.words == 0] = counts[len(group.words):]
        seen = behind(seen, 1, inside, self.words.counts[self.words.numbers.get(END, 0)])
        places = np.arange(len(pairs))
        broken = np.maximum.accumulate(np.where(behind(pairs, 1, inside, 0) == 0, places, 0))
        return log_share(pairs, seen), np.digitize(seen, SEEN_LEVELS) * (len(RUN_LEVELS) + 1) + np.digitize(places - broken, RUN_LEVELS)

    def read(self, group: Group, counts: np.ndarray, weights, shares, sizes: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Natural log probability of every word, with ``counts`` of the group's keys in training texts.

        ``sizes`` and ``spelled`` cut words and letters into texts; each starts from its own row of ``weights`` and ``shares``.
        """
        usual = self.spell(group.words, [np.zeros(len(group.words), np.int64), group.recent() + 1], sizes, weights[0])
        other, own = group.words == 0, counts[len(group.words):]
        if other.any():
            logs = self.letter_logs(group.letters)
            new = np.diff(np.concatenate([[0], np.cumsum(logs)[group.letters == 32]]))
            texts = np.bincount(np.repeat(np.arange(len(spelled)), spelled)[group.letters == 32], minlength=len(spelled))
            usual[other] += blend(new, log_share(own, self.words.counts[0]), np.zeros(len(new), np.int64), texts, shares[1], BLOCK_WORDS)
        return blend(usual, *self.pairs(group, counts), sizes, shares[0], BLOCK_WORDS)

    def learn(self, group: Group, counts: np.ndarray, word_logs: np.ndarray, shares) -> None:
        """Refine ``shares`` by a group of training texts, read as one, with ``counts`` of its keys in the others.

        Words outside the code aren't spelled here: a word that has a count is likelier by it, and no pair with another has one.
        """
        usual, other, own = word_logs[group.recent(), group.words].astype(np.float64), group.words == 0, counts[len(group.words):]
        usual[other] += blend(np.full(len(own), UNKNOWN), log_share(own, self.words.counts[0]), np.zeros(len(own), np.int64),
                              np.array([len(own)]), shares[1], LEARN_WORDS)
        blend(usual, *self.pairs(group, counts), np.array([len(usual)]), shares[0], LEARN_WORDS)


def packed(values: np.ndarray) -> bytes:
    """An array's size and its compressed bytes, all first bytes together and so on."""
    planes = values.view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.empty(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


#: Keys and counts of a group at a place of the cluster; from place ``places`` on, cells of the table of recent words.
ASKED = "group long, place int, keys binary, counts binary"


def _rows(groups, places, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), pa.array(places, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
                                      names=["group", "place", "keys", "counts"][:2 + len(columns)])


def _cut(groups, place_of: np.ndarray, first: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and their counts in a row for each place."""
    used, starts = np.unique(place_of, return_index=True)
    cuts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(keys)])]
    return _rows([groups] * len(used), used + first, [packed(np.diff(keys[c], prepend=keys.dtype.type(0))) for c in cuts],
                 [packed(counts[c].astype("<u4")) for c in cuts])


def _ask(words: Words, places: int):
    """Each group's keys with their counts in training texts, and how often each word follows the recent ones."""
    shift = np.uint64(65 - places.bit_length())

    def ask(batches):
        table = np.zeros((RECENT_WORDS + 1) * len(words.counts), np.int64)
        for number, group, learned in words.groups(batches):
            keys, at = np.unique(group.keys(words.names), return_inverse=True)
            times = np.concatenate([learned, learned[group.words == 0]])
            yield _cut(number, (keys >> shift).astype(np.int64), 0, keys, np.bincount(at, times, len(keys)))
            table += np.bincount((group.recent() * len(words.counts) + group.words)[learned], minlength=len(table))
        cells = np.flatnonzero(table)
        if len(cells):
            yield _cut(0, cells // SLICE, places, cells.astype(np.uint64), table[cells])
    return ask


def _pack(words: Words):
    """Each group's texts in one row, which comes before the answers to the group's keys."""
    def pack(batches):
        for number, group, _ in words.groups(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([-1], pa.int32()), pa.ListArray.from_arrays([0, len(group.ids)], group.ids),
                 *(pa.array([packed(values)]) for values in (group.sizes, group.spelled, group.words, group.letters))],
                names=["group", "place", "ids", "sizes", "spelled", "words", "letters"])
    return pack


def _answer(places: int):
    """For each group's keys their counts in all groups, from rows in the order of their places."""
    def answers(rows):
        groups, at_places, keys, counts = zip(*rows)
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(at, np.concatenate(counts), len(found)).astype("<i8")[at]
        ends = np.cumsum([0, *map(len, keys)])
        return _rows(groups, at_places, [packed(sums[a:b]) for a, b in zip(ends, ends[1:])])

    def answer(batches):
        waiting, size, table = [], 0, {}
        for batch in batches:
            for group, place, keys, counts in zip(*(texts_of(c) for c in batch.columns)):
                keys, counts = np.cumsum(unpacked(keys, "<u8"), dtype=np.uint64), unpacked(counts, "<u4")
                if place >= places:
                    sums = table.setdefault(place, np.zeros(SLICE, "<i8"))
                    sums[keys.astype(np.int64) % SLICE] += counts
                    continue
                if size > KEYS and place != waiting[-1][1]:
                    yield answers(waiting)
                    waiting, size = [], 0
                waiting.append((group, place, keys, counts))
                size += len(keys)
        if waiting:
            yield answers(waiting)
        if table:
            yield _rows([0] * len(table), list(table), [packed(sums) for sums in table.values()])
    return answer


def _answered(batches: Iterable[pa.RecordBatch], words: Words) -> Iterator[tuple[Group, np.ndarray, np.ndarray]]:
    """Groups of texts, the counts of their keys, and how often the group itself has each."""
    group, answers = None, []

    def whole():
        keys, at, times = np.unique(group.keys(words.names), return_inverse=True, return_counts=True)
        counts = np.concatenate([np.empty(0, np.int64), *answers])
        if len(counts) != len(keys):
            raise RuntimeError("the texts came in another order when they were read again; store them first")
        return group, counts[at], times[at]

    for batch in batches:
        kind = batch.column(2).type.value_type
        for place, ids, sizes, spelled, numbers, letters, counts in zip(*(texts_of(c) for c in batch.columns[1:])):
            if place < 0:
                if group:
                    yield whole()
                group, answers = Group(pa.array(ids, kind), unpacked(numbers, "<i4"), unpacked(letters, "u1"), unpacked(sizes, "<i8"), unpacked(spelled, "<i8")), []
            else:
                answers.append(unpacked(counts, "<i8"))
    if group:
        yield whole()


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, count)`` of all tokens in column ``text``, summed within tasks first."""
    def count(batches):
        found: Counter[bytes] = Counter()

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "count"])

        for batch in batches:
            for text in texts_of(batch.column(0)):
                found.update(tokens_of(text))
                if len(found) > 500_000:
                    yield rows()
                    found.clear()
        yield rows()

    return map_batches(texts.select("text"), count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def letter_runs(counts: DataFrame, words: Words) -> DataFrame:
    """``(run, words, times)``: four letters in a row, in how many different words of ``counts``, and how often in words outside the code."""
    known = counts.sparkSession.sparkContext.broadcast(words)

    def count(batches):
        for batch in batches:
            found = list(texts_of(batch.column(0)))
            letters = np.frombuffer(b" ".join([*found, b""]), np.uint8)
            times = [0 if word in known.value.numbers else n for word, n in zip(found, texts_of(batch.column(1)))]
            runs, at = np.unique(runs_of(letters), return_inverse=True)
            sums = np.bincount(at, np.repeat(times, [len(word) + 1 for word in found]), len(runs))
            yield pa.RecordBatch.from_arrays([pa.array(runs.astype(np.int64)), pa.array(np.bincount(at, minlength=len(runs))), pa.array(sums.astype(np.int64))],
                                             names=["run", "words", "times"])

    return (map_batches(counts.select("word", "count"), count, "run long, words long, times long")
            .groupBy("run").agg(F.sum("words").alias("words"), F.sum("times").alias("times")))


def letter_counts(runs: DataFrame) -> np.ndarray:
    """How often each byte follows each context of letters in different words."""
    def count(batches):
        for batch in batches:
            letters, contexts = run_cells(batch.column(0).to_numpy().astype(np.uint64))
            cells, at = np.unique(np.concatenate([context * 256 + letters for context in contexts]), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.bincount(at, np.tile(batch.column(1).to_numpy(), 3)).astype(np.int64))],
                                             names=["cell", "count"])

    table = np.zeros(SPELLED_CONTEXTS * 256, np.int64)
    for row in map_batches(runs.select("run", "words"), count, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count")).collect():
        table[row["cell"]] = row["count"]
    return table.reshape(-1, 256)


def common_words(counts: DataFrame, most: int) -> dict[bytes, int]:
    """The counts of the commonest words, at most ``most``; words of about the same count are in or out together."""
    levels = counts.groupBy(F.floor(16 * F.log2("count")).alias("level")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("level")).collect()
    least, room = None, most
    for row in levels:
        room -= row["n"]
        if room < 0:
            break
        least = row["level"]
    if least is None:
        return {}
    found = counts.where(F.floor(16 * F.log2("count")) >= least).collect()
    return {bytes(r["word"]): r["count"] for r in sorted(found, key=lambda r: (-r["count"], r["word"]))}


def fit_letters(model: Model, runs: DataFrame) -> None:
    """Set the weights that letters start with by all words outside the code, each as often as it is in training texts."""
    shared, weights = runs.sparkSession.sparkContext.broadcast(model), model.weights[1][:, 0]
    before, size = weights, len(weights) * (len(weights) + 1)

    def add(weights):
        def sums(batches):
            found = np.zeros((size, GATES))
            for batch in batches:
                inputs, gates, lengths = shared.value.bits(1, *run_cells(batch.column(0).to_numpy().astype(np.uint64)))
                found += slopes(inputs, gates, np.repeat(batch.column(1).to_numpy(), lengths), weights)
            yield pa.RecordBatch.from_arrays([pa.array(range(found.size)), pa.array(found.ravel())], names=["place", "sum"])
        return sums

    for _ in range(STEPS):
        sums = np.zeros(size * GATES)
        for row in map_batches(runs.where("times > 0").select("run", "times"), add(weights), "place long, sum double").groupBy("place").agg(F.sum("sum").alias("sum")).collect():
            sums[row["place"]] = row["sum"]
        weights = stepped(weights, sums.reshape(size, GATES), before)
    model.weights[1] = weights[:, None]


def fit(model: Model, groups: DataFrame) -> None:
    """Set the shares that texts start with by reading groups of texts, each as one text and without its own counts."""
    shared = groups.sparkSession.sparkContext.broadcast((model, model.word_logs()))

    def learn(batches):
        size, (start, word_logs) = 0, shared.value
        shares = [s.copy() for s in start.shares]
        for group, counts, own in _answered(batches, start.words):
            start.learn(group, np.maximum(0, counts - own), word_logs, shares)
            size += len(group.words)
        flat = np.concatenate([part.ravel() for part in shares]).tolist()
        yield pa.RecordBatch.from_arrays([pa.array([float(size)]), pa.array([flat], pa.list_(pa.float64()))], names=["size", "shares"])

    sums = (map_batches(groups, learn, "size double, shares array<double>").where("size > 0")
            .select("size", F.posexplode("shares").alias("place", "share")).groupBy("place")
            .agg((F.sum(F.col("size") * F.col("share")) / F.sum("size")).alias("share")).orderBy("place").collect())
    done = 0
    for part in model.shares if sums else ():
        part.flat = [row["share"] for row in sums[done:done + part.size]]
        done += part.size


def score_texts(docs: DataFrame, held_out: Column, spare: Column, id_col: str = "doc_id", text_col: str = "text",
                most_common: int = COMMON_WORDS) -> DataFrame:
    """Scores of every whole text by a model of those that aren't ``held_out``.

    ``(id, n_tokens, n_known, train_tokens, base_score, score)``: tokens are lower-cased words and the text's end;
    ``n_known`` of them are in training texts, which have ``train_tokens``; ``base_score`` is the log10 probability by
    word counts plus one; ``score`` that by context mixing. ``spare`` marks the training texts that also fit the mixer's
    weights. ``most_common`` words have a code of their own; a smaller number saves memory, and the score changes little.

    Null and empty texts are an end alone. Repeated rows stay. Other columns are ignored. ``docs`` is read several times and
    must come in the same order each time, as stored tables do; otherwise this fails.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held"), F.coalesce(spare, F.lit(False)).alias("spare"))
    counts = cut_lineage(word_counts(texts.where("NOT held")))
    whole = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    common = common_words(counts, most_common)
    words = Words(common, whole["n"] - sum(common.values()))
    known = spark.sparkContext.broadcast(words)
    places = max(LEAST_PLACES, 1 << (whole["n"] // PLACE_KEYS).bit_length())

    asked = map_batches(texts, lambda batches: _ask(known.value, places)(batches), ASKED)
    answered = cut_lineage(map_batches(asked.repartition("place").sortWithinPartitions("place"), _answer(places), "group long, place int, keys binary"))
    recent = np.zeros(-(-(RECENT_WORDS + 1) * len(words.counts) // SLICE) * SLICE, np.int64)
    for row in answered.where(F.col("place") >= places).select("place", "keys").collect():
        start = (row["place"] - places) * SLICE
        recent[start:start + SLICE] = unpacked(row["keys"], "<i8")
    recent = recent[:(RECENT_WORDS + 1) * len(words.counts)].reshape(RECENT_WORDS + 1, -1)
    runs = cut_lineage(letter_runs(counts, words))
    model = Model(words, recent, letter_counts(runs))
    model.fit_words(recent)
    fit_letters(model, runs)

    kind = texts.schema["id"].dataType
    schema = f"group long, place int, ids array<{kind.simpleString()}>, sizes binary, spelled binary, words binary, letters binary"

    packs = map_batches(texts, lambda batches: _pack(known.value)(batches), schema)
    both = packs.unionByName(answered.where(F.col("place") < places).withColumnRenamed("keys", "counts"), allowMissingColumns=True)
    groups = cut_lineage(both.repartition("group").sortWithinPartitions("group", "place"))  # read twice
    fit(model, groups.where("group < 0"))
    trained = spark.sparkContext.broadcast(model)

    def score(batches):
        start = trained.value
        logs = np.log10(start.words.counts + 1.0)
        for group, found, _ in _answered(batches, start.words):
            texts, other = len(group.sizes), group.words == 0
            read = start.read(group, found, [np.repeat(w, texts, axis=1) for w in start.weights],
                              [np.repeat(s, texts, axis=0) for s in start.shares], group.sizes, group.spelled)
            at, rare = np.repeat(np.arange(texts), group.sizes), found[len(group.words):]
            base, is_known = logs[group.words], np.ones(len(group.words))
            base[other], is_known[other] = np.log10(rare + 1.0), rare > 0
            sums = [np.bincount(at, values, texts) for values in (is_known, base, read / np.log(10))]
            yield pa.RecordBatch.from_arrays([group.ids, pa.array(group.sizes), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])],
                                             names=["id", "n_tokens", "n_known", "sum", "score"])

    scored = map_batches(groups, score, f"id {kind.simpleString()}, n_tokens long, n_known long, sum double, score double")
    return scored.select("id", "n_tokens", "n_known", F.lit(whole["n"]).cast("long").alias("train_tokens"),
                         (F.col("sum") - F.col("n_tokens") * F.log10(F.lit(float(whole["n"] + whole["v"] + 1)))).alias("base_score"), "score")
