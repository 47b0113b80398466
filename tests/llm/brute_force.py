"""Brute-force reference implementations of the corpus operators."""

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, groupby, product

from tests.llm.corpora import Rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, length: int) -> list:
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def doc_id_sort_key(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def coverage_mask(flags: list[bool], length: int, size: int) -> list[bool]:
    """Return a mask of the items covered by at least one flagged window."""
    mask = [False] * size
    for start in (start for start, flag in enumerate(flags) if flag):
        mask[start : start + length] = [True] * length
    return mask


def mask_to_spans(mask: list[bool]) -> tuple:
    runs = (
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    )
    return tuple((run[0], run[-1] + 1) for run in runs)


def deduplicate_byte_spans(rows: Rows, length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        window for text in texts for window in sliding_windows(text, length)
    )
    result = Counter()
    for (doc_id, _), text in zip(rows, texts):
        mask = coverage_mask(
            [counts[window] > 1 for window in sliding_windows(text, length)],
            length,
            len(text),
        )
        result[
            doc_id,
            mask_to_spans(mask),
            bytes(byte for byte, is_duplicate in zip(text, mask) if not is_duplicate),
        ] += 1
    return result


def deduplicate_phrases(rows: Rows, length: int) -> Counter:
    min_doc_ids = defaultdict(lambda: math.inf)
    for doc_id, text in rows:
        for window in sliding_windows(split_words(text), length):
            min_doc_ids[window] = min(min_doc_ids[window], doc_id_sort_key(doc_id))
    result = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        mask = coverage_mask(
            [
                min_doc_ids[w] < doc_id_sort_key(doc_id)
                for w in sliding_windows(words, length)
            ],
            length,
            len(words),
        )
        result[
            doc_id,
            len(words),
            mask_to_spans(mask),
            tuple(w for w, is_duplicate in zip(words, mask) if not is_duplicate),
        ] += 1
    return result


def find_near_duplicates(
    rows: Rows, shingle_size: int, min_jaccard_pct: int
) -> list[tuple]:
    """Return each row's id, shingle count, smallest id in its connected component and number of neighbours."""
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").encode().lower().decode())
        shingle_sets.append(
            set(sliding_windows(words, min(shingle_size, len(words))))
            if words
            else set()
        )
    neighbours = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= min_jaccard_pct * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    result = []
    for index, (doc_id, _) in enumerate(rows):
        component = [index]
        for node in component:
            component += [other for other in neighbours[node] if other not in component]
        component_id = min((rows[node][0] for node in component), key=doc_id_sort_key)
        result.append(
            (doc_id, len(shingle_sets[index]), component_id, len(neighbours[index]))
        )
    return result


def compute_base_signals(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 5))
    n_repeat_words = sum(
        coverage_mask(
            [counts[window] > 1 for window in sliding_windows(words, 5)], 5, len(words)
        )
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def greedy_piece_count(
    word: bytes, initial_pieces: set[bytes], continuation_pieces: set[bytes]
) -> int:
    n_pieces, pieces = 0, initial_pieces
    while word:
        size = max(
            (size for size in range(min(len(word), 64) + 1) if word[:size] in pieces),
            default=None,
        )
        if size is None:
            return 0
        word, n_pieces, pieces = word[size:], n_pieces + 1, continuation_pieces
    return n_pieces


def enumerate_segmentations(
    text: bytes, vocab: dict[bytes, int]
) -> list[tuple[int, ...]]:
    prefixes = (text[:size] for size in range(1, len(text) + 1) if text[:size] in vocab)
    return (
        [
            (vocab[prefix], *rest)
            for prefix in prefixes
            for rest in enumerate_segmentations(text[len(prefix) :], vocab)
        ]
        if text
        else [()]
    )


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences that best-fit-decreasing bin packing needs."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        if all(space < length for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return len(free_space)


class KneserNey:
    """Textbook recursive modified Kneser-Ney. Out-of-vocabulary words map to one unknown token, which is not a context."""

    def __init__(self, texts: list[str | None], order: int, vocab: set[str]):
        self.order, self.known = order, vocab
        self.n_left_out = len(
            {word for text in texts for word in split_words(text)} - vocab
        )
        ngram_counts = Counter(
            ngram
            for text in texts
            if split_words(text)
            for ngram in self._grams(text)
            if ngram[-2] is not None
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for level in range(order, 0, -1):
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(ngram_counts.values())
            self.discounts[level] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                estimated = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[level] = (
                    [0, *estimated] if min(estimated) > 0 else self.discounts[level]
                )
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self._totals = cache(self._totals)

    def chance(self, context: tuple, word: str | None) -> float:
        lower_order_prob = (
            self.chance(context[1:], word) if context else 1 / (len(self.known) + 2)
        )
        if context not in self.followers:
            return lower_order_prob
        count, (total, discount_mass) = self.followers[context].get(
            word, 0
        ), self._totals(context)
        return (
            count
            - self.discounts[len(context) + 1][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def perplexity(self, text: str | None) -> float | None:
        ngrams = self._grams(text)
        probs = [
            self.chance(g[:-1], g[-1]) / (self.n_left_out + 1 if g[-1] is None else 1)
            for g in ngrams
        ]
        return (
            math.exp(-sum(map(math.log, probs)) / len(ngrams))
            if len(ngrams) > 1
            else None
        )

    def _totals(self, context: tuple) -> tuple[int, float]:
        counts = self.followers[context].values()
        return sum(counts), sum(
            self.discounts[len(context) + 1][min(count, 3)] for count in counts
        )

    def _grams(self, text: str | None) -> list[tuple]:
        words = [word if word in self.known else None for word in split_words(text)]
        return sliding_windows([""] * (self.order - 1) + words + [""], self.order)


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return one trie node per conversation prefix.

    Each holds the smallest conversation id, the depth, the parent's smallest id, the counts of conversations,
    children, leaves and words saved by prefix sharing, and a digest of the ids that end at the node.
    """
    ids_by_prefix = defaultdict(list)
    child_counts = Counter()
    subtree_totals = defaultdict(Counter)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts.update(prefix[:-1] for prefix in ids_by_prefix if prefix)
    for prefix, ids in ids_by_prefix.items():
        saved_words = (len(ids) - 1) * len(split_words(prefix[-1][1])) if prefix else 0
        for depth in range(len(prefix) + 1):
            subtree_totals[prefix[:depth]].update(
                leaves=int(prefix not in child_counts), saved=saved_words
            )
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        position = (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        totals = (
            len(ids),
            child_counts[prefix],
            subtree_totals[prefix]["leaves"],
            subtree_totals[prefix]["saved"],
        )
        nodes.append((*position, *totals, sha256(terminal_ids.encode()).hexdigest()))
    return nodes


def align_token_groups(
    a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]
) -> list[tuple[list[int], list[int]]]:
    """Split tokenisations A and B at their shared token boundaries and return each group's A ids and B ids."""
    end_offsets = [
        list(accumulate(len(token_bytes) for _, token_bytes in side)) for side in (a, b)
    ]
    shared_boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
    groups = [([], []) for _ in shared_boundaries]
    for side, tokens in enumerate((a, b)):
        for (token_id, _), end in zip(tokens, end_offsets[side]):
            groups[bisect_left(shared_boundaries, end)][side].append(token_id)
    return groups


def build_alignment_report(
    alignments: list[list[tuple[list[int], list[int]]]],
) -> list[tuple]:
    """Return each document's counts of A and B tokens, groups, links and best links, summed link frequency and digest."""
    links = [
        Counter(pair for group in groups for pair in product(*group))
        for groups in alignments
    ]
    doc_freqs = Counter(pair for doc_links in links for pair in doc_links)
    max_freqs = Counter()
    report = []
    for (a_id, _), count in doc_freqs.items():
        max_freqs[a_id] = max(max_freqs[a_id], count)
    for groups, doc_links in zip(alignments, links):
        sizes = (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            doc_links.total(),
        )
        n_best = sum(
            n for pair, n in doc_links.items() if doc_freqs[pair] == max_freqs[pair[0]]
        )
        serialised = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        freq_sum = sum(n * doc_freqs[pair] for pair, n in doc_links.items())
        report.append(
            (
                *sizes,
                n_best,
                freq_sum,
                serialised and sha256(serialised.encode()).hexdigest(),
            )
        )
    return report


def presence_kernel(left: str, right: str, max_ngram_size: int) -> float:
    a, b = (
        {
            w
            for n in range(max_ngram_size)
            for w in sliding_windows(text.lower().encode(), n + 1)
        }
        for text in (left, right)
    )
    return len(a & b) / math.sqrt(len(a) * len(b))
