"""Score texts with a Katz backoff model of three words.

Every run of two or three words that occurs in training texts is counted, and counts are
discounted by Good-Turing. What the discounts free goes to the words that did not follow: a
token is scored by its last three words if they were seen, else by the backoff weight of the two
before it and the model of pairs, and that one backs off to single words in the same way. The
backoff weights make every distribution sum to one exactly.

Documents are dealt to blocks, and their texts are read once: from then on a text is a list of
places in the vocabulary of its block, and blocks stay in the buckets that they were written to. A
block asks once for each of its distinct runs of words: their hashes are sorted, cut by range into
parts and packed, and every part answers in the order it was asked. So a frequent run costs one value
for each block, and no task holds all that follows it. Runs of three words are asked for after the
shorter ones, and sums over what follows a context are made for one half of the contexts after the
other, so that only half of the hashes are on disk at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelyze.llm.decontaminate import lower_ascii
from panelyze.llm.hashing import WORD, run_hashes
from panelyze.llm.tables import land

#: Documents in a block.
BLOCK_ROWS = 2_000
#: Parts of the hash range, as a power of two, at least; with more blocks than parts there are more.
PART_BITS = 9
#: Counts above this are reliable and not discounted.
RELIABLE = 5

#: Stand for the start and the end of a text; no word hashes to them but by a chance of 2**-64.
START, END = 1, 2

#: Keys below this are single words and a quarter of the pairs: about one half of the contexts to sum over.
HALF = np.uint64(9 << 60)


def _packed(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones, and so on: this compresses well. Booleans are bits."""
    if values.dtype == bool:
        return np.packbits(values).tobytes()
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(packed: pd.Series, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(p, np.uint8).reshape(size, -1).T for p in packed]
    return np.concatenate([np.empty((0, size), np.uint8), *parts]).view(kind).ravel()


def _keys(runs: np.ndarray, length: int) -> np.ndarray:
    """Hashes of runs of words that tell their length in the first two bits."""
    return (runs >> np.uint64(2)) | np.uint64(length << 62)


_START_KEY = _keys(run_hashes(np.array([START], dtype=np.uint64), 1), 1)[0]


def _ascending(hashes: np.ndarray, same: int) -> np.ndarray:
    """The places of hashes in ascending order, where the first ``same`` bits of all are alike.

    Numbers sort much faster than places do. So each place stands in the last bits of its hash, which
    are hardly ever needed to tell two hashes apart.
    """
    last = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (np.sort((hashes << np.uint64(same)) & ~last | np.arange(len(hashes), dtype=np.uint64)) & last).astype(np.int64)
    ordered = hashes[order]
    return np.argsort(hashes, kind="stable") if (ordered[1:] < ordered[:-1]).any() else order


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of runs of one length, ascending, and the place of every key among them."""
    order = _ascending(keys, 2)
    ordered = keys[order]
    new = np.diff(ordered, prepend=~ordered[:1]) != 0
    places = np.empty(len(keys), dtype=np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], places


def _read(part: pd.DataFrame) -> pd.DataFrame:
    """The tokens of each text of a block, as places in its ``vocabulary``: word hashes, which the first row has."""
    found = [WORD.findall(lower_ascii(t)) if t else [] for t in part["text"]]
    coded = pa.array(chain.from_iterable(found), pa.large_string()).dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    places = np.split(coded.indices.to_numpy().astype(np.uint32) + np.uint32(2), np.cumsum([len(f) for f in found])[:-1])
    read = part.drop(columns="text")
    read["tokens"] = [_packed(np.concatenate([[0], p, [1]]).astype(np.uint32)) for p in places]
    read["vocabulary"] = [_packed(np.concatenate([[START, END], hashes]).astype(np.uint64))] + [None] * (len(part) - 1)
    return read


class _Block:
    """The distinct runs of one to three words of some texts, and where each token has them.

    ``word``, ``pair`` and ``triple`` are places in ``keys`` of the runs that end at each token;
    ``before`` and ``pair_before`` those of the one and the two words before it. The first
    token of a text has no triple: there, both places of three and two words before are -1.
    ``keys`` has triples from the place ``triples`` on.
    """

    def __init__(self, part: pd.DataFrame):
        self.lengths = np.array([len(t) // 4 - 1 for t in part["tokens"]])
        vocabulary, tokens = _unpacked(part["vocabulary"].dropna(), np.uint64), _unpacked(part["tokens"], np.uint32)
        every = vocabulary[tokens]
        starts = np.concatenate([[0], np.cumsum(self.lengths + 1)[:-1]])
        inside = np.ones(len(every), dtype=bool)
        inside[starts] = False
        at = np.flatnonzero(inside)
        later = inside[at - 1]  # tokens after the first of a text
        words, word = _distinct(_keys(run_hashes(vocabulary, 1), 1))
        pairs, pair = _distinct(_keys(run_hashes(every, 2)[at - 1], 2))
        triples, triple = _distinct(_keys(run_hashes(every, 3)[at[later] - 2], 3))
        self.keys, self.triples = np.concatenate([words, pairs, triples]), len(words) + len(pairs)
        word = word[tokens]
        self.starts, self.word, self.before, self.pair = word[starts], word[at], word[at - 1], pair + len(words)
        self.triple, self.pair_before = np.full(len(at), -1), np.full(len(at), -1)
        self.triple[later] = triple + self.triples
        self.pair_before[later] = self.pair[np.flatnonzero(later) - 1]

    def contexts(self) -> np.ndarray:
        """Whether each run comes before a token."""
        found = np.zeros(len(self.keys), dtype=bool)
        found[self.before] = True
        found[self.pair_before[self.pair_before >= 0]] = True
        return found


def _asked(block: int, bits: int, keys: np.ndarray, **values: np.ndarray) -> pd.DataFrame:
    """A row for each part of the hash range that has some of the ascending ``keys``."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    columns = {n: [_packed(v) for v in np.split(x, cuts[1:])] if len(cuts) else [] for n, x in {"keys": keys, **values}.items()}
    return pd.DataFrame({"block": np.full(len(cuts), block), "part": part[cuts], **columns})


def _groups(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the keys asked in a part: their order, where each distinct one begins there, its number in that order, the distinct keys, and where rows end."""
    keys = _unpacked(rows["keys"], np.uint64)
    order = _ascending(keys, PART_BITS)
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    return order, np.flatnonzero(new), np.cumsum(new) - 1, ordered[new], np.cumsum([len(k) // 8 for k in rows["keys"]])[:-1]


def _count(rows: pd.DataFrame) -> pd.DataFrame:
    """Answer with the count of each run in all training texts, times 8.

    4 is added if a single block has it, 2 if another text has it, and 1 for one of the blocks that
    asked: this one adds the run to the sums of its context. ``stats`` has for each length the sum of counts, how many runs occur, and how many 1 to 6 times.
    """
    order, begin, group, keys, cuts = _groups(rows)
    asked = _unpacked(rows["n"], np.int64)[order]
    total = np.add.reduceat(asked >> 1, begin)
    answer = np.empty(len(order), dtype=np.int64)
    answer[order] = (total * 8 + (np.diff(begin, append=len(order)) == 1) * 4 + np.bitwise_or.reduceat(asked & 1, begin) * 2)[group]
    answer[order[begin]] += 1
    stats = []
    for length in (1, 2, 3):
        n = total[((keys >> np.uint64(62)) == length) & (keys != _START_KEY) & (total > 0)]
        stats += [int(n.sum()), len(n), *(int((n == r).sum()) for r in range(1, RELIABLE + 2))]
    found = rows[["block", "part"]].assign(n=[_packed(a) for a in np.split(answer, cuts)])
    found["stats"] = [stats] + [None] * (len(rows) - 1)
    return found


def _add(rows: pd.DataFrame) -> pd.DataFrame:
    """Answer with the sums over all blocks for each context that is ``needed`` where it was asked."""
    order, begin, group, _, cuts = _groups(rows)
    sizes = np.diff(cuts, prepend=0, append=len(order))
    needed = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) > 0 for b, n in zip(rows["needed"], sizes, strict=True)]
    found = rows[["block", "part"]].copy()
    for name in ("freed", "lower"):
        answer = np.empty(len(order))
        answer[order] = np.add.reduceat(_unpacked(rows[name], np.float64)[order], begin)[group]
        found[name] = [_packed(a[some]) for a, some in zip(np.split(answer, cuts), needed, strict=True)]
    return found


def good_turing(counts: dict[int, int]) -> list[float]:
    """The share that a run seen r times keeps, for r from 0 to ``RELIABLE``.

    ``counts`` has how many runs occur r times. Where they are too few for Good-Turing (the
    discount would leave nothing, or add), a run keeps (r - 1/2) / r.
    """
    singles, top = counts.get(1, 0), (RELIABLE + 1) * counts.get(RELIABLE + 1, 0)
    kept = [0.0]
    for r in range(1, RELIABLE + 1):
        n, above, common = counts.get(r, 0), counts.get(r + 1, 0), top / singles if singles else 0.0
        share = ((r + 1) * above / (r * n) - common) / (1 - common) if n and common < 1 else 0.0
        kept.append(share if 0 < share < 1 else (r - 0.5) / r)
    return kept


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """The log10 probability of every text under a model of the texts for which ``training`` holds.

    Tokens are the words of a text (A-Z in lower case, apart at ASCII white space) and one end.
    Returns one row per row of ``docs``: ``doc_id, n_tokens, n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (words alone, each count raised by one) and ``score``.

    A null or empty text is its end alone. Without training texts every word is unknown.
    Repeated rows count and are scored each; an empty table gives an empty result, and columns
    other than ``doc_id``, ``text`` and those of ``training`` are not read.
    """
    rows = docs.count()
    blocks = -(-rows // BLOCK_ROWS) or 1
    bits = max(PART_BITS, (blocks - 1).bit_length() + 1)
    dealt = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).cast("long").alias("training"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition(blocks, "block")
    doc_id = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    read = dealt.groupBy("block").applyInPandas(_read, f"{doc_id}, training long, block long, tokens binary, vocabulary binary")
    read = land(read, "text-blocks", ["block"])
    texts = read.drop("doc_id", "training").groupBy("block")

    def ask(triples: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def asked(part: pd.DataFrame) -> pd.DataFrame:
            found = _Block(part)
            counts = []
            for some in (part["training"].to_numpy() > 0, part["training"].to_numpy() == 0):
                here = np.repeat(some, found.lengths)
                places = [found.triple[here & (found.triple >= 0)]] if triples else [found.starts[some], found.word[here], found.pair[here]]
                counts.append(np.bincount(np.concatenate(places), minlength=len(found.keys)))
            those = slice(found.triples, None) if triples else slice(found.triples)
            return _asked(part["block"].iloc[0], bits, found.keys[those], n=(counts[0] * 2 + (counts[1] > 0))[those])

        return asked

    def count(triples: bool) -> DataFrame:
        asked = read.drop("doc_id").groupBy("block").applyInPandas(ask(triples), "block long, part long, keys binary, n binary")
        return land(asked.groupBy("part").applyInPandas(_count, "block long, part long, n binary, stats array<long>"), "run-counts")

    counted = count(triples=False).unionByName(count(triples=True))
    sums = dict(counted.select(F.posexplode("stats")).groupBy("pos").agg(F.sum("col")).collect())
    width = RELIABLE + 3
    total, distinct = sums.get(0, 0), sums.get(1, 0)
    kept = [np.array([*good_turing({r: sums.get(width * i + r + 1, 0) for r in range(1, RELIABLE + 2)}), 1.0]) for i in (1, 2)]

    def discounted(n: np.ndarray, length: int) -> np.ndarray:
        return n * kept[length - 2][np.minimum(n, RELIABLE + 1)]

    # What any run frees at least that follows a context seen 0 to 5 times, or more often: one word and two.
    rare = np.arange(1, RELIABLE + 2)
    freed_at_least = [np.minimum.accumulate(np.concatenate([[1.0], rare - discounted(rare, length)])) for length in (2, 3)]

    def alone(n: np.ndarray) -> np.ndarray:
        return (n + 1) / (total + distinct + 1)

    def context_sums(found: _Block, answer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each context, what the runs that this block adds free, and their chances in the smaller model.

        Then whether this block needs the sums over all blocks, and whether it has to add to them.
        """
        n, size = answer >> 3, len(answer)
        freed, lower, freed_here, backed = np.zeros(size), np.zeros(size), np.zeros(size), np.zeros(size, dtype=bool)
        for length, run, context in ((2, found.pair, found.before), (3, found.triple, found.pair_before)):
            token = np.full(size, -1)
            token[run[run >= 0]] = np.flatnonzero(run >= 0)
            here = np.flatnonzero(token >= 0)
            backed[context[token[here[n[here] == 0]]]] = True
            here = here[n[here] > 0]
            frees = n[here] - discounted(n[here], length)
            freed_here += np.bincount(context[token[here]], frees, size)
            mine = answer[here] & 1 > 0
            at = token[here[mine]]
            less = alone(n[found.word[at]]) if length == 2 else discounted(n[found.pair[at]], 2) / n[found.before[at]]
            freed += np.bincount(context[at], frees[mine], size)
            lower += np.bincount(context[at], less, size)
        lower[answer & 2 == 0] = 0.0  # only other texts back off: in training texts every run was seen
        # What follows the other contexts is all in this block.
        shared = found.contexts() & (n > 0) & (answer & 4 == 0)
        # Without backing off, all that counts is whether half a count is freed. Where even the rarest runs
        # free as much, and no text backs off, no block needs the sums.
        least = np.where(found.keys < np.uint64(2 << 62), *(a[np.minimum(n, RELIABLE + 1)] for a in freed_at_least))
        adding = ((freed > 0) | (lower > 0)) & ((answer & 2 > 0) | (least < 0.5))
        return freed, lower, shared & (backed | (freed_here < 0.5)), shared & adding

    def add_up(half: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
        def added(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            found, answer = _Block(part), _unpacked(answers.sort_values("part")["n"], np.int64)
            freed, lower, needed, adding = context_sums(found, answer)
            some = np.flatnonzero((needed | adding) & ((found.keys >= HALF) == half))
            return _asked(part["block"].iloc[0], bits, found.keys[some], freed=freed[some], lower=lower[some], needed=needed[some])

        return added

    def add(half: int) -> DataFrame:
        added = texts.cogroup(counted.drop("stats").groupBy("block")).applyInPandas(
            add_up(half), "block long, part long, keys binary, freed binary, lower binary, needed binary"
        )
        return land(added.groupBy("part").applyInPandas(_add, "block long, part long, freed binary, lower binary"), "context-sums")

    added = add(0).unionByName(add(1))

    def score(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found, answers = _Block(part), answers.sort_values("part")
        answer = _unpacked(answers["n"].dropna(), np.int64)
        n = answer >> 3
        freed, lower, needed, _ = context_sums(found, answer)
        freed[needed], lower[needed] = (_unpacked(answers[c].dropna(), np.float64) for c in ("freed", "lower"))
        freed[(answer & 4 == 0) & ~needed] = 0.5
        # Nothing is freed in a context that only reliable runs follow: give backing off half a count.
        followed = np.maximum(n, 1)
        over = 1 + np.maximum(0.5 - freed, 0) / followed
        left = np.maximum(freed, 0.5) / followed / over
        single = alone(n[found.word])
        word, two = found.before, found.pair_before
        chance = np.where(n[word] > 0, left[word] / (1 - lower[word]) * single, single)
        chance = np.where(n[found.pair] > 0, discounted(n[found.pair], 2) / followed[word] / over[word], chance)
        # The first token of a text has no two words before it.
        seen, known = (two >= 0) & (n[found.triple] > 0), (two >= 0) & (n[two] > 0)
        # The sums of pairs were made before what their own context, the word before, gives away.
        backed = left[two] / (1 - lower[two] / over[word]) * chance
        chance = np.where(seen, discounted(n[found.triple], 3) / followed[two] / over[two], np.where(known, backed, chance))
        begin = np.cumsum(found.lengths) - found.lengths
        return pd.DataFrame(
            {
                "doc_id": part["doc_id"].to_numpy(),
                "n_tokens": found.lengths,
                "n_known": np.add.reduceat((n[found.word] > 0).astype(np.int64), begin),
                "train_tokens": total,
                "base_score": np.add.reduceat(np.log10(single), begin),
                "score": np.add.reduceat(np.log10(chance), begin),
            }
        )

    answers = counted.drop("stats").unionByName(added, allowMissingColumns=True)
    schema = f"{doc_id}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return read.drop("training").groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, schema)
