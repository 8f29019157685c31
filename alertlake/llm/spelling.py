"""Spelling variants: words one edit apart, found with full-text indexes over the vocabulary.

Two words that differ by one edit share one half unchanged.  So a word is searched for twice: its
first half exactly and on to the right with one error allowed, and its second half exactly and on
to the left.  The searches run on FM-indexes of delimited words, one for each direction, in which
all words that continue a match are an interval of suffix ranks.

Words are dealt by the halves that a search may ask for, so each index is small and holds every
answer.  A half that very many words share is dealt over several indexes.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.deploy import ship_package
from alertlake.llm.tables import settled

#: What a word consists of.
LETTERS = "A-Za-zÀ-ÿ"
#: Characters of words in one index, and words searched for at once.
INDEX_CHARS, SEARCHES = 1_000_000, 20_000
#: Intervals up to this size are read row by row, larger ones letter by letter.
_SHORT = 24


class FmIndex:
    """An index of distinct words, which are searched from their last letter to their first.

    A word is a circular text that starts with the delimiter 0.  Suffixes are ranked up to the end of their word.
    """

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        """``letters`` holds the letters (numbers from 1) of all words in a row."""
        sizes = lengths + 1
        first = np.concatenate(([0], np.cumsum(sizes)))
        n = int(first[-1])
        place = np.arange(n)
        word = np.repeat(np.arange(len(lengths)), sizes)
        is_start = np.zeros(n, bool)
        is_start[first[:-1]] = True
        text = np.zeros(n, np.int64)
        text[~is_start] = letters
        left = first[word + 1] - place
        rank, reach = text, 1
        while reach < sizes.max():  # each round ranks by twice as many characters
            after = np.zeros(n, np.int64)
            inside = np.flatnonzero(left > reach)
            after[inside] = rank[inside + reach] + 1
            rank = np.unique(rank * (int(rank.max()) + 2) + after, return_inverse=True)[1]
            reach *= 2
        # Equal suffixes are in the order of their words, as those to the left of them are.
        order = np.lexsort((rank[first[:-1]][word], rank))
        self.size, self.letters = n, int(text.max()) + 1
        #: The letter before each suffix, and for each letter the ranks that it stands before, in one sorted row.
        self.before = text[np.where(is_start, first[word + 1], place)[order] - 1]
        self.steps = np.sort(self.before * (n + 1) + place)
        #: The words by the rank of their delimiter.
        self.words = word[order[:len(lengths)]]

    def step(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with ``letter`` and go on like those of an interval."""
        base = letter * (self.size + 1)
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
        """Every letter that occurs before an interval: number of the interval, letter, and the new interval."""
        size = high - low
        short, long = np.flatnonzero(size <= _SHORT), np.flatnonzero(size > _SHORT)
        at = np.repeat(short, size[short])
        row = np.arange(len(at)) + np.repeat(high[short] - np.cumsum(size[short]), size[short])
        known = np.unique(at * self.letters + self.before[row])
        at = np.concatenate((known // self.letters, np.repeat(long, self.letters)))
        letter = np.concatenate((known % self.letters, np.tile(np.arange(self.letters), len(long))))
        low, high = self.step(letter, low[at], high[at])
        some = (low < high) & (letter > 0)
        return [at[some], letter[some], low[some], high[some]]

    def one_edit(self, letters: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (pattern, word) one edit apart, the edit not within the first ``exact`` letters searched.

        ``letters`` holds all patterns in a row, each in the order of the search.  A pair may come repeatedly.
        """
        first = np.cumsum(lengths) - lengths
        letters = np.append(letters, 0)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

        def finish(q, at, low, high) -> None:
            """Follow patterns exactly up to the delimiter."""
            while len(q):
                ends = at == lengths[q]
                start, end = self.step(np.zeros(int(ends.sum()), np.int64), low[ends], high[ends])
                found.append((q[ends][start < end], self.words[start[start < end]]))
                q, at, low, high = advance(q[~ends], at[~ends], low[~ends], high[~ends])

        def advance(q, at, low, high) -> list[np.ndarray]:
            low, high = self.step(letters[first[q] + at], low, high)
            some = low < high
            return [q[some], at[some] + 1, low[some], high[some]]

        q = np.arange(len(lengths))
        state = [q, np.zeros_like(q), np.zeros_like(q), np.full_like(q, len(self.words))]
        while len(state[0]):
            q, at, low, high = (x[state[1] >= exact[state[0]]] for x in state)
            i, letter, new_low, new_high = self.branches(low, high)
            finish(q[i], at[i], new_low, new_high)  # one letter more than the pattern has
            more = at < lengths[q]
            finish(q[more], at[more] + 1, low[more], high[more])  # one fewer
            other = more[i] & (letter != letters[first[q[i]] + at[i]])
            finish(q[i][other], at[i][other] + 1, new_low[other], new_high[other])  # another one
            state = advance(*(x[state[1] < lengths[state[0]]] for x in state))
        return tuple(np.concatenate(x) for x in zip(*found))


def _search(table: pa.Table) -> pa.Table:
    """Near words of a group's searches among its indexed words."""
    from_end = table.column("from_end")[0].as_py()
    rows = table.select(["word", "n"]).combine_chunks()
    indexed = rows.filter(table.column("n").is_valid()).group_by("word").aggregate([("n", "max")]).combine_chunks()
    asked = rows.filter(table.column("n").is_null()).column("word").combine_chunks()
    words, searches = indexed.column("word").to_pylist(), asked.to_pylist()
    if not words or not searches:
        return pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "n": pa.array([], pa.int64()),
                         "from_end": pa.array([], pa.bool_())})
    numbers = lambda texts: np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    turned = lambda texts: [t[::-1] for t in texts]
    held, wanted = numbers(words if from_end else turned(words)), numbers(turned(searches) if from_end else searches)
    letters = np.unique(np.concatenate((held, wanted)))
    index = FmIndex(np.searchsorted(letters, held) + 1, np.array([len(w) for w in words]))
    wanted, sizes = np.searchsorted(letters, wanted) + 1, np.array([len(w) for w in searches])
    exact = sizes - sizes // 2 if from_end else sizes // 2
    ends, pairs = np.concatenate(([0], np.cumsum(sizes))), []
    for a in range(0, len(searches), SEARCHES):
        b = min(a + SEARCHES, len(searches))
        q, w = index.one_edit(wanted[ends[a]:ends[b]], sizes[a:b], exact[a:b])
        pairs.append(np.unique((q + a) * len(words) + w))
    q, w = np.divmod(np.concatenate(pairs), len(words))
    return pa.table({"word": asked.take(pa.array(q)), "near": indexed.column("word").take(pa.array(w)),
                     "n": indexed.column("n_max").take(pa.array(w)), "from_end": np.full(len(q), from_end)})


def _half(length: Column, from_end: bool) -> Column:
    """The half of a word that a search for a word of ``length`` letters matches exactly."""
    first = F.floor(length / 2).cast("int")
    return F.right(F.col("word"), length - first) if from_end else F.left(F.col("word"), first)


def near_words(vocabulary: DataFrame, index_chars: int = INDEX_CHARS) -> DataFrame:
    """``word``, ``near`` and the ``n`` of near, for all words of ``vocabulary`` (word, n) that are one edit apart."""
    ship_package(vocabulary.sparkSession)
    length = F.length("word")

    def halves(*longer: int) -> Column:
        return F.explode(F.array_distinct(F.array(*[F.struct(F.lit(e).alias("from_end"), _half(length + d, e).alias("half"))
                                                    for e in (False, True) for d in longer]))).alias("key")

    # A word is found by words that are up to one letter shorter or longer.  Searches have no count.
    indexed = vocabulary.select("word", "n", halves(-1, 0, 1)).select("word", "n", "key.*")
    searches = vocabulary.select("word", F.lit(None).cast("long").alias("n"), halves(0)).select("word", "n", "key.*")
    chars = F.sum(length + 1)
    buckets = 1 + indexed.agg(F.coalesce(chars, F.lit(0))).first()[0] // index_chars
    common = settled(indexed.groupBy("from_end", "half").agg(F.ceil(chars / index_chars).alias("parts")).where("parts > 1"), "spelling")
    own, every = 1 + F.pmod(F.xxhash64("word"), "parts"), F.sequence(F.lit(1).cast("long"), "parts")
    dealt = [rows.join(common, ["from_end", "half"], "left")
             .withColumn("part", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(parts)))
             for rows, parts in ((indexed, F.array(own)), (searches, every))]
    code = F.xxhash64("half")
    rows = dealt[0].unionByName(dealt[1]).withColumn("bucket", F.when(F.col("part") == 0, F.pmod(code, F.lit(buckets))).otherwise(code))
    found = (rows.select("from_end", "bucket", "part", "word", "n").groupBy("from_end", "bucket", "part")
             .applyInArrow(_search, "word string, near string, n long, from_end boolean"))
    # Where an edit may be told as one of either half, both searches find it.
    again = F.col("from_end") & (_half(length, False) == F.left(F.col("near"), F.floor(length / 2).cast("int")))
    return found.where(~again).select("word", "near", "n")


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of letters in the whole texts of ``docs``, with A-Z in lower case.  Null texts have none."""
    runs = docs.select("doc_id", F.explode(F.split("text", f"[^{LETTERS}]+")).alias("word")).where("word != ''")
    return runs.withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase))


def variant_groups(words: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """Group the spellings of words: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has a row with ``word`` for each occurrence.  Distinct words of at least ``letters`` letters and
    ``least`` occurrences (n) are compared.  A word's form is the most frequent word that is one edit away (ties:
    the first in code-point order), if that is at least twice as frequent; else null.  Its root is the last of
    its form, that one's form and so on.  Null words are left out.
    """
    vocabulary = settled(words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), "spelling")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= 2 * F.col("n")
    formed = settled(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "spelling")
    # Counts at least double with each form, so a few rounds that double the distance reach every root.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = settled(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                  F.col("further").isNotNull().alias("moved")), "spelling")
        if not roots.where("moved").limit(1).count():
            break
        roots = roots.select("word", "root")
    return formed.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
