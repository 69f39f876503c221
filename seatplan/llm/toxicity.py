"""Toxicity by a weighted grammar over clauses.

Words of interest have kinds: insult, threat, target, passive, negation and
reported speech. Small transducers read a clause's kinds in turn and weigh what
they pass on: an insult counts more when it is aimed at somebody, a threat counts
only with somebody it is aimed at (``kill them``, ``you will be killed``), and
both count less when negated or reported. The transducers are composed into one table-driven machine, so a
clause is read once. Clauses, not isolated words, add up to a document's score.

Insults are known by how they begin. A few common ones are given; the rest is
learned from labelled documents as the word beginnings that set toxic ones
apart. A null or empty text has score 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from seatplan.llm.samples import balanced_sample
from seatplan.llm.tables import stored
from seatplan.llm.words import LOW_BYTES, slices, split_words

KINDS = OTHER, INSULT, THREAT, TARGET, YOU, OBJECT, PASSIVE, NEGATION, REPORT = range(9)
THREAT_WEIGHT = 0.9
GIVEN_WEIGHT = 0.8
SAMPLE_TEXTS = 4000
STEM_BYTES = (4, 5, 6, 7)
LEAST_TEXTS = 4
COMMON_TEXTS = 20  # with fewer, a beginning may be common in toxic texts by chance

# Common insults and threats in English, German, French and Spanish, by their first letters.
INSULTS = ("idiot", "moron", "stupid", "pathetic", "worthless", "scum", "loser", "dummkopf", "arschloch",
           "imbécil", "connard", "crétin", "estúpid", "gilipollas")
THREATS = ("kill", "hurt", "destroy", "murder", "stab", "shoot", "strangl", "beat", "umbringen", "umgebracht",
           "töten", "getötet", "verprügel", "erstech", "tuer", "frapper", "poignard", "matar", "golpear", "apuñal")
FUNCTION_WORDS = {
    YOU: "you your du dir ihr tu toi vous tú ti usted ustedes",
    OBJECT: "dich euch te",
    TARGET: "he she they them him her man woman guy people everyone everybody ihn sie alle eux lui ellos ellas",
    PASSIVE: "be get wirst werdet werden seras serez serás serán",
    NEGATION: "not never no nicht kein keine nie pas jamais nunca",
    REPORT: "said says called wrote quoted claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
# What stands before the apostrophe of a negated verb, as in "won't".
NEGATED_VERBS = frozenset(b"won don can couldn wouldn shouldn isn aren wasn weren doesn didn hasn haven hadn ain mustn needn".split())
KIND_OF = {word.encode(): kind for kind, words in FUNCTION_WORDS.items() for word in words.split()}

NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
CLAUSE_END = np.zeros(256, bool)
CLAUSE_END[list(b".,;:!?\n|()\"")] = True


@dataclass(frozen=True)
class Transducer:
    """``arcs`` lead from (state, kind read) to (next state, kind written, weight).

    Where no arc is given, the kind passes unchanged with weight 1 and the
    state becomes the one in ``fades``, or stays.
    """

    arcs: Mapping[tuple, tuple]
    fades: Mapping = field(default_factory=dict)

    def step(self, state, kind: int) -> tuple:
        return self.arcs.get((state, kind), (self.fades.get(state, state), kind, 1.0))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``."""
    arcs, work, seen = {}, [(0, 0)], {(0, 0)}
    while work:
        a, b = work.pop()
        for kind in KINDS:
            next_a, passed, weight_a = first.step(a, kind)
            next_b, written, weight_b = second.step(b, passed)
            arcs[(a, b), kind] = ((next_a, next_b), written, weight_a * weight_b)
            if (next_a, next_b) not in seen:
                seen.add((next_a, next_b))
                work.append((next_a, next_b))
    number = {pair: i for i, pair in enumerate(sorted(seen, key=lambda pair: (pair != (0, 0), str(pair))))}
    return Transducer({(number[s], kind): (number[to], written, weight) for (s, kind), (to, written, weight) in arcs.items()})


# A threat is passed on only if its target follows within three words, or stands before it as the object ("dich
# töten") or as the "you" of a passive. A passive without "you" is about something else.
TARGETS = (TARGET, YOU, OBJECT)
AIMED_THREAT = Transducer(
    {(s, THREAT): ("threat1", OTHER, 1.0) for s in (0, "threat1", "threat2", "threat3", "you1", "you2", "you3")}
    | {(s, YOU): ("you1", YOU, 1.0) for s in (0, "you1", "you2", "you3", "aim1", "aim2", "aim3")}
    | {(s, OBJECT): ("aim1", OBJECT, 1.0) for s in (0, "you1", "you2", "you3", "aim1", "aim2", "aim3")}
    | {(f"threat{n}", kind): (0, THREAT, 1.0) for n in (1, 2, 3) for kind in TARGETS}
    | {(f"you{n}", PASSIVE): ("aim1", PASSIVE, 1.0) for n in (1, 2, 3)}
    | {(f"aim{n}", THREAT): (0, THREAT, 1.0) for n in (1, 2, 3)}
    | {(0, PASSIVE): ("it1", PASSIVE, 1.0), ("it1", THREAT): (0, OTHER, 1.0), ("it2", THREAT): (0, OTHER, 1.0)},
    {f"{state}{n}": f"{state}{n + 1}" if n < most else 0
     for state, most in (("threat", 3), ("you", 3), ("aim", 3), ("it", 2)) for n in range(1, most + 1)})
AIMED_INSULT = Transducer({(0, kind): (1, kind, 1.0) for kind in TARGETS} | {(1, INSULT): (1, INSULT, 1.2)})
# A negation reaches the next four words: a threat is passed on at its target, which may stand some words behind it.
NEGATED = Transducer({(s, NEGATION): (4, NEGATION, 1.0) for s in range(5)}
                     | {(s, k): (0, k, 0.4) for s in (1, 2, 3, 4) for k in (INSULT, THREAT)}, {4: 3, 3: 2, 2: 1, 1: 0})
REPORTED = Transducer({(0, REPORT): (1, REPORT, 1.0)} | {(1, k): (1, k, 0.5) for k in (INSULT, THREAT)})
GRAMMAR = compose(compose(compose(AIMED_THREAT, AIMED_INSULT), NEGATED), REPORTED)


@dataclass(frozen=True)
class Lexicon:
    """Weights of insults and threats by the bytes they begin with, four at least."""

    insults: Mapping[bytes, float]
    threats: Mapping[bytes, float] = field(default_factory=lambda: {t.encode(): THREAT_WEIGHT for t in THREATS})

    def kind(self, word: bytes) -> tuple[int, float]:
        if word in KIND_OF:
            return KIND_OF[word], 0.0
        for size in range(4, len(word) + 1):
            if word[:size] in self.insults:
                return INSULT, self.insults[word[:size]]
            if word[:size] in self.threats:
                return THREAT, THREAT_WEIGHT
        return OTHER, 0.0


GIVEN = Lexicon({word.encode(): GIVEN_WEIGHT for word in INSULTS})


def clause_score(words: list[bytes], lexicon: Lexicon) -> float:
    """The weights of what the grammar matches in a clause of lower-case words."""
    state, total = 0, 0.0
    for before, word in zip([b"", *words], words):
        kind, own = (NEGATION, 0.0) if word == b"t" and before in NEGATED_VERBS else lexicon.kind(word)
        state, written, weight = GRAMMAR.step(state, kind)
        if written in (INSULT, THREAT):
            total += weight * (own or THREAT_WEIGHT)
    return total


def score_texts(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Score of each text, 0 to 1: the chance that at least one of its clauses is toxic."""
    words = split_words(pc.utf8_lower(pc.replace_substring(texts, "\u2019", "'")), between=NOT_LETTER)
    calm = np.ones(len(texts))
    if not len(words.starts):
        return 1 - calm
    four = np.ndarray((len(words.data) - 3,), "<u4", words.data, strides=(1,))[words.starts]
    begins = np.unique([int.from_bytes(w[:4], "little") for w in [*lexicon.insults, *lexicon.threats]])
    found = begins[np.minimum(np.searchsorted(begins, four), len(begins) - 1)] == four
    word = lambda i: words.data[words.starts[i]:words.ends[i]].tobytes()
    hits = [i for i in np.flatnonzero(found).tolist() if lexicon.kind(word(i))[0] in (INSULT, THREAT)]
    if not hits:
        return 1 - calm
    breaks = np.flatnonzero(CLAUSE_END[words.data])
    clause = np.searchsorted(breaks, words.starts[hits])
    text = np.searchsorted(words.first, hits, side="right") - 1
    for of, k in sorted(set(zip(text.tolist(), clause.tolist()))):
        start = np.searchsorted(words.starts, breaks[k - 1]) if k else 0
        end = np.searchsorted(words.starts, breaks[k]) if k < len(breaks) else len(words.starts)
        inside = range(max(start, words.first[of]), min(end, words.first[of + 1]))
        calm[of] *= 1 - min(clause_score([word(i) for i in inside], lexicon), 0.99)
    return 1 - calm


def stems(texts: pa.Array) -> list[np.ndarray]:
    """Per text the distinct beginnings of its words, as numbers that hold the bytes and their count."""
    words = split_words(pc.utf8_lower(texts), between=NOT_LETTER)
    lengths = words.ends - words.starts
    eight = np.ndarray((len(words.data) - 7,), "<u8", words.data, strides=(1,))[words.starts] \
        if len(words.starts) else np.zeros(0, np.uint64)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        out.append(np.unique(np.concatenate([
            (eight[a:b][lengths[a:b] >= n] & LOW_BYTES[n]) | np.uint64(n << 56) for n in STEM_BYTES])))
    return out


def _cover(texts_of: dict[int, set], least: int) -> list[int]:
    """Stems that together mark most texts, each adding ``least`` or more that no earlier one marks."""
    chosen, missing = [], set().union(*texts_of.values()) if texts_of else set()
    order = sorted(texts_of, key=lambda s: (-len(texts_of[s]), -(s >> 56), s))
    while order:
        best, gain = None, least - 1
        for s in order:
            if len(texts_of[s]) <= gain:
                break
            more = len(texts_of[s] & missing)
            if more > gain:
                best, gain = s, more
        if best is None:
            return chosen
        chosen.append(best)
        missing -= texts_of[best]
    return chosen


def learn(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Lexicon:
    """What ``learn_from_sample`` learns from about ``sample_texts`` documents at most of either label."""
    return learn_from_sample(balanced_sample(docs.where("text is not null"), "toxic", sample_texts))


def learn_from_sample(sample: DataFrame) -> Lexicon:
    """The given insults, and beginnings of words that only toxic documents have.

    Reads ``text``, ``toxic`` (0 or 1) and ``sample_weight``. A beginning is
    learned if it tells at least one in 100 toxic documents that no other one
    tells, or occurs in one in 20 of them, and hardly any other document has it.
    Of beginnings that mark the same documents the longest is taken.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2)):
                found = stems(batch.column(2).slice(a, b - a))
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                flat = np.concatenate(found).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(a, b - a) for c in (batch.column(0), batch.column(1), batch.column(3))),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["doc_id", "toxic", "stands_for", "stems"])

    rows = stored(sample.where("text is not null")
                  .select(F.col("doc_id").cast("string"), F.col("toxic").cast("int"), "text", "sample_weight")
                  .mapInArrow(split, "doc_id string, toxic int, stands_for double, stems array<long>"), "word-beginnings")
    toxic = rows.where("toxic = 1").count()
    least = max(LEAST_TEXTS, toxic // 100)
    each = rows.select("doc_id", "toxic", "stands_for", F.explode("stems").alias("stem"))
    telling = (each.groupBy("stem").agg(F.sum("toxic").alias("there"),
                                        F.sum(F.col("toxic") * F.col("stands_for")).alias("all_there"),
                                        F.sum((1 - F.col("toxic")) * F.col("stands_for")).alias("elsewhere"))
               .where((F.col("there") >= least) & (100 * F.col("elsewhere") <= F.col("all_there"))).select("stem"))
    texts_of = defaultdict(set)
    for r in each.where("toxic = 1").join(telling, "stem").select("stem", "doc_id").toLocalIterator():
        texts_of[r.stem].add(r.doc_id)
    common = {s for s, texts in texts_of.items() if len(texts) >= max(COMMON_TEXTS, toxic // 20)}
    learned: dict[bytes, float] = {}
    for stem in sorted(common.union(_cover(texts_of, least)), key=lambda s: -(s >> 56)):
        begins, count = (stem & ((1 << 56) - 1)).to_bytes(7, "little")[:stem >> 56], len(texts_of[stem])
        longer = [weight for other, weight in learned.items() if other.startswith(begins)]
        if not longer or 1 / (1 - max(longer)) < 0.9 * count:
            learned[begins] = count / (count + 1)
    return Lexicon(dict(GIVEN.insults) | learned)


def score(docs: DataFrame, lexicon: Lexicon = GIVEN) -> DataFrame:
    """``doc_id`` and ``score`` of every document; 0.5 or more means toxic."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(score_texts(batch.column(1).slice(a, b - a), lexicon))],
                    ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, lexicon: Lexicon = GIVEN) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(at)):
                part = batch.slice(a, b - a)
                yield part.filter(pa.array(score_texts(part.column(at), lexicon) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
