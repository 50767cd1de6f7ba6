"""Language identification by a linear-chain conditional random field.

Every word gets a score for each language from its character n-grams, its affixes
(n-grams at the word's ends) and a lexicon of frequent words; learned transitions
say how likely a text is to switch. Forward-backward turns both into each word's
language probabilities, so text that switches languages is labelled word by word.
A document's language is the one with most of its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varejo.llm.chunk_memory import ChunkMemory
from varejo.llm.common import by_bytes

WORD = re.compile(r"[^\W\d_]+")
#: Signs that count as word characters but are neither letters nor digits, such as ½ and Ⅷ.
NUMERALS = "".join(c for c in map(chr, range(0x20000)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
LETTERS = re.compile(rf"[^\W\d_{NUMERALS}]+")
GRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 17
MIN_LEXICON_COUNT = 5
TRAIN_DOCS = 1000
TRAIN_CHARS = 1500
SEQUENCE_WORDS = 100
ROUNDS = 25
BATCH_BYTES = 6 << 20
#: What a remembered word's scores take.
SCORES_BYTES = 500
#: A text in which no language reaches this share of the words has none.
MIN_SHARE = 0.3
NO_LANGUAGE = "und"
START, END = "\x02", "\x03"


def words_of(text: str) -> list[str]:
    """The runs of letters. Looking for numerals is slow, and few texts have any."""
    found = WORD.findall(text)
    return found if all(map(str.isalpha, found)) else LETTERS.findall(text)


def gram_features(words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each n the bucket of the n-gram at every character (BUCKETS where it would
    leave its word), the words' starts and a hash of each whole word."""
    codes = np.frombuffer("".join(f"{START}{w}{END}" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(codes))
    grams, mixed = [], np.full(len(codes), 1469598103934665603, np.uint64)
    for n in GRAMS:
        mixed = (mixed[:len(codes) - n + 1] ^ codes[n - 1:]) * np.uint64(1099511628211)
        buckets = np.full(len(codes), BUCKETS, np.int64)
        found = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 17)
        buckets[:len(found)] = np.where(left[:len(found)] >= n, found, BUCKETS)
        grams.append(buckets)
    powers = np.cumprod(np.full(int(sizes.max(initial=1)), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    marks = np.add.reduceat(codes * powers[place], starts) if len(codes) else np.zeros(0, np.uint64)
    return grams, starts, marks


@dataclass
class LanguageModel:
    """Learned weights: rows of ``grams`` are buckets, rows of ``known`` the lexicon's words."""

    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    known: np.ndarray
    transitions: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Each word's log scores by language."""
        grams, starts, marks = gram_features(words)
        scores = sum(np.add.reduceat(self.grams[buckets], starts) for buckets in grams)
        if len(self.lexicon):
            at = np.minimum(np.searchsorted(self.lexicon, marks), len(self.lexicon) - 1)
            scores += self.known[at] * (self.lexicon[at] == marks)[:, None]
        return scores


def word_probabilities(scores: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward over many sequences at once: each word's probability of each label.

    ``scores`` holds the words of all sequences in a row and ``sizes`` their lengths.
    The longest sequences come first in ``order``, so those that still have a word at
    a step are always the leading ones.
    """
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(1, int(sizes.max(initial=0)) + 2))
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions)
    forward, state = np.empty_like(emit), None
    for t in range(len(active) - 1):
        at = starts[:active[t]] + t
        state = emit[at] if t == 0 else (state[:active[t]] @ step) * emit[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    state = np.ones((len(sizes), scores.shape[1]), emit.dtype)
    for t in range(len(active) - 3, -1, -1):  # a sequence's last word has nothing after it
        going_on = active[t + 1]
        at = starts[:going_on] + t
        back = (state[:going_on] * emit[at + 1]) @ step.T
        state[:going_on] = back / back.sum(axis=1, keepdims=True)
        forward[at] *= state[:going_on]
    return forward / forward.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], rounds: int = ROUNDS, seed: int = 7) -> LanguageModel:
    """Fit the field to single-language texts, cut into spans that are strung together
    into sequences which switch language, all languages about equally often."""
    labels = sorted(set(languages))
    random = np.random.default_rng(seed)
    spans: dict[str, list[list[str]]] = {label: [] for label in labels}
    for text, language in zip(texts, languages, strict=True):
        words = [w.lower() for w in words_of(text)]
        while words:
            n = int(random.integers(5, 60))
            spans[language].append(words[:n])
            words = words[n:]
    most = max(map(len, spans.values()), default=0)
    if not most:
        return LanguageModel(labels, np.zeros((BUCKETS + 1, len(labels))), np.zeros(0, np.uint64),
                             np.zeros((0, len(labels))), np.zeros((len(labels), len(labels))))
    strung = [(k, span) for k, label in enumerate(labels) if spans[label]
              for span in (spans[label] * 4)[:max(most // 2, len(spans[label]))]]
    random.shuffle(strung)
    counts = Counter(word for _, span in strung for word in span)
    vocabulary = list(counts)
    index = {word: i for i, word in enumerate(vocabulary)}
    words = np.array([index[w] for _, span in strung for w in span])
    truth = np.repeat([k for k, _ in strung], [len(span) for _, span in strung])
    sizes = np.diff(np.append(np.arange(0, len(words), SEQUENCE_WORDS), len(words)))
    inner = np.ones(len(words), bool)
    inner[np.cumsum(sizes) - 1] = False
    inner = np.flatnonzero(inner)  # words with a next one

    grams, starts, marks = gram_features(vocabulary)
    frequent = np.array([counts[w] >= MIN_LEXICON_COUNT for w in vocabulary])
    model = LanguageModel(labels, np.zeros((BUCKETS + 1, len(labels))), np.unique(marks[frequent]),
                          np.zeros((0, len(labels))), np.zeros((len(labels), len(labels))))
    model.known = np.zeros((len(model.lexicon), len(labels)))
    in_lexicon = np.flatnonzero(np.isin(marks, model.lexicon))
    entry = np.searchsorted(model.lexicon, marks[in_lexicon])
    of_word = np.repeat(np.arange(len(vocabulary)), np.diff(np.append(starts, len(grams[0]))))
    observed = np.zeros_like(model.transitions)
    np.add.at(observed, (truth[inner], truth[inner + 1]), 1)
    # AdaGrad on the average log likelihood with a small pull towards zero.
    weights = [model.grams, model.known, model.transitions]
    squares = [np.full_like(w, 1e-8) for w in weights]
    for _ in range(rounds):
        emissions = model.word_scores(vocabulary)[words]
        found = word_probabilities(emissions, sizes, model.transitions)
        error = -found
        error[np.arange(len(words)), truth] += 1
        by_word = np.stack([np.bincount(words, error[:, k], len(vocabulary)) for k in range(len(labels))], axis=1)
        gram_slope = sum(np.stack([np.bincount(b, by_word[of_word, k], BUCKETS + 1) for k in range(len(labels))], axis=1)
                         for b in grams)
        gram_slope[BUCKETS] = 0
        known_slope = np.zeros_like(model.known)
        np.add.at(known_slope, entry, by_word[in_lexicon])
        # Expected transitions from neighbouring words' probabilities under the model.
        pair = np.exp(model.transitions)
        joint = np.zeros_like(pair)
        for some in np.array_split(inner, max(1, len(inner) // 100_000)):
            both = found[some][:, :, None] * pair * found[some + 1][:, None, :]
            joint += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        slopes = [gram_slope, known_slope, observed - joint]
        for weight, slope, square in zip(weights, slopes, squares, strict=True):
            slope = slope / len(words) - 1e-7 * weight
            square += slope**2
            weight += 0.3 * slope / np.sqrt(square)
    model.grams[BUCKETS] = 0
    model.grams, model.known = model.grams.astype(np.float32), model.known.astype(np.float32)
    return model


def fit_language_model(docs: DataFrame, train_docs: int = TRAIN_DOCS, train_chars: int = TRAIN_CHARS,
                       id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from at most ``train_docs`` labelled rows and at most ``train_chars``
    characters of each.

    Rows are drawn by a hash, in turns from every language, so that a rare one has as
    many as the others or all it has.
    """
    rows = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.col(id_col).cast("string").alias("id"), F.substring(text_col, 1, train_chars).alias("text"),
                    F.col(lang_col).alias("lang"))
            .select(F.xxhash64("id", "text", F.lit("language")).alias("draw"), "text", "lang"))
    # Only about twice the rows that a language can need are sorted, however many it has.
    totals = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    few = (rows.join(F.broadcast(totals), "lang")
           .where((F.col("draw") / 2.0**64 + 0.5) * F.col("n") < 2 * train_docs + 50))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = few.withColumn("turn", turn).orderBy("turn", "draw", "text").limit(train_docs).collect()
    return train([row["text"] for row in sample], [row["lang"] for row in sample])


def labelled(texts: list[str | None], model: LanguageModel, memory: ChunkMemory) -> tuple[list[str], list[float]]:
    """Each text's language and that language's share of its words."""
    words = [words_of(text.lower()) if text and model.languages else [] for text in texts]
    shares = document_shares(words, model, memory)
    best = shares.argmax(axis=1)
    return ([model.languages[k] if w else NO_LANGUAGE for k, w in zip(best, words, strict=True)],
            [float(share[k]) if w else 0.0 for share, k, w in zip(shares, best, words, strict=True)])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (the language's share of the words, 0 to 1) of every row.

    The whole text is labelled. A null text, or one without a letter, is ``und``
    with score 0, as is every text when the model has learned no language.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few MB, whatever the data's size

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_memory(shared.value)
        for whole in batches:
            for batch in by_bytes(whole, "text", BATCH_BYTES):
                languages, scores = labelled(batch.column("text").to_pylist(), shared.value, memory)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()),
                                                  pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, min_share: float = MIN_SHARE,
                    text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a language with at least ``min_share`` of its words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_memory(shared.value)
        for whole in batches:
            for batch in by_bytes(whole, text_col, BATCH_BYTES):
                languages, scores = labelled(batch.column(text_col).to_pylist(), shared.value, memory)
                stays = [language != NO_LANGUAGE and score >= min_share
                         for language, score in zip(languages, scores, strict=True)]
                yield batch.filter(pa.array(stays, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def word_memory(model: LanguageModel) -> ChunkMemory:
    return ChunkMemory(lambda words: list(model.word_scores(words)), entry_bytes=SCORES_BYTES)


def document_shares(words: list[list[str]], model: LanguageModel, memory: ChunkMemory) -> np.ndarray:
    """Each document's expected share of words in each language."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    shares = np.zeros((len(words), max(1, len(model.languages))))
    full = np.flatnonzero(sizes)
    if len(full):
        score = memory.look_up(words)
        scores = np.array([score(w) for text in words for w in text])
        found = word_probabilities(scores, sizes[full], model.transitions.astype(scores.dtype))
        starts = np.cumsum(sizes[full]) - sizes[full]
        shares[full] = np.add.reduceat(found, starts) / sizes[full][:, None]
    return shares


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
