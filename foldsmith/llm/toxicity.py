"""Toxicity scoring with a subsequence-kernel support vector machine (SVM) and Nyström landmarks.

Scores are max-pooled from words to sentences and from sentences to texts, so a toxic word is detected regardless
of text length. The SVM is trained on labelled sentences, each represented by its highest-scoring word
(multiple-instance learning, Andrews et al., 2002).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, octet_length, xxhash64

from foldsmith.functions.sql import quoted
from foldsmith.llm.calibration import fit_sigmoid, sigmoid
from foldsmith.llm.memory import release_unused_memory
from foldsmith.llm.ragged import segment_ids, runs
from foldsmith.llm.spellings import WordIndex
from foldsmith.llm.string_kernel import KernelMachine, Landmarks, SubsequenceKernel
from foldsmith.llm.tables import select_unique_by_id
from foldsmith.llm.texts import map_texts, iter_text_slices, text_sql
from foldsmith.operators.joins import union_all
from foldsmith.sources.scratch import ScratchScope, materialise
from foldsmith.sources.tables import create_literal_table

_SENTENCE_END = r"[.!?]\s+|\n"
_READ_BATCH_BYTES = 1 << 19

# Every n-th clean text is held out of training, so that calibration includes words the SVM has not seen.
_CALIBRATION_STRIDE = 5

# Assumed fraction of incorrect labels.
_LABEL_NOISE_RATE = 0.05

_MINING_ROUNDS = 3
_NEGATIVES_PER_ROUND = 1_000

# A toxic word's misspellings together weigh as much as the word in training, and this fraction of it in calibration.
_MISSPELLINGS_PER_WORD = 12
_MISSPELLING_FRACTION = 0.2


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters for the toxicity model.

    At most ``sample_rows`` texts and ``sample_bytes`` bytes are randomly sampled per label, without truncating any
    text, and at most ``insults`` toxic words are learned from them. The kernel is approximated with ``landmarks``
    words, and ``cost`` is the SVM's C parameter, which trades training errors against margin width.
    """

    sample_rows: int = 5_000
    sample_bytes: int = 8 << 20
    insults: int = 1_000
    landmarks: int = 512
    cost: float = 30.0
    kernel: SubsequenceKernel = SubsequenceKernel()
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM with sigmoid calibration. If ``machine`` is ``None``, every text gets the same score."""

    machine: KernelMachine | None
    slope: float
    offset: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        margins = np.zeros(len(texts))
        if self.machine:
            word_index = WordIndex.of(texts)
            margins = word_index.highest(
                self.machine.margins(word_index.words), min(self.machine.bias, -1)
            )
        return pa.array(sigmoid(self.slope * margins + self.offset))


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed only from the row's full text.

    Null texts and texts without letters get the lowest score. Rows are scored independently, without a shuffle:
    identical texts get identical scores, duplicate rows are preserved and empty input gives an empty result.
    """
    return docs_df.withColumn("score", map_texts(text_column, model.scores, "double"))


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on a bounded sample of the texts (sentences or whole documents) labelled 1 or 0 in ``labels_df``.

    Null labels, other label values and labels without a matching text are ignored. If either class is missing, the
    model predicts the smoothed fraction of toxic texts for every input. Duplicate ids are resolved by keeping the
    greatest row.
    """
    texts = select_unique_by_id(docs_df, id_column, text=text_sql(text_column))
    labelled_df = select_unique_by_id(
        labels_df, id_column, label=f"int({quoted(label_column)})"
    ).join(texts.select("id"), "id", "semi")
    labelled_df = labelled_df.withColumn("draw", xxhash64("id", lit(config.seed)))
    with ScratchScope():
        sampled_labels_df = union_all(
            labelled_df.where(f"label = {label}")
            .orderBy("draw", "id")
            .limit(config.sample_rows)
            for label in (0, 1)
        )
        sample_df = materialise(
            texts.join(broadcast(materialise(sampled_labels_df)), "id").withColumn(
                "bytes", octet_length("text")
            )
        )
        remaining_bytes = [config.sample_bytes] * 2
        selected_ids = []
        for _, doc_id, label, size in sorted(
            sample_df.select("draw", "id", "label", "bytes").collect()
        ):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_ids.append((doc_id,))
        table = sample_df.join(
            broadcast(
                create_literal_table(docs_df.sparkSession, selected_ids, "id bigint")
            ),
            "id",
        ).toArrow()
    table = table.sort_by([("draw", "ascending"), ("id", "ascending")]).combine_chunks()
    texts = table["text"].chunk(0) if len(table) else pa.array([], pa.string())
    model = fit_toxicity(texts, table["label"].to_numpy() == 1, config)
    release_unused_memory()
    return model


def fit_toxicity(
    texts: pa.Array, is_toxic: np.ndarray, config: ToxicityTrainingConfig
) -> ToxicityModel:
    """Train and calibrate a model on an in-memory sample."""
    constant_model = ToxicityModel(
        None, 0.0, float(np.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 1)))
    )
    if is_toxic.all() or not is_toxic.any():
        return constant_model
    vocab, text_by_sentence, sentence_ids, word_ids = _tokenize_sentences(texts)
    release_unused_memory()
    is_held_out = ~is_toxic & (np.cumsum(~is_toxic) % _CALIBRATION_STRIDE == 0)
    is_train = ~is_held_out[text_by_sentence][sentence_ids]
    is_clean = ~(is_held_out | is_toxic)[text_by_sentence][sentence_ids]
    toxic_word_ids = _find_toxic_words(
        text_by_sentence[sentence_ids[is_train]],
        word_ids[is_train],
        is_toxic,
        len(vocab),
    )[: config.insults]
    if not len(toxic_word_ids) or not is_clean.any():
        return constant_model
    rng = np.random.default_rng(config.seed)
    svm, margins = _train_kernel_machine(
        vocab, toxic_word_ids, sentence_ids[is_clean], word_ids[is_clean], config, rng
    )

    text_margins = np.full(len(texts), min(svm.bias, -1.0))
    starts, _ = runs(sentence_ids)
    np.maximum.at(
        text_margins,
        text_by_sentence[sentence_ids[starts]],
        np.maximum.reduceat(margins[word_ids], starts),
    )
    calibration_mask = is_toxic | is_held_out | ~is_held_out.any()
    weights = np.where(is_held_out, _CALIBRATION_STRIDE, 1)
    misspelling_margins = svm.margins(
        _generate_misspellings(vocab.take(toxic_word_ids).to_pylist(), rng)
    )
    sigmoid_params = fit_sigmoid(
        np.append(text_margins[calibration_mask], misspelling_margins),
        np.append(is_toxic[calibration_mask], np.ones(len(misspelling_margins), bool)),
        np.append(
            weights[calibration_mask],
            np.full(
                len(misspelling_margins),
                _MISSPELLING_FRACTION * is_toxic.sum() / len(misspelling_margins),
            ),
        ),
    )
    return ToxicityModel(svm, *sigmoid_params)


def _tokenize_sentences(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, the text id of each sentence, and the sentence id and word id of each token."""
    word_to_id, parts, n_sentences = {}, [], 0
    for batch_slice in iter_text_slices(texts, _READ_BATCH_BYTES):
        sentences = pc.split_pattern_regex(texts[batch_slice], _SENTENCE_END)
        text_by_sentence, word_index = batch_slice.start + segment_ids(
            sentences.value_lengths().to_numpy()
        ), WordIndex.of(sentences.flatten())
        global_ids = np.array(
            [
                word_to_id.setdefault(word, len(word_to_id))
                for word in word_index.words.to_pylist()
            ],
            np.int32,
        )
        sentence_ids, word_ids = word_index.occurrences()
        parts.append(
            (
                text_by_sentence.astype(np.int32),
                (n_sentences + sentence_ids).astype(np.int32),
                global_ids[word_ids],
            )
        )
        n_sentences += len(text_by_sentence)
    return pa.array(list(word_to_id), pa.large_string()), *map(
        np.concatenate, zip(*parts)
    )


def _find_toxic_words(
    text_ids: np.ndarray, word_ids: np.ndarray, is_toxic: np.ndarray, n_words: int
) -> np.ndarray:
    """Return the ids of the words that identify the toxic sentences within toxic texts, most frequent first.

    Each word has an independent probability of making a text toxic (a noisy-OR model, fitted by expectation
    maximisation), so a harmless word that only co-occurs with toxic words is explained away. A toxic word can be
    explained away too, so a word is also kept if it appears in toxic texts with more distinct explanations than
    expected by chance. Duplicate texts share one explanation.
    """
    text_ids, word_ids = _distinct_pairs(text_ids, word_ids, n_words)
    doc_freq = np.bincount(word_ids, minlength=n_words)
    clean_doc_freq = np.bincount(word_ids, ~is_toxic[text_ids], n_words)
    toxic_rate = (is_toxic[text_ids].sum() + 1) / (len(text_ids) + 2)
    text_ids, word_ids = text_ids[is_toxic[text_ids]], word_ids[is_toxic[text_ids]]
    word_probs = np.full(n_words, 1e-3)
    for _ in range(20):
        text_probs = 1 - (1 - _LABEL_NOISE_RATE) * np.exp(
            np.bincount(text_ids, np.log1p(-word_probs)[word_ids])
        )
        word_probs = np.bincount(
            word_ids, word_probs[word_ids] / text_probs[text_ids], n_words
        ) / (doc_freq + 1)
    is_toxic_word = word_probs > 0.3 * word_probs.max(initial=0)

    explanation_ids = np.unique(
        np.bincount(text_ids, np.sqrt(word_ids + 0.5) * is_toxic_word[word_ids]),
        return_inverse=True,
    )[1]
    explanation_counts = np.bincount(
        _distinct_pairs(explanation_ids[text_ids], word_ids, n_words)[1],
        minlength=n_words,
    )
    evidence = clean_doc_freq * np.log(_LABEL_NOISE_RATE) - explanation_counts * np.log(
        toxic_rate
    )
    toxic_word_ids = np.flatnonzero(is_toxic_word | (evidence > np.log1p(20 * n_words)))
    return toxic_word_ids[np.argsort(-doc_freq[toxic_word_ids], kind="stable")]


def _distinct_pairs(
    group_ids: np.ndarray, word_ids: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = group_ids * np.int64(n_words)
    pairs += word_ids
    pairs.sort()
    is_first = np.ones(len(pairs), bool)
    is_first[1:] = pairs[1:] != pairs[:-1]
    pairs = pairs[is_first]
    return (pairs // n_words).astype(np.int32), (pairs % n_words).astype(np.int32)


def _train_kernel_machine(
    vocab: pa.Array,
    toxic_word_ids: np.ndarray,
    clean_sentence_ids: np.ndarray,
    clean_word_ids: np.ndarray,
    config: ToxicityTrainingConfig,
    rng: np.random.Generator,
) -> tuple[KernelMachine, np.ndarray]:
    """Train the SVM with hard negative mining, and return it with the margin of every word.

    After each fit, the highest-scoring words of clean sentences that violate the margin are added as negatives.
    The landmarks are toxic words and the clean words most similar to them.
    """
    starts, lengths = runs(clean_sentence_ids)
    clean_counts = np.bincount(clean_word_ids, minlength=len(vocab))
    clean_counts[toxic_word_ids] = 0
    misspellings = _generate_misspellings(vocab.take(toxic_word_ids).to_pylist(), rng)
    misspellings = misspellings.filter(
        pc.invert(pc.is_in(misspellings, vocab.filter(clean_counts > 0)))
    )
    positives = pa.concat_arrays([vocab.take(toxic_word_ids), misspellings])
    positive_costs = np.repeat(
        [1, 1 / _MISSPELLINGS_PER_WORD], [len(toxic_word_ids), len(misspellings)]
    )

    negatives = np.argsort(-clean_counts, kind="stable")[
        : min(np.count_nonzero(clean_counts), _NEGATIVES_PER_ROUND)
    ]
    for _ in range(_MINING_ROUNDS):
        release_unused_memory()
        landmark_ids = np.append(
            toxic_word_ids[: (config.landmarks + 1) // 2], negatives
        )[: config.landmarks]
        svm = Landmarks(config.kernel, vocab.take(landmark_ids)).fit(
            pa.concat_arrays([positives, vocab.take(negatives)]),
            np.repeat([1.0, -1.0], [len(positives), len(negatives)]),
            config.cost
            * np.append(positive_costs, np.log2(1 + clean_counts[negatives])),
        )
        margins = svm.margins(vocab)
        top_word_ids = clean_word_ids[
            margins[clean_word_ids]
            == np.repeat(np.maximum.reduceat(margins[clean_word_ids], starts), lengths)
        ]
        hard_negatives = np.setdiff1d(
            top_word_ids[margins[top_word_ids] > -1],
            np.append(negatives, toxic_word_ids),
        )
        hard_negatives = hard_negatives[
            np.argsort(-margins[hard_negatives], kind="stable")[:_NEGATIVES_PER_ROUND]
        ]
        negatives = np.append(negatives, hard_negatives)
        negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
    return svm, margins


def _generate_misspellings(words: list[str], rng: np.random.Generator) -> pa.Array:
    """Augment each word by inserting, doubling or deleting a letter, to make the model robust to misspellings."""
    alphabet = sorted(set("".join(words)))
    misspellings = []
    for word in words:
        for i, pos in enumerate(
            rng.integers(1, max(len(word) - 1, 2), _MISSPELLINGS_PER_WORD)
        ):
            replacement = (
                rng.choice(alphabet) + word[pos : pos + 1],
                2 * word[pos : pos + 1],
                "",
            )[i % 3]
            misspellings.append(word[:pos] + replacement + word[pos + 1 :])
    return pa.array(misspellings, pa.large_string())
