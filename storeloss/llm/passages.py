"""Passage splitting and feature extraction based on word class frequencies."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storeloss.llm import arrays

_NUM_LENGTH_CLASSES = 16
_NUM_CASE_CLASSES = 4
_NUM_CHARACTER_CLASSES = 35
_NUM_REPETITION_CLASSES = 4
_NUM_WORD_HASH_BUCKETS = 128

# A word has one class per group: length, case, first and last character, hash, and repetition.
_FEATURE_GROUP_SIZES = (
    _NUM_LENGTH_CLASSES,
    _NUM_CASE_CLASSES,
    _NUM_CHARACTER_CLASSES,
    _NUM_CHARACTER_CLASSES,
    _NUM_WORD_HASH_BUCKETS,
    _NUM_REPETITION_CLASSES,
)
NUM_FEATURES = sum(_FEATURE_GROUP_SIZES)


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of ``NUM_FEATURES`` values per passage, and the passage count of each text.

    Each text is split evenly into the fewest passages of at most ``passage_words`` words. A feature
    is the square root of the fraction of a passage's words in one class. No feature is
    language-specific.
    """
    words = arrays.Words.of(texts)
    passage_counts = -(-words.counts // passage_words)
    text_ids = arrays.counts_to_run_ids(words.counts)
    passage_ids = (
        arrays.concat_ranges(0, words.counts)
        * passage_counts[text_ids]
        // words.counts[text_ids]
    )
    passage_ids += arrays.counts_to_offsets(passage_counts)[text_ids]

    word_classes = [
        class_ids[words.codes] for class_ids in _classify_words(words.vocabulary)
    ]
    word_classes.append(_classify_repetitions(words.codes, passage_ids))
    num_passages = passage_counts.sum()
    histograms = [
        np.bincount(
            passage_ids * num_classes + class_ids, minlength=num_passages * num_classes
        ).reshape(num_passages, num_classes)
        for class_ids, num_classes in zip(
            word_classes, _FEATURE_GROUP_SIZES, strict=True
        )
    ]
    frequencies = np.concatenate(histograms, axis=1, dtype=np.float32)
    frequencies /= histograms[-1].sum(axis=1, keepdims=True, dtype=np.float32)
    return np.sqrt(frequencies), passage_counts


def _classify_words(words: pa.Array) -> list[np.ndarray]:
    word_bytes, offsets = arrays.flatten_bytes(words)
    character_classes = _CHARACTER_CLASS_TABLE[np.append(word_bytes, np.uint8(0))]
    case_predicates = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    return [
        np.minimum(pc.utf8_length(words).to_numpy(), _NUM_LENGTH_CLASSES - 1),
        np.select(
            [
                predicate(words).to_numpy(zero_copy_only=False)
                for predicate in case_predicates
            ],
            [1, 2, 3],
        ),
        character_classes[offsets[:-1]],
        character_classes[offsets[1:] - 1],
        (arrays.hash_strings(pc.utf8_lower(words)) % _NUM_WORD_HASH_BUCKETS).astype(
            np.int32
        ),
    ]


def _classify_repetitions(
    word_codes: np.ndarray, passage_ids: np.ndarray
) -> np.ndarray:
    """Return each word's repetition class within its passage.

    0: first occurrence; 1: repeat; 2: repeat that follows another repeat; 3: same as previous word.
    """
    sorted_keys = np.sort(
        word_codes.astype(np.int64) << 32 | np.arange(len(word_codes))
    )
    positions = sorted_keys & 0xFFFFFFFF
    classes = np.zeros(len(word_codes), np.int32)
    classes[positions] = ~arrays.run_start_mask(
        sorted_keys >> 32, passage_ids[positions]
    )
    classes[1:] *= 1 + classes[:-1]
    return np.where(arrays.run_start_mask(word_codes, passage_ids), classes, 3)


def _build_character_class_table() -> np.ndarray:
    """Map bytes to classes: letters, digits, control characters, and one class per ASCII symbol."""
    classes = np.zeros(256, np.int32)
    classes[: ord("!")] = classes[0x7F] = 1
    classes[ord("0") : ord("9") + 1] = 2
    symbol_codes = [code for code in range(ord("!"), 0x7F) if not chr(code).isalnum()]
    classes[symbol_codes] = 3 + np.arange(len(symbol_codes))
    return classes


_CHARACTER_CLASS_TABLE = _build_character_class_table()
