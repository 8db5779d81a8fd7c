"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are interleaved,
with one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of all languages
that contain it. The prediction is the language that matches the largest fraction of a text's n-grams,
after correcting for each filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.sql import aliased_exprs, named_exprs
from lockstep.llm.arrays import (
    GOLDEN_RATIO_64,
    extract_letters,
    generate_odd_multipliers,
    counts_to_run_ids,
)
from lockstep.llm.frames import TEXT, flat_map_batches, set_aside, with_computed_columns
from lockstep.llm.saved import load_model, save_model
from lockstep.operators.skew import lookup
from lockstep.sources.workspace import staged

UNDETERMINED = "und"

# Row b holds the eight bits of the byte b.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_SCORING_SLICE_BYTES = 1 << 18
_SLOTS_PER_NGRAM = 64
_MODEL_FORMAT = "language filters, version 1"


@dataclass(frozen=True)
class FilterOptions:
    """Options for building the language Bloom filters.

    Attributes:
        orders: N-gram lengths. N-grams consist of lowercased letters and word boundaries.
        slot_bits: Log2 of the slot count per filter. The default gives at least 64 slots per n-gram of the
            language with the most n-grams, or fewer if the combined filters would exceed `max_bytes`.
        hashes: Number of hash functions, i.e. slots set per n-gram.
        rarity: An n-gram is excluded from a language if its relative frequency is below this fraction of its
            frequency in another language. This keeps foreign-language quotations and boilerplate out of the filter.
        sample_documents: Approximate maximum number of labelled training documents per language.
    """

    orders: tuple[int, ...] = (2, 3, 4, 5)
    slot_bits: int | None = None
    hashes: int = 2
    rarity: float = 0.25
    sample_documents: int = 2000
    max_bytes: int = 64 << 20

    def ngrams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and hashes of all n-grams for each order. Texts without letters have no n-grams."""
        codes, offsets = extract_letters(texts)
        text_ids = counts_to_run_ids(np.diff(offsets))
        hashes = codes + GOLDEN_RATIO_64
        for order in range(2, max(self.orders) + 1):
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + codes[order - 1 :]
            if order in self.orders:
                is_same_text = text_ids[: len(hashes)] == text_ids[order - 1 :]
                yield text_ids[order - 1 :][is_same_text], hashes[is_same_text]

    def slots(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return the slot index of each n-gram for each hash function."""
        shift = np.uint64(64 - self.slot_bits)
        return [
            (ngrams * multiplier >> shift).view(np.int64)
            for multiplier in generate_odd_multipliers(self.hashes)
        ]

    def sized_for(self, num_languages: int, max_ngrams: int) -> "FilterOptions":
        """Return a copy with `slot_bits` resolved for `num_languages` languages of up to `max_ngrams` n-grams each."""
        max_slot_bits = (
            self.max_bytes // _count_byte_planes(num_languages)
        ).bit_length() - 1
        default_slot_bits = min(
            (_SLOTS_PER_NGRAM * max_ngrams).bit_length(), max_slot_bits, 28
        )
        return replace(self, slot_bits=self.slot_bits or max(default_slot_bits, 3))

    def __post_init__(self) -> None:
        if min(self.orders) not in (2, 3):
            raise ValueError(
                "The shortest order must be 2 or 3, so that a single letter has an n-gram"
            )
        if (
            self.slot_bits not in (None, *range(3, 29))
            or min(self.hashes, self.sample_documents, self.max_bytes) < 1
        ):
            raise ValueError(
                "slot_bits must be from 3 to 28, and the other counts at least 1"
            )


class LanguageFilters:
    """Fitted Bloom filters. Bit i of ``masks[j, slot]`` corresponds to ``languages[8 * j + i]``."""

    def __init__(
        self, languages: list[str], masks: np.ndarray, options: FilterOptions
    ) -> None:
        self.languages = languages
        self.masks = masks
        self.options = options
        fill_ratios = (
            np.concatenate(
                [np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in masks]
            )
            / masks.shape[1]
        )
        self.false_positive_rates = fill_ratios**options.hashes

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageFilters":
        """Load filters written by `save`."""
        settings, arrays = load_model(spark, path, _MODEL_FORMAT)
        languages = settings.pop("languages")
        orders = tuple(settings.pop("orders"))
        return cls(languages, arrays["masks"], FilterOptions(orders, **settings))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the filters as a table for language identification on unlabelled corpora."""
        save_model(
            spark,
            path,
            _MODEL_FORMAT,
            asdict(self.options) | {"languages": self.languages},
            {"masks": self.masks},
        )

    def predict(self, texts: pa.Array) -> dict:
        """Return ``lang_pred`` and ``score`` for each text."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros(len(texts))
        for text_ids, ngrams in self.options.ngrams(texts):
            slots = self.options.slots(ngrams)
            for index, plane in enumerate(self.masks):
                match_masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
                # Build a histogram of the masks first, so each text needs only 256 popcounts regardless of length.
                mask_counts = np.bincount(
                    text_ids * 256 + match_masks, minlength=len(texts) * 256
                ).reshape(-1, 256)
                hits[:, index] += mask_counts @ _BYTE_TO_BITS
            totals += mask_counts.sum(axis=1)

        hit_rates = hits.reshape(len(texts), -1) / np.maximum(totals, 1)[:, None]
        hit_rates = (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )
        labels = np.array(self.languages or [UNDETERMINED], object)
        hit_rates = hit_rates[:, : len(labels)]
        return {
            "lang_pred": np.where(
                totals > 0, labels[hit_rates.argmax(axis=1)], UNDETERMINED
            ),
            "score": hit_rates.max(axis=1).clip(0, 1),
        }


def fit_language_filters(
    labelled_df: DataFrame, options: FilterOptions = FilterOptions()
) -> LanguageFilters:
    """Fit the filters on (text, lang) rows, skipping rows with a null or empty text or a null language.

    Every label gets a filter. Executors count the n-grams and set the bits, and only the finished filters are
    collected to the driver. Duplicate texts count once. With no valid rows, every prediction is undetermined.
    """
    valid_df = labelled_df.filter("lang IS NOT NULL AND text != ''").select(
        "text", "lang"
    )
    lang_counts = valid_df.groupBy("lang").agg(
        *aliased_exprs(texts="count(DISTINCT xxhash64(text))")
    )
    lang_counts = lang_counts.orderBy(F.desc("texts"), "lang").collect()

    # An Arrow table goes straight to the JVM. A list of rows would start more Python workers on every executor.
    lang_lookup = pa.table(
        {
            "lang": pa.array([row.lang for row in lang_counts], pa.string()),
            "number": pa.array(range(len(lang_counts)), pa.int32()),
            "rate": pa.array(
                [options.sample_documents / row.texts for row in lang_counts],
                pa.float64(),
            ),
        }
    )
    lang_lookup = labelled_df.sparkSession.createDataFrame(lang_lookup)
    sample_df = lookup(valid_df, lang_lookup, ["lang"]).filter(
        "pmod(xxhash64(text), 1L << 53) < rate * (1L << 53)"
    )
    sample_df = sample_df.select("text", "number").distinct()

    def count_ngrams(texts: pa.Array, lang_ids: pa.Array) -> dict:
        lang_ids, partial_counts = lang_ids.to_numpy(), []
        for text_ids, ngrams in options.ngrams(texts):
            for lang_id in np.unique(lang_ids):
                unique_ngrams, counts = np.unique(
                    ngrams[lang_ids[text_ids] == lang_id].view(np.int64),
                    return_counts=True,
                )
                partial_counts.append(
                    [np.full(len(unique_ngrams), lang_id), unique_ngrams, counts]
                )
        return dict(
            zip(
                ("number", "ngram", "uses"),
                np.concatenate(partial_counts, axis=1),
                strict=True,
            )
        )

    counts_df = flat_map_batches(
        sample_df, count_ngrams, "number long, ngram long, uses long", [TEXT, "number"]
    )
    counts_df = counts_df.groupBy("number", "ngram").agg(
        *aliased_exprs(uses="sum(uses)")
    )
    totals_df = counts_df.groupBy("number").agg(*aliased_exprs(total="sum(uses)"))
    meets_threshold = f"uses / total >= {options.rarity} * max(uses / total) OVER (PARTITION BY ngram)"
    ngrams_df = (
        lookup(counts_df, totals_df, ["number"])
        .withColumns(named_exprs(is_held=meets_threshold))
        .filter("is_held")
    )
    return _build_language_filters(
        staged(ngrams_df.select("number", "ngram")),
        [row.lang for row in lang_counts],
        options,
    )


def identify_languages(docs_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` for each full ``text``, and ``score``, the fraction of its n-grams matching that language.

    Texts that are null or have no letters get ``und`` with a score of 0. Ties go to the language with more
    labelled texts, then to the first in code point order. Rows, including duplicates, are scored independently
    with no shuffle.
    Output columns overwrite any with the same name, other columns are preserved, and empty input gives empty output.
    """
    return with_computed_columns(
        docs_df,
        filters.predict,
        "lang_pred string, score double",
        slice_size=_SCORING_SLICE_BYTES,
    )


def filter_by_language_score(
    docs_df: DataFrame, filters: LanguageFilters, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score`, and set ``lang`` to that prediction.

    Texts that are null or have no letters are dropped. Duplicate rows are kept, and all other columns are unchanged.
    """
    df, restore_columns = set_aside(docs_df, "text")
    identified_df = identify_languages(df, filters).filter(
        f"lang_pred != '{UNDETERMINED}' AND score >= {min_score}"
    )
    return restore_columns(identified_df, lang="lang_pred")


def _count_byte_planes(num_languages: int) -> int:
    """Return the number of bytes per slot needed to store one bit per language."""
    return max(1, (num_languages + 7) // 8)


def _build_language_filters(
    ngrams_df: DataFrame, languages: list[str], options: FilterOptions
) -> LanguageFilters:
    """Build the Bloom filters, inserting each ``ngram`` for the language at index ``number``."""
    max_ngrams = (
        ngrams_df.groupBy("number")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
    options = options.sized_for(len(languages), max_ngrams)

    def compute_bit_positions(ngrams: pa.Array, lang_ids: pa.Array) -> dict:
        lang_ids = np.repeat(lang_ids.to_numpy(), ngrams.value_lengths().to_numpy())
        slots = np.array(options.slots(ngrams.flatten().to_numpy().view(np.uint64)))
        return {
            "bit": (
                (((lang_ids // 8) << options.slot_bits) + slots) * 8 + lang_ids % 8
            ).ravel()
        }

    bits_df = flat_map_batches(
        ngrams_df, compute_bit_positions, "bit long", ["array(ngram)", "number"]
    )
    bitset_words = (
        bits_df.groupBy(*aliased_exprs(place="bit >> 6"))
        .agg(*aliased_exprs(word="bit_or(1L << int(bit & 63))"))
        .toArrow()
    )
    masks = np.zeros(
        (_count_byte_planes(len(languages)), 1 << options.slot_bits), np.uint8
    )
    masks.ravel().view("<i8")[bitset_words["place"].to_numpy()] = bitset_words[
        "word"
    ].to_numpy()
    return LanguageFilters(languages, masks, options)
