"""Compression-based language identification: text compresses best with a dictionary built from the same language."""

import json
import string
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.errors import InputError
from triplint.llm.corpus import read_documents
from triplint.llm.tasks import ship_package

UNDETERMINED = "und"

# Limits on the training sample, which also bound the size of the dictionaries broadcast to every executor.
DOCUMENTS_PER_LANGUAGE = 256
CHARS_PER_DOCUMENT = 512
MAX_LANGUAGES = 256
_OVERSAMPLE_FACTOR = 4

# A prediction is rejected unless its compressed size is smaller than the runner-up's by at least this fraction.
MIN_MARGIN = 0.01

# Bytes saved by one coincidental match. Only savings beyond this count toward the margin.
_NOISE_BYTES = 2

# A long text would soon act as its own dictionary, so it is compressed in segments and their sizes are summed.
_SEGMENT_BYTES = 2048

# Zstandard stores very short inputs uncompressed, regardless of the dictionary. Padding forces it to compress them.
_PADDING = bytes(64)

_NON_LETTERS = (string.punctuation + string.digits).encode()
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_PREDICTION_TYPE = pa.struct([("lang", pa.string()), ("score", pa.float64())])


def _normalise_text(text: str) -> bytes:
    """Normalise case and whitespace and drop digits and ASCII punctuation, which add little and break up matches."""
    return text.lower().encode().translate(_WHITESPACE_TO_SPACE, _NON_LETTERS)


def fit_dictionaries(
    labelled_docs: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    chars_per_document: int = CHARS_PER_DOCUMENT,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang``, using excerpts from the middle of sampled texts.

    Each row gets a sampling key from the hash of its id and text, and the lowest keys per language are selected. Rows
    are pre-filtered with a threshold derived from the language's row count, so only a small multiple of the sample is
    shuffled, regardless of corpus size or duplicate and null ids. Rows with a null language or no letter in their
    excerpt are skipped, and excerpts are deduplicated. More than ``max_languages`` labels raises ``InputError``.
    """
    lang_counts = dict(
        labelled_docs.where("lang IS NOT NULL")
        .groupBy("lang")
        .count()
        .take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise InputError(f"The column lang has more than {max_languages} values")
    lang_count = F.from_json(F.lit(json.dumps(lang_counts)), "map<string, bigint>")[
        F.col("lang")
    ]
    sample_key = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    excerpt_start = F.greatest(
        F.lit(1), F.floor((F.length("text") - chars_per_document) / 2).cast("int")
    )
    candidates = (
        labelled_docs.where(
            sample_key * lang_count <= _OVERSAMPLE_FACTOR * documents_per_language
        )
        .groupBy(
            "lang",
            F.substr("text", excerpt_start, F.lit(chars_per_document)).alias("excerpt"),
        )
        .agg(F.min(sample_key).alias("ticket"))
        .where(F.col("excerpt").rlike(r"\p{L}"))
    )
    selected = F.slice(
        F.sort_array(F.collect_list(F.struct("ticket", "excerpt"))).excerpt,
        1,
        documents_per_language,
    )
    samples = candidates.groupBy("lang").agg(selected).collect()
    return {
        lang: _normalise_text(" ".join(excerpts)) for lang, excerpts in sorted(samples)
    }


class LanguageClassifier:
    """Classify text using one compressor per language."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the language that best compresses the whole text, and its relative margin over the runner-up."""
        if not self.compressors or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        data = _normalise_text(f" {text} ")
        segments = [
            data[start : start + _SEGMENT_BYTES] + _PADDING
            for start in range(0, len(data), _SEGMENT_BYTES)
        ]
        (best_size, lang), *others = sorted(
            (sum(map(len, map(compressor.compress, segments))), lang)
            for lang, compressor in self.compressors.items()
        )
        return lang, (
            max(1 - (best_size + _NOISE_BYTES) / others[0][0], 0.0) if others else 1.0
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a minimal frame header, tuned for short matches to capture a language's syllables."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=max(len(content) + _SEGMENT_BYTES, 1 << 16).bit_length(),
        hash_log=17,
        chain_log=17,
        search_log=3,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _build_prediction_column(
    spark: SparkSession, dictionaries: Mapping[str, bytes]
) -> Column:
    ship_package(spark)
    broadcast_dictionaries = spark.sparkContext.broadcast(dict(dictionaries))

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = LanguageClassifier(broadcast_dictionaries.value)
        for texts in batches:
            yield pa.array(
                [classifier.predict(text.as_py()) for text in texts], _PREDICTION_TYPE
            )

    return predict_language("text")


def _is_rejected(prediction: Column, min_margin: float) -> Column:
    return (prediction.score < min_margin) | (prediction.lang == UNDETERMINED)


def with_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` (the margin, 0 to 1) and ``rejected``, based only on each row's text.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if there are no dictionaries. Ties
    are broken alphabetically, with score 0. All these cases are rejected. With only one language, the score is 1.
    """
    prediction = _build_prediction_column(docs.sparkSession, dictionaries)
    rejected = _is_rejected(prediction, min_margin)
    return docs.withColumns(
        {"lang_pred": prediction.lang, "score": prediction.score, "rejected": rejected}
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``with_language`` would reject, leaving the rest unchanged."""
    return docs.where(
        ~_is_rejected(
            _build_prediction_column(docs.sparkSession, dictionaries), min_margin
        )
    )


def language_identification(spark: SparkSession, location: str) -> DataFrame:
    """Predict the language of every document after training on an 80% split. ``held_out`` marks the other 20%."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )
    docs = read_documents(spark, location).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    return with_language(docs, fit_dictionaries(docs.where("NOT held_out"))).drop(
        "text", "lang"
    )
