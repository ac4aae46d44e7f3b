"""Compression-based language identification: predicts the language whose dictionary compresses a text best."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    length,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from examlake.llm.documents import text_or_empty
from examlake.operators.joins import join_lookup
from examlake.shipping import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# With larger blocks, the compressor would match the text against itself instead of the dictionary.
_BLOCK_BYTES = 2048
# Incompressible blocks are stored raw regardless of the dictionary. Padding makes every block compressible.
_PADDING = b" " * 24
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_PREDICTION_TYPE = pa.struct({"best_lang": pa.string(), "margin": pa.float64()})


def build_dictionaries(
    docs: DataFrame, rows_per_language: int = 1000, dictionary_bytes: int = 64 * 1024
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from the words with the highest document frequency.

    Languages are returned most frequent first. Up to ``rows_per_language`` documents per language are sampled
    by id hash and deduplicated by id. Rows with a null language and texts without words contribute nothing.
    """
    labelled = docs.select("doc_id", col("lang").cast("string"), "text").dropna(
        subset=["lang"]
    )
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, too many to be languages."
        )
    sample_window = Window.partitionBy("lang").orderBy(xxhash64("doc_id"), "doc_id")
    ranked_ids = (
        labelled.select("lang", "doc_id")
        .distinct()
        .withColumn("rank", row_number().over(sample_window))
    )
    sampled_ids = ranked_ids.where(col("rank") <= rows_per_language).drop("rank")

    @arrow_udf("array<binary>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            (list(set(_words(text.as_py()))) for text in texts), pa.list_(pa.binary())
        )

    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    vocabularies = (
        join_lookup(labelled, sampled_ids, ["lang", "doc_id"], "left_semi")
        .groupBy("lang", "doc_id")
        .agg(F.max(text_or_empty()).alias("text"))
        .select("lang", explode(distinct_words("text")).alias("word"))
        .where(length("word") < _BLOCK_BYTES)
        .groupBy("lang", "word")
        .count()
        .withColumn("end", F.sum(length("word") + 1).over(frequency_window))
        .where(col("end") <= dictionary_bytes)
        .groupBy("lang")
        # Put the most frequent words last, since references to the end of a dictionary are cheapest to encode.
        .agg(sort_array(collect_list(struct("end", "word")), asc=False)["word"])
    )
    dictionaries = {lang: b" ".join(words) for lang, words in vocabularies.collect()}
    return {
        row.lang: dictionaries[row.lang]
        for row in lang_counts
        if row.lang in dictionaries
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Return ``doc_id``, ``best_lang``, ``margin`` and ``lang`` for each row, predicted from its full text only.

    ``margin`` is the fraction of bytes the best dictionary saves over the second best, or 1 if there is only
    one. Below ``min_margin`` the prediction is rejected and ``lang`` is "und". Ties go to the earlier dictionary.
    If the text has no letters or there are no dictionaries, both language columns are "und" and the margin is 0.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in broadcast_dicts.value.items()
        }
        for texts in batches:
            yield pa.array(
                [_predict_language(text.as_py(), compressors) for text in texts],
                _PREDICTION_TYPE,
            )

    predictions = docs.select("doc_id", predict(text_or_empty()).alias("guess")).select(
        "doc_id", "guess.*"
    )
    accepted_lang = when(col("margin") >= min_margin, col("best_lang"))
    return predictions.withColumn("lang", accepted_lang.otherwise(UNDETERMINED))


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Level 5 is the fastest level that searches for the longest match, which is what distinguishes languages.
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=2 * _BLOCK_BYTES, dict_size=len(content), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _predict_language(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    normalized = b" " + b" ".join(_words(text))
    blocks = [
        normalized[start : start + _BLOCK_BYTES] + _PADDING
        for start in range(0, len(normalized), _BLOCK_BYTES)
    ]
    sizes = {
        lang: sum(map(len, map(compressor.compress, blocks)))
        for lang, compressor in compressors.items()
    }
    best_lang, *other_langs = sorted(sizes, key=sizes.get)
    return best_lang, (
        1 - sizes[best_lang] / sizes[other_langs[0]] if other_langs else 1.0
    )
