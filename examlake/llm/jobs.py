"""Jobs that run the corpus operators with production settings on a directory of tables.

The input tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and ``pages``
(page_id, url, html). DuckDB reference queries accompany the jobs, covering the output that SQL can express.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    inline,
    length,
    size,
    sort_array,
)

from examlake.llm.exact_dedup import find_exact_duplicates
from examlake.llm.language import UNDETERMINED, build_dictionaries, identify_languages
from examlake.llm.licenses import scan_licenses
from examlake.llm.mixing import Mixture, plan_mix
from examlake.llm.near_dedup import cluster_near_duplicates
from examlake.llm.packing import pack_documents
from examlake.llm.page_text import extract_main_text
from examlake.llm.quality import QualityModel, score_quality, train_quality_model
from examlake.sources.tables import load_table

QUALITY_THRESHOLD = 0.7
MIXTURE = Mixture(weights=(5, 2, 1), budget=1.0, max_repeats=3)
TOKENIZER_FILE = "word_bpe_49k.json"
# Notice phrases whose match counts and positions are included in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def held_out() -> Column:
    """Flag the 25% holdout split, which is excluded from training and used for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, marking the largest id in each group as kept."""
    return find_exact_duplicates(
        load_table(spark, data_dir, "documents"), keep="largest"
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return cluster_near_duplicates(load_table(spark, data_dir, "documents"))


def pack_into_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 4096-token sequences and return one row per piece with its token ``ids`` and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(docs, tokenizer_path).select(
        "sequence_id", "input_ids", inline("pieces")
    )
    token_ids = col("input_ids").substr(
        (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    return pieces.withColumns({"ids": token_ids, "ids_crc32": crc32(token_ids)}).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "place",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in sequences packed to match the corpus's source distribution."""
    return pack_into_pieces(load_table(spark, data_dir, "documents")).drop("ids")


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels")
    return train_quality_model(
        docs, labels.where(~held_out()).select("doc_id", col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_quality(
        load_table(spark, data_dir, "documents"), build_quality_model(spark, data_dir)
    )
    return scores.select("doc_id", held_out(), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_mix(load_table(spark, data_dir, "documents"), MIXTURE)
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
        / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources
    WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, base phrase positions and reuse restriction score."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    scanned = scan_licenses(load_table(spark, data_dir, "documents")).withColumn(
        "base", base_notices
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        col("restriction").alias("score"),
    )


BASE_NOTICES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, place,
        concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, '') AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), notices AS (
    SELECT doc_id, place, CASE
        WHEN run ^@ 'under the mit license ' THEN 'mit'
        WHEN run ^@ 'apache license version 2 ' THEN 'apache-2'
        WHEN run ^@ 'cc by nc ' THEN 'cc-by-nc' END AS label
    FROM runs WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN notices USING (doc_id) GROUP BY doc_id
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(load_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template_lines")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using the margin as the score and flagging low margins as rejected."""
    docs = load_table(spark, data_dir, "documents")
    return identify_languages(docs, build_dictionaries(docs.where(~held_out()))).select(
        "doc_id",
        held_out(),
        col("best_lang").alias("lang_pred"),
        col("margin").alias("score"),
        (col("lang") == UNDETERMINED).alias("rejected"),
    )
