"""Schema, loaders and validation rules shared by all school exam jobs."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from examlake.operators.rows import filter_sentinel
from examlake.sources.delimited import Dialect, Field, FileTable, build_schema_ddl
from examlake.sources.landing import land_files
from examlake.sources.tables import load_table

REGISTRATION = "nu_inscricao"
YEAR = "nu_ano"
STATE = "sg_uf_residencia"
MUNICIPALITY = "co_municipio_residencia"
SCHOOL = "co_escola"
INCOME = "q006"

# Default state for reports and extracts.
HOME_STATE = "MG"

# Sciences, humanities, languages and mathematics are multiple choice; the essay only has a score.
TESTED_AREAS = ("cn", "ch", "lc", "mt")
AREAS = (*TESTED_AREAS, "redacao")
SCORES = tuple(f"nu_nota_{area}" for area in AREAS)
QUESTIONS = ("q001", "q002", "q004", "q006", "q025")

COLUMN_TYPES = {
    REGISTRATION: "bigint",
    YEAR: "int",
    MUNICIPALITY: "bigint",
    "no_municipio_residencia": "string",
    STATE: "string",
    "nu_idade": "int",
    "tp_sexo": "string",
    "tp_estado_civil": "int",
    "tp_cor_raca": "int",
    "tp_nacionalidade": "int",
    "tp_st_conclusao": "int",
    "tp_ano_concluiu": "int",
    SCHOOL: "bigint",
    "tp_dependencia_adm_esc": "int",
    "tp_localizacao_esc": "int",
    "in_tempo_adicional": "bigint",
    **{f"tp_presenca_{area}": "int" for area in TESTED_AREAS},
    **{f"co_prova_{area}": "int" for area in TESTED_AREAS},
    **{f"nu_nota_{area}": "double" for area in TESTED_AREAS},
    **{f"tx_respostas_{area}": "string" for area in TESTED_AREAS},
    **{f"tx_gabarito_{area}": "string" for area in TESTED_AREAS},
    "nu_nota_redacao": "double",
    **{question: "string" for question in QUESTIONS},
}
FIELDS = tuple(
    Field(name, sql_type, name.upper()) for name, sql_type in COLUMN_TYPES.items()
)
SCHEMA = build_schema_ddl(FIELDS)

FILE_PATTERN = "MICRODADOS*.csv"
FILE_DIALECT = Dialect(";", "ISO-8859-1", quoted=False, skip_repeated_headers=True)


def load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "candidates")


def filter_known_years(df: DataFrame) -> DataFrame:
    return filter_sentinel(df, YEAR)


def load_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the candidates with a known exam year."""
    return filter_known_years(load_candidates(spark, data_dir))


def is_valid_score(column: str) -> Column:
    """Check that a score is between 0 and 1000 inclusive, which excludes sentinels and NaN."""
    return expr(f"{column} >= 0 AND {column} <= 1000")


def valid_score(column: str) -> Column:
    """Return the score if it is valid, otherwise null."""
    return when(is_valid_score(column), col(column))


def has_all_scores() -> Column:
    return reduce(and_, map(is_valid_score, SCORES))


def unpivot_scores(candidates: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the score columns into ``area`` and ``score``, with one row per valid score."""
    score_columns = [col(column).alias(area) for column, area in zip(SCORES, AREAS)]
    return candidates.unpivot(list(id_columns), score_columns, "area", "score").where(
        is_valid_score("score")
    )


def get_max_scores(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest valid ``score`` per ``keys`` and ``area``.

    Aggregates before unpivoting to shuffle fewer rows.
    """
    max_scores = (F.max(valid_score(column)).alias(column) for column in SCORES)
    return unpivot_scores(candidates.groupBy(*keys).agg(*max_scores), keys)


def is_exam_file() -> Column:
    prefix, suffix = FILE_PATTERN.split("*")
    return col("file_name").startswith(prefix) & col("file_name").endswith(suffix)


def filter_exam_files(deliveries: DataFrame) -> FileTable:
    """Return the deliveries whose names match ``FILE_PATTERN``; other files are not exam data."""
    return FileTable(deliveries.where(is_exam_file()), "file_bytes", FILE_DIALECT)


def load_exam_files(spark: SparkSession, data_dir: str) -> FileTable:
    return filter_exam_files(load_table(spark, data_dir, "candidate_files"))


def land_deliveries(deliveries: DataFrame, landing_dir: str) -> str:
    """Write all deliveries to ``landing_dir`` and return a glob pattern matching the exam files."""
    land_files(
        deliveries,
        landing_dir,
        key="file_id",
        name=col("file_name"),
        content="file_bytes",
    )
    return f"{landing_dir}/{FILE_PATTERN}"
