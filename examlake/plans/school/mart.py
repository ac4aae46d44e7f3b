"""School exam star schema: a fact table of scores with municipality and school dimensions."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, min_by, struct, when, xxhash64

from examlake.operators.joins import join_lookup
from examlake.operators.rows import distinct_rows
from examlake.plans.school.data import (
    MUNICIPALITY,
    REGISTRATION,
    SCHOOL,
    SCORES,
    STATE,
    YEAR,
    load_editions,
)
from examlake.sources.lake import write_and_read_zone
from examlake.workspace import new_folder, scratch_table


class Dimension(NamedTuple):
    name: str
    code: str
    attributes: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    def key_of_code(self) -> Column:
        """Hash the code one-to-one to a surrogate key that is stable across loads without a lookup table."""
        return xxhash64(col(self.code).cast("bigint")).alias(self.key)

    def members(self, facts: DataFrame) -> DataFrame:
        """Build one row per code with each attribute's most frequent value, breaking ties by lowest value.

        The null code represents the unknown member, whose attributes are all null.
        """
        attribute_columns = [
            when(isnotnull(self.code), col(name)).alias(name)
            for name in self.attributes
        ]
        grouping_sets = [[self.code, name] for name in self.attributes]
        value_counts = (
            facts.select(self.code, *attribute_columns)
            .groupingSets(grouping_sets, self.code, *self.attributes)
            .count()
        )
        modes = (
            min_by(name, when(isnotnull(name), struct(-col("count"), name))).alias(name)
            for name in self.attributes
        )
        return (
            value_counts.groupBy(self.code).agg(*modes).select(self.key_of_code(), "*")
        )

    def require_one_member_each(self, facts: DataFrame, members: DataFrame) -> None:
        match_counts = (
            facts.select(self.key)
            .distinct()
            .join(members.groupBy(self.key).count(), self.key, "left")
        )
        if violation := match_counts.where("count IS DISTINCT FROM 1").first():
            raise ValueError(
                f"{self.key} {violation[0]} finds {violation[1] or 0} members instead of one."
            )


DIMENSIONS = (
    Dimension("municipality", MUNICIPALITY, ("no_municipio_residencia", STATE)),
    Dimension("school", SCHOOL, ("tp_dependencia_adm_esc", "tp_localizacao_esc")),
)


def publish_mart(candidates: DataFrame, root: str) -> DataFrame:
    """Overwrite ``facts``, ``municipality`` and ``school`` under ``root``, and return them joined.

    The fact table is partitioned by year. Rows identical in all columns are deduplicated to one fact.
    """
    dim_columns = [name for dim in DIMENSIONS for name in (dim.code, *dim.attributes)]
    deduplicated = scratch_table(
        distinct_rows(candidates, [REGISTRATION, YEAR, *dim_columns, *SCORES])
    )
    dim_tables = {
        dim: write_and_read_zone(dim.members(deduplicated), f"{root}/{dim.name}")
        for dim in DIMENSIONS
    }
    surrogate_keys = (dim.key_of_code() for dim in DIMENSIONS)
    facts = write_and_read_zone(
        deduplicated.select(REGISTRATION, YEAR, *surrogate_keys, *SCORES),
        f"{root}/facts",
        [YEAR],
    )
    for dim in DIMENSIONS:
        dim.require_one_member_each(facts, dim_tables[dim])
    joined = reduce(
        lambda acc, dim: join_lookup(acc, dim_tables[dim], [dim.key], "inner"),
        DIMENSIONS,
        facts,
    )
    return joined.select(
        REGISTRATION,
        YEAR,
        *(name for table in dim_tables.values() for name in table.columns),
        *SCORES,
    )


def school_exam_data_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the known exam years as a data mart and return the facts joined to their dimensions."""
    return publish_mart(load_editions(spark, data_dir), new_folder(spark, "mart"))
