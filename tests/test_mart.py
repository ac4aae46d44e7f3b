import pytest

from examlake.crosscheck import statement
from examlake.plans.school.data import load_editions
from examlake.plans.school.mart import DIMENSIONS, publish_mart, school_exam_data_mart
from tests.support import assert_matches_sql


def test_facts_join_to_reconciled_dimension_records(spark, data_dir):
    joined = school_exam_data_mart(spark, data_dir).drop(
        *(dimension.key for dimension in DIMENSIONS)
    )
    assert_matches_sql(joined, data_dir, statement("facts_with_agreed_records"))


def test_surrogate_keys_are_one_to_one_and_stable_across_reloads(
    spark, odd_dir, tmp_path
):
    editions = load_editions(spark, odd_dir)
    loads = [
        publish_mart(df, str(tmp_path)).collect()
        for df in (editions.where("nu_ano < 2019"), editions)
    ]
    for dimension in DIMENSIONS:
        keys, codes = zip(
            *{
                (row[dimension.key], row[dimension.code])
                for load in loads
                for row in load
            }
        )
        assert (
            len(keys) == len(set(keys)) == len(set(codes))
            and None in codes
            and None not in keys
        )
    assert (tmp_path / "facts/nu_ano=2019").is_dir()


@pytest.mark.parametrize("members", [[2], [1, 1]])
def test_fact_must_match_exactly_one_dimension_row(spark, members):
    school_dim = DIMENSIONS[1]
    fact_df, dim_df = (
        spark.createDataFrame(list(zip(keys)), f"{school_dim.key} bigint")
        for keys in ([1], members)
    )
    with pytest.raises(ValueError, match="instead of one"):
        school_dim.require_one_member_each(fact_df, dim_df)
