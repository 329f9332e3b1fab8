from collections import Counter

from gridlight.operators.joins import skew_aware_join


def test_skew_aware_join_equals_plain_join(spark):
    # one hot cell holds most fragments; cell rows include a duplicate and an unmatched key
    frags = [(i, 7 if i % 3 else i % 50, 1) for i in range(3000)] + [(9000, None, 1), (9001, 5, 2)]
    cells = [(7, 1, "a"), (7, 1, "b"), (0, 1, "z"), (3, 1, "c"), (5, 9, "x")]
    big = spark.createDataFrame(frags, "fid int, obs_ref int, part_ref int")
    small = spark.createDataFrame(cells, "obs int, part bigint, v string")
    plain = big.join(small, (big.obs_ref == small.obs) & (big.part_ref.cast("long") == small.part), "inner")
    for hot_rows in (10**9, 100):
        got = skew_aware_join(big, small, ["obs_ref", "part_ref"], ["obs", "part"], hot_rows=hot_rows)
        assert got.columns == plain.columns
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, plain.collect()))


def test_documents_with_hot_cells_match_reference_sql(spark):
    from gridlight.plans import common, etl

    from .conftest import arrow_rows, assert_same_rows, duck_for, sf_dir

    d = sf_dir("sf0.01")
    t = common.open_tables(spark, d)
    frags = common.fragments(t)
    # a low threshold sends every cell key with 3 or more fragments down the hot path
    docs = etl.documents(spark, frags, common.pop_cells(t), common.light_cells(t), hot_rows=3)
    want = arrow_rows(duck_for(d).sql(etl.LIGHT_POPULATION_DOCUMENTS_SQL).to_arrow_table())
    assert_same_rows(arrow_rows(docs.toArrow()), want)


def test_star_join_can_be_stored(spark, tmp_path):
    from gridlight.plans import inputs

    from .conftest import sf_dir

    joined = inputs.star_join_views(spark, sf_dir("sf0.001"))
    joined.write.parquet(str(tmp_path / "joined"))
    assert spark.read.parquet(str(tmp_path / "joined")).columns == joined.columns
    assert len(set(joined.columns)) == len(joined.columns)


def test_hot_keys_come_most_frequent_first_and_skip_nulls(spark):
    from pyspark.sql import functions as F

    from gridlight.operators.joins import hot_keys

    big = spark.createDataFrame([(k, 1) for k in range(5) for _ in range(k + 1)] + [(None, 1)] * 9, "obs int, part int")
    assert hot_keys(big, {"k": [F.col("obs"), F.col("part")]}, hot_rows=4) == {"k": [(4, 1), (3, 1)]}


def test_statistics_tables_can_be_written_again(spark, tmp_path):
    from gridlight.plans import inputs

    from .conftest import sf_dir

    first, second = (inputs.statistics_tables_write(spark, sf_dir("sf0.001"), str(tmp_path / "out")) for _ in range(2))
    assert first.count() == second.count() > 0
