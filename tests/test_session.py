import pytest

from shopmart import session

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    with session.setting(spark, SHUFFLE_PARTITIONS_KEY, "5"):
        session.tune_shuffle_partitions(spark, 1 << 40)
        assert session.get_shuffle_partitions(spark) == 5
        spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
        session.tune_shuffle_partitions(spark, 1 << 40)
        assert session.get_shuffle_partitions(spark) == 16_384
    assert session.get_shuffle_partitions(spark) == 8


def test_setting_restores_unset_config_on_exit(spark):
    config_key = "spark.sql.files.minPartitionNum"
    with session.setting(spark, config_key, "64"):
        assert spark.conf.get(config_key) == "64"
    assert spark.conf.get(config_key, None) is None


def test_map_concurrently_completes_remaining_actions_after_failure(spark):
    results = []

    def action(divisor: int) -> None:
        results.append(6 // divisor)

    with pytest.raises(ZeroDivisionError):
        session.map_concurrently(spark, action, [0, 1, 2, 3], threads=2)
    assert sorted(results) == [2, 3, 6]
