"""Session settings grow the shuffle with the input and keep the checkpoint folder."""

from ontrack.session import recommended_conf


def test_partitions_follow_input_size():
    small = recommended_conf(10 * 1024 * 1024, 8, "/shared/ck")
    large = recommended_conf(100 * 1024 ** 4, 8000, "/shared/ck")
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 * 1024)
    assert large["spark.checkpoint.dir"] == "/shared/ck"
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
