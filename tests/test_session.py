from shelfrank.session import scale_conf


def test_scale_conf_sizes_partitions_by_input():
    big = scale_conf(100 * 1024 ** 4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 102_400
    assert big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "102400"
    small = scale_conf(3 * 1024 ** 2, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
